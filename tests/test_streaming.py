import datetime
import os

import pytest
from pyspark.sql import functions as F

from postflow import schemas
from tests.test_feed_checks import GOLDEN


def land(spark, lines_with_seq, folder):
    rows = [(s, v) for s, v in lines_with_seq]
    df = spark.createDataFrame(rows, "seq BIGINT, value STRING").withColumn(
        "received_at", F.timestamp_millis(F.lit(1640995200000) + F.col("seq") * 1000))
    df.coalesce(1).write.mode("append").parquet(folder)


def sorted_rows(df):
    return sorted(map(tuple, df.select(*schemas.POST_COLUMNS).collect()), key=repr)


def numbered(lines, start=1):
    return [(i + start, v) for i, v in enumerate(lines)]


def post_line(i, ms, text="covid news"):
    # A feed line made up for the test.
    return ('{"id_str":"%d","text":"%s","in_reply_to_status_id":null,"entities":{"hashtags":[]},'
            '"user":{"screen_name":"u"},"timestamp_ms":"%d","lang":"en"}' % (i, text, ms))


def test_watermark_drops_lines_more_than_ten_minutes_late(spark, scratch_dir):
    from postflow.streaming.aggregates import stream_late_dropping_counts
    feed = os.path.join(scratch_dir, "data", "feed.parquet")
    t0 = 1_772_323_200_000  # on a five-minute boundary
    minute = 60_000
    # Spark judges late input in a micro-batch against the watermark of the
    # batch before, so the late lines arrive two deliveries after the line
    # that sets the watermark (t0 + 60 min - 10 min = t0 + 50 min).
    deliveries = [
        [(1, post_line(1, t0)), (2, post_line(2, t0 + 60 * minute))],
        [(3, post_line(3, t0 + 61 * minute))],
        # 30 minutes behind the latest event: dropped; 5 minutes behind: kept.
        [(4, post_line(4, t0 + 30 * minute)), (5, post_line(5, t0 + 55 * minute))],
        [(6, post_line(6, t0 + 120 * minute))],
    ]
    for lines in deliveries:
        land(spark, lines, feed)
    out = stream_late_dropping_counts(spark, os.path.join(scratch_dir, "data"), max_files=1)
    starts = {int(r.window_start.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000): r.n
              for r in out.collect() if r.term == "covid"}
    assert starts.get(t0) == 1 and starts.get(t0 + 55 * minute) == 1
    assert t0 + 30 * minute not in starts


STREAM_JOBS = ["stream_term_counts_by_window", "stream_dedup_posts", "stream_author_counts",
               "stream_hashtag_sliding_windows", "stream_reject_monitor", "stream_author_sessions"]


@pytest.mark.parametrize("job_name", STREAM_JOBS)
def test_stream_results_do_not_depend_on_batch_boundaries(spark, scratch_dir, job_name):
    from postflow.streaming import aggregates
    job = getattr(aggregates, job_name)
    lines = numbered(GOLDEN)
    cuts = [lines[:5], lines[5:10], lines[10:]]

    def run_on(deliveries, name, max_files=None):
        data = os.path.join(scratch_dir, name)
        for part in deliveries:
            land(spark, part, os.path.join(data, "feed.parquet"))
        rows = job(spark, data, work_dir=os.path.join(scratch_dir, name + "_work"), max_files=max_files).collect()
        return sorted(map(tuple, rows), key=repr)

    whole = run_on([lines], "whole")
    assert whole
    assert run_on(cuts, "cut", max_files=1) == whole
    assert run_on(list(reversed(cuts)), "reversed", max_files=1) == whole
