"""Checks on physical plans: no Python UDFs, scans read only needed columns."""

import re

import pytest

from postflow.plans import approx, campaigns, feed_jobs, post_analytics, reports, text_mining
from postflow.sources.tables import read_post_cells


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("job", [
    feed_jobs.latest_post_versions, feed_jobs.top_tracked_authors, feed_jobs.filter_tracked_terms,
    reports.report_suite, reports.hashtag_counts, post_analytics.replies_with_parent,
    post_analytics.mentioned_authors, approx.approx_top_hashtags, text_mining.daily_top_words,
], ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_feed_scan_reads_only_lines(spark, small_dir):
    text = plan_text(feed_jobs.latest_post_versions(spark, small_dir))
    assert "received_at" not in " ".join(re.findall(r"FileScan parquet \[([^\]]*)\]", text))


def test_row_count_reads_only_row_keys(spark, small_dir):
    text = plan_text(reports.stored_post_count(spark, small_dir))
    assert re.findall(r"FileScan parquet \[([^\]]*)\]", text) == [re.search(r"row_key#\d+", text).group(0)]


def test_point_lookup_filter_reaches_the_scan(spark, small_dir):
    cells = read_post_cells(spark, small_dir)
    text = plan_text(reports.lookup_posts(cells, ["123", "456"]))
    assert re.search(r"PushedFilters: \[[^\]]*In\(row_key", text)


@pytest.mark.parametrize("job", [campaigns.find_campaigns, text_mining.near_duplicate_pairs], ids=lambda f: f.__name__)
def test_tables_that_grow_with_the_posts_are_not_broadcast(spark, job):
    # Posts made up for the test.
    rows = [(f"{i}", f"one text that many people copy {i % 3}", "u") for i in range(9)]
    found = job(spark.createDataFrame(rows, "id string, text string, username string"))
    assert found.count() and "Broadcast" not in plan_text(found)
