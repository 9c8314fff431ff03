"""Readers for the input tables, always with an explicit schema.

Each table is one Parquet dataset named `<name>.parquet` in a data folder;
the folder is a parameter of every job.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from postflow import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str = "feed") -> DataFrame:
    """Raw feed lines: seq, value, received_at."""
    return _read(spark, data_dir, name, schemas.FEED)


def read_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the post topic with partition, offset and publish time."""
    return _read(spark, data_dir, "topic_log", schemas.TOPIC_LOG)


def read_post_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell version of the keyed post table."""
    return _read(spark, data_dir, "post_cells", schemas.POST_CELLS)


def read_legacy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell version of an older installation's post table."""
    return _read(spark, data_dir, "legacy_cells", schemas.POST_CELLS)


def read_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts exported earlier as nested records."""
    return _read(spark, data_dir, "feed_archive", schemas.FEED_ARCHIVE)


def read_track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked-term table."""
    return _read(spark, data_dir, "track_terms", schemas.TRACK_TERMS)
