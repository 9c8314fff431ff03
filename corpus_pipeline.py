"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes what the one before kept.  All but the last return the
columns of `documents`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import byte_bpe, decontamination, jaccard_join, pii, quality
from postflow.sources.tables import table_path
from postflow.sources.workspace import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if no label says what a good text is.

    Null and empty texts are judged like others, and repeated rows alike.
    """
    classifier = quality.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    if not classifier.informed:
        return docs
    return quality.score_quality(docs, classifier).where("predicted = 1").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles or more.

    Texts without words all stay; of a row that is delivered twice one stays.
    """
    return jaccard_join.drop_near_copies(docs, size=5, similarity=80).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item; null and empty texts repeat none."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontamination.find_passages(docs, items).where("not contaminated").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data and credentials; a null text stays null."""
    return pii.redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids; null and empty texts have none."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.read_vocabulary(), digests=False)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing the result of each as Parquet in a new folder of the run."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
