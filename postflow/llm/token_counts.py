"""Counts the tokens that a corpus holds under every context limit.

Documents are counted by encoded length.  The sums from each length upwards
then say how many documents a limit cuts and how many tokens remain, without
another pass over the texts.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.byte_bpe import codec_of, read_vocabulary
from postflow.llm.columns import text_column, with_results
from postflow.sources.tables import table_path
from postflow.sources.workspace import shared_dir

#: Lengths are summed within ranges of this many tokens and then over the ranges.
RANGE = 1024


def encoded_lengths(documents: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """Every row with its text's number of tokens; null and empty texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def measure(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        codec = codec_of(shared.value)
        return {"n_tokens": pa.array([len(codec.encode(t)) if t else 0 for t in batch.column(text).to_pylist()],
                                     pa.int64())}

    return with_results(text_column(documents, text), "n_tokens long", measure)


def length_table(lengths: DataFrame, tokens: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, read as a context limit of that many tokens.

    documents have exactly that length and documents_cut a greater one;
    kept_tokens remain when every document is cut to the limit, lost_tokens go;
    quantile is the share of documents that fit.  Null lengths are left out; no
    documents give no rows.
    """
    counts = (lengths.where(F.col(tokens).isNotNull()).groupBy(F.col(tokens).alias("context_limit"))
              .agg(F.count("*").alias("documents"))
              .withColumn("range", F.floor(F.col("context_limit") / RANGE)))
    shared_dir(lengths.sparkSession)
    counts = counts.checkpoint()
    size = F.col("context_limit") * F.col("documents")
    ranges = counts.groupBy("range").agg(F.sum("documents").alias("n"), F.sum(size).alias("t"))
    above, everything = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranges = ranges.select("range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
                           F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
                           F.sum("n").over(everything).alias("n_all"), F.sum("t").over(everything).alias("t_all"))
    longer = Window.partitionBy("range").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("n_above")
    lost = F.coalesce(F.sum(size).over(longer), F.lit(0)) + F.col("t_above") - cut * F.col("context_limit")
    return counts.join(ranges, "range").select(
        "context_limit", "documents", cut.alias("documents_cut"), (F.col("t_all") - lost).alias("kept_tokens"),
        lost.alias("lost_tokens"), (1 - cut / F.col("n_all")).alias("quantile"))


def kept_tokens(table: DataFrame, limit: int) -> DataFrame:
    """The tokens that remain at any limit, from a length table: one row, null if there are no documents."""
    reaching = F.col("documents") + F.col("documents_cut")
    next_length = F.when(F.col("context_limit") >= limit, F.col("context_limit"))
    nearest = F.min_by(F.col("kept_tokens") - (F.col("context_limit") - limit) * reaching, next_length)
    # A limit above the longest document keeps all tokens.
    return table.agg(F.coalesce(nearest, F.max("kept_tokens")).alias("kept_tokens"))


def document_length_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents and tokens of the corpus fit each context limit."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("text")
    return length_table(encoded_lengths(documents, read_vocabulary()))
