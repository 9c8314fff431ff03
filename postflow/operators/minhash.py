"""Buckets of similar sets by banded MinHash."""

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRIME = (1 << 31) - 1


def band_buckets(sets: DataFrame, bands: int, rows: int, seed: int) -> DataFrame:
    """One row (text_key, bucket) for each band of every set (text_key, triples); `triples` are hashes and never empty.

    A set's signature is its smallest hash under each of `bands * rows` random
    functions.  Sets share a bucket when their signatures agree in a whole band.
    Each set is signed where it lies, so nothing is shuffled.
    """
    rnd = random.Random(seed)
    functions = [(rnd.randrange(1, _PRIME), rnd.randrange(_PRIME)) for _ in range(bands * rows)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("triples")
            starts = np.cumsum(np.r_[0, lists.value_lengths().to_numpy()[:-1]])
            hashes = lists.flatten().to_numpy() % _PRIME
            least = np.stack([np.minimum.reduceat((hashes * a + b) % _PRIME, starts) for a, b in functions], axis=1)
            ends = np.arange(len(starts) + 1, dtype=np.int32) * len(functions)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), pa.ListArray.from_arrays(pa.array(ends), pa.array(least.ravel()))],
                names=["text_key", "least"])

    signed = sets.select("text_key", "triples").mapInArrow(sign, "text_key long, least array<long>")
    return signed.select("text_key", F.explode(F.array(*[
        F.xxhash64(F.lit(band), *[F.col("least")[band * rows + i] for i in range(rows)]) for band in range(bands)])).alias("bucket"))
