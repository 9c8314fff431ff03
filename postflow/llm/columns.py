"""Adds columns computed by Python code on Arrow batches to the rows of a DataFrame."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Bytes of a batch that Python code gets at once, but for single rows that are longer.
PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most `most` bytes; a longer row is a part of its own."""
    if batch.num_rows < 2 or batch.nbytes <= most:
        yield batch
        return
    half = batch.num_rows // 2
    yield from pieces(batch.slice(0, half), most)
    yield from pieces(batch.slice(half), most)


def with_results(df: DataFrame, results: str, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]]) -> DataFrame:
    """Every row with the columns of `results` (a DDL string) that `compute` returns for its batch.

    Columns of the input keep their place; one that has the name of a result,
    in any letter case, gives way to the result.
    """
    added = StructType.fromDDL(results)
    taken = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in taken]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            if batch.num_rows:
                new = compute(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(f.name) for f in kept] + [new[f.name] for f in added],
                    names=[f.name for f in kept] + [f.name for f in added])

    return df.mapInArrow(run, StructType([*kept, *added]))


def text_column(df: DataFrame, text: str) -> DataFrame:
    """The rows with `text` as a string column, whatever its type was."""
    return df.withColumn(text, F.col(f"`{text}`").cast("string"))
