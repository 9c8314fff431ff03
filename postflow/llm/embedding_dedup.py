"""Groups embeddings that are nearly equal, by comparing all vectors of a label.

Equal vectors are compared once.  The others are dealt into blocks, and every
pair of blocks of a label is one piece of work, so a large label is shared out
over many tasks.  A piece returns for each vector the number of its links and
one vector that it is joined to, not the links themselves, whose number grows
with the square of a group.  The comparisons do grow with the square of a
label: in many dimensions no index finds every link with fewer.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.columns import with_results
from postflow.operators.graph import connected_components
from postflow.sources.tables import table_path
from postflow.sources.workspace import shared_dir

SIMILARITY = 0.93
#: Numbers in the vectors of a block, four megabytes.
BLOCK_VALUES = 1 << 19
#: Vectors of a block that are compared with another block at once.
STEP = 512


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1)


def _scaled(vector: list[float | None] | None) -> np.ndarray | None:
    """The vector at length one, or null where no angle is defined; no square overflows or vanishes."""
    if not vector or None in vector:
        return None
    vector = np.array(vector, dtype=np.float64)
    top = np.abs(vector).max()
    if not np.isfinite(top) or top == 0:
        return None
    vector = vector / top
    return vector / np.sqrt(vector @ vector)


def _with_unit_vectors(rows: DataFrame) -> DataFrame:
    """Each row with its vector scaled to length one, null where it is unusable, and a key of label and vector."""
    def scale(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        labels = batch.column("label").to_pylist()
        scaled = [None if label is None else _scaled(vector)
                  for label, vector in zip(labels, batch.column("embedding").to_pylist(), strict=True)]
        keys = [None if v is None else xxhash.xxh3_64_intdigest(label.encode() + b"\0" + v.tobytes()) - (1 << 63)
                for label, v in zip(labels, scaled, strict=True)]
        return {"v": pa.array(scaled, pa.list_(pa.float64())), "node": pa.array(keys, pa.int64())}

    return with_results(rows, "v array<double>, node long", scale).drop("embedding")


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all members that the pairs (a, b) connect the same root, the smallest; every root is its own."""
    while len(a):
        x, y = roots[a], roots[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        roots[np.maximum(x, y)] = np.minimum(x, y)
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = up


def _blocks(nodes: DataFrame, block_values: int) -> DataFrame:
    """The vectors of each label and length in blocks, each once for every pair (low, high) of blocks that it is in."""
    keys = ["label", "width"]
    sized = nodes.withColumn("width", F.size("v"))
    large = (sized.groupBy(*keys).agg(F.ceil(F.count("*") * F.col("width") / block_values).alias("parts"))
             .where("parts > 1"))
    # There are no more large labels than blocks, so their table is small.
    dealt = (sized.join(F.broadcast(large), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts")))
    blocks = dealt.groupBy(*keys, "parts", "part").agg(*(F.collect_list(c).alias(c) for c in ("node", "copies", "v")))
    return (blocks.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select(*keys, F.least("part", "partner").alias("low"), F.greatest("part", "partner").alias("high"),
                    "node", "copies", "v"))


def _links(nodes: DataFrame, similarity: float, block_values: int) -> DataFrame:
    """For each linked node, by pair of blocks, the rows that it is linked with and a node that links connect it to."""
    def compare(table: pa.Table) -> pa.Table:
        ids, copies = ([np.asarray(x.values) for x in table[c].combine_chunks()] for c in ("node", "copies"))
        vectors = [_matrix(x.values) for x in table["v"].combine_chunks()]
        within = table["low"][0] == table["high"][0]
        # The partner of a block may be empty.
        other = 0 if within else len(ids) - 1
        offset = 0 if within else len(ids[0])
        every = ids[0] if within else np.concatenate(ids)
        rows, roots = np.zeros(len(every)), np.arange(len(every))
        for at in range(0, len(ids[0]) if within or other else 0, STEP):
            first = at if within else 0
            a, b = np.nonzero(vectors[0][at:at + STEP] @ vectors[other][first:].T >= similarity)
            a, b = a + at, b + first
            if within:
                a, b = a[a < b], b[a < b]
            rows += np.bincount(a, copies[other][b], len(every)) + np.bincount(b + offset, copies[0][a], len(every))
            _join(roots, a, b + offset)
        linked = np.flatnonzero(rows)
        return pa.table({"node": every[linked], "linked_rows": rows[linked].astype(np.int64), "root": every[roots[linked]]})

    return _blocks(nodes, block_values).groupBy("label", "width", "low", "high").applyInArrow(
        compare, "node long, linked_rows long, root long")


def near_vectors(embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 similarity: float = SIMILARITY, block_values: int = BLOCK_VALUES) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row.

    Rows are linked when their labels are equal and the cosine of their vectors
    is at least `similarity`; vectors of different lengths are not.  A row
    whose label or vector is null, or whose vector is empty, zero or holds a
    null or non-finite component, has no links and is its own group.  Repeated
    rows are linked like other copies.  `component_id` is the smallest id of
    all rows that links connect, `kept` says whether it is the row's own; a row
    without an id is kept if its group has none.  Every link counts.
    """
    spark = embeddings.sparkSession
    shared_dir(spark)
    rows = embeddings.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{embedding}`").alias("embedding"),
                             F.col(f"`{label}`").cast("string").alias("label"))
    keyed = _with_unit_vectors(rows)
    nodes = (keyed.where("node is not null").groupBy("node")
             .agg(F.first("label").alias("label"), F.first("v").alias("v"), F.count("*").alias("copies"),
                  F.min("vec_id").alias("least_id")).checkpoint())
    links = _links(nodes, similarity, block_values).checkpoint()
    parts = connected_components(nodes.select("node"), links.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    parts = parts.withColumnRenamed("label", "label_node").checkpoint()
    counted = links.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    lowest = nodes.join(parts, "node").groupBy("label_node").agg(F.min("least_id").alias("component_id"))
    results = (nodes.join(parts, "node").join(lowest, "label_node").join(counted, "node", "left")
               .select("node", (F.coalesce("linked_rows", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "node").join(results, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings are near copies of others with the same label, and which one of each group to keep."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
