"""Ranks all documents for many queries at once, computing what queries have in common only once.

A document's score for an item is a sum over the item's terms, so any set of
terms that several items hold can be summed up once for all of them.  Each
item's terms are put into a common order, frequent ones first, and neighbours
that several items share are joined to a node, again and again.  This gives a
graph: its leaves are terms, every node is the sum of two others, and an item is
the sum of the few nodes that are left of it.  A block of documents fills one
accumulator per node, from the leaves upwards, and adds up the items from them.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm import words
from postflow.llm.columns import pieces, text_column
from postflow.sources.tables import table_path

TOP = 20
#: Characters of query text that are answered in one reading of the documents; scoring them takes far longer than reading.
QUERY_CHARS = 2_000_000
#: Accumulators, and hits waiting to be ranked, that a task holds at once.
CELLS = 2_000_000
#: Groups in which the tasks' best documents are ranked before the last ranking of an item.
GROUPS = 64
_NO_ID = np.iinfo(np.int64).max


class Plan(NamedTuple):
    """How to sum the scores of some items.

    Leaf i stands for the term vocabulary[leaf_terms[i]], held leaf_times[i]
    times.  Each step adds nodes, numbered on from the leaves, that are the sums
    of two earlier ones.  Item i is the sum of nodes[starts[i]:starts[i + 1]].
    """

    vocabulary: np.ndarray
    leaf_terms: np.ndarray
    leaf_times: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return len(self.leaf_terms) + sum(len(left) for left, _ in self.steps)


def _join_shared(nodes: np.ndarray, items: np.ndarray, size: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Join neighbouring nodes that several items share until no such pair is left; the steps, and what is left of the items."""
    steps = []
    while True:
        pairs = np.where(items[1:] == items[:-1], nodes[:-1] * size + nodes[1:], -1)
        different, at, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        shared = np.where(different < 0, 0, counts)[at]
        # Of pairs that overlap, the one that more items have is joined.
        around = np.r_[0, shared, 0]
        joined = np.flatnonzero((shared > 1) & (shared > around[:-2]) & (shared >= around[2:]))
        if not len(joined):
            return steps, nodes, items
        made, which = np.unique(pairs[joined], return_inverse=True)
        steps.append((made // size, made % size))
        nodes = nodes.copy()
        nodes[joined] = size + which
        nodes, items = np.delete(nodes, joined + 1), np.delete(items, joined + 1)
        size += len(made)


def share_terms(texts: list[str]) -> Plan:
    """The plan for items with these texts, each of which has a term."""
    blocks = [(b.rows + b.first, b.hashes) for b in words.blocks(pa.array(texts, pa.string()), words.ALPHANUMERIC)]
    items, hashes = (np.concatenate(column) for column in zip(*blocks, strict=True))
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    held, times = np.unique(items * len(vocabulary) + terms, return_counts=True)
    items, terms = held // len(vocabulary), held % len(vocabulary)
    most = int(times.max()) + 1
    leaves, nodes, frequency = np.unique(terms * most + times, return_inverse=True, return_counts=True)
    order = np.lexsort((nodes, -frequency[nodes], items))
    steps, nodes, items = _join_shared(nodes[order], items[order], len(leaves))
    return Plan(vocabulary, leaves // most, leaves % most, steps, nodes, np.searchsorted(items, np.arange(len(texts))))


def _occurrences(block: words.Block, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences for each term of the vocabulary that a text of the block holds."""
    at = np.minimum(np.searchsorted(vocabulary, block.hashes), len(vocabulary) - 1)
    found = vocabulary[at] == block.hashes
    keys, times = np.unique(block.rows[found] * len(vocabulary) + at[found], return_counts=True)
    return keys // len(vocabulary), keys % len(vocabulary), times


def _counts(documents: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """How many documents have a term, how many terms all have with repeats, and how many documents hold each term."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Behind the terms stand the number of documents and that of their terms.
        held = np.zeros(len(shared.value) + 2, dtype=np.int64)
        for batch in batches:
            for block in words.blocks(batch.column("text"), words.ALPHANUMERIC):
                _, terms, _ = _occurrences(block, shared.value)
                held[:-2] += np.bincount(terms, minlength=len(shared.value))
                held[-2:] += (block.counts > 0).sum(), len(block.hashes)
        known = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(held[known])], names=["term", "n"])

    held = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for term, n in documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    return int(held[-2]), int(held[-1]), held[:-2]


def _scores(plan: Plan, weights: np.ndarray, block: words.Block, n_documents: int, n_terms: int) -> Iterator[tuple[int, np.ndarray]]:
    """The scores of all items (rows) for some texts of the block (columns) at a time, with the number of the first text."""
    texts, terms, times = _occurrences(block, plan.vocabulary)
    # Plain integers, as a long text times a large corpus can leave 64 bits.
    norms = np.array([75 + 25 * n * n_documents // max(1, n_terms) for n in block.counts.tolist()], dtype=np.int64)
    values = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norms[texts]))
    width = max(1, CELLS // (plan.size + len(plan.nodes) + len(plan.vocabulary)))
    for first in range(0, block.texts, width):
        own = slice(*np.searchsorted(texts, (first, first + width)))
        by_term = np.zeros((len(plan.vocabulary), min(width, block.texts - first)), dtype=np.int64)
        by_term[terms[own], texts[own] - first] = values[own]
        sums = np.empty((plan.size, by_term.shape[1]), dtype=np.int64)
        done = len(plan.leaf_terms)
        sums[:done] = by_term[plan.leaf_terms] * plan.leaf_times[:, None]
        for left, right in plan.steps:
            np.add(sums[left], sums[right], out=sums[done:done + len(left)])
            done += len(left)
        yield first, np.add.reduceat(sums[plan.nodes], plan.starts, axis=0)


def _best(items: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `top` hits of each item, by item, falling score and rising id."""
    order = np.lexsort((ids, -scores, items))
    items = items[order]
    kept = np.arange(len(items)) - np.searchsorted(items, items) < top
    return items[kept], scores[order][kept], ids[order][kept]


def _ranked(documents: DataFrame, item_ids: pa.Array, kind: str, plan: Plan, top: int) -> DataFrame:
    """item_id, doc_id and score of the best documents of each task."""
    n_documents, n_terms, held = _counts(documents, plan.vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((item_ids, plan, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, plan, weights = shared.value
        least = np.ones(len(item_ids), dtype=np.int64)
        hits, waiting = [tuple(np.zeros(0, np.int64) for _ in range(3))], 0
        for batch in (p for b in batches for p in pieces(b)):
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for block in words.blocks(batch.column("text"), words.ALPHANUMERIC):
                for first, scores in _scores(plan, weights, block, n_documents, n_terms):
                    items, texts = np.nonzero(scores >= least[:, None])
                    hits.append((items, scores[items, texts], ids[block.first + first + texts]))
                    waiting += len(items)
                    if waiting > CELLS:
                        hits, waiting = [_best(*map(np.concatenate, zip(*hits, strict=True)), top)], 0
                        last = np.flatnonzero(np.bincount(hits[0][0], minlength=len(least)) >= top)
                        least[last] = hits[0][1][np.searchsorted(hits[0][0], last, "right") - 1]
        items, scores, ids = _best(*map(np.concatenate, zip(*hits, strict=True)), top)
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(items)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                                         names=["item_id", "doc_id", "score"])

    return documents.mapInArrow(rank, f"item_id {kind}, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", item_id: str = "item_id",
           text: str = "text") -> DataFrame:
    """item_id, rank, doc_id and score of the `top` documents with the highest scores above 0 for each item.

    Equal scores are ranked by ascending doc_id.  A document scores higher the
    more often it holds terms of the item, the rarer these are among documents
    and the shorter it is; scores are whole numbers.  Terms are told apart by
    64-bit hashes.

    Items are answered some millions of characters at a time.  Rows that repeat
    an item count once; different texts under one id are one item with the terms
    of all.  Items and documents without terms, null texts included, are in no
    result.  Documents with a null id rank behind equal ones; of documents that
    share an id each is ranked.  Without items or documents the result is empty.
    """
    spark = documents.sparkSession
    documents = text_column(documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")), "text")
    kind = items.schema[item_id].dataType.simpleString()
    queries = (items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{text}`").cast("string").alias("text"))
               .where(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")).distinct()
               .groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")))
    parts = -(-(queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS)
    found = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for part in range(parts):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        if own.num_rows:
            plan = share_terms(own["text"].to_pylist())
            found = found.union(_ranked(documents, own["item_id"].combine_chunks(), kind, plan, top))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    for keys in (["item_id", "part"], ["item_id"]):
        rows = found if "part" not in keys else found.withColumn("part", F.spark_partition_id() % GROUPS)
        found = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that have most in common with each benchmark item."""
    return search(*(spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark")))
