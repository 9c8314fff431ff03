"""Finds passages of benchmark items in documents.

An item is cut into windows of ten consecutive words.  A document can hold a
window only if it holds all of the window's shingles, so one necessary shingle
is enough to find candidates: the one that is rarest over all documents.
Where it stands in the window fixes where the window would begin and end in
the document; candidates that would cross the document's ends are dropped and
the rest are compared word by word.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import words
from postflow.llm.columns import text_column, with_results
from postflow.sources.tables import table_path
from postflow.sources.workspace import shared_dir

WINDOW = 10
SHINGLE = 3
#: Windows held in memory at once; a larger benchmark is searched for in several passes.
WINDOWS_PER_PASS = 200_000

RESULTS = ("n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
           "item_ids array<string>, hit_runs array<long>")


class Windows(NamedTuple):
    """Distinct windows: their word hashes (padded with zeros), lengths and items."""

    hashes: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


class Anchors(NamedTuple):
    """Per shingle size, sorted shingle hashes with the window and place of each."""

    size: int
    hashes: np.ndarray
    windows: np.ndarray
    places: np.ndarray


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every distinct window of the items with the items that hold it.

    An item shorter than a window is one window; one without words or text has
    none.  Windows of an item without an id count, though no item is named.
    """
    def cut(batches):
        for batch in batches:
            ids, found, owners = batch.column(0).to_pylist(), [], []
            for block in words.blocks(batch.column(1), words.ALPHANUMERIC):
                for i in range(block.texts):
                    own = block.hashes[block.bounds[i]:block.bounds[i + 1]]
                    for at in range(max(min(len(own), 1), len(own) - window + 1)):
                        found.append(own[at:at + window].tobytes())
                        owners.append(ids[block.first + i])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(owners, pa.string())],
                                             names=["words", "item"])

    rows = items.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{text}`").cast("string"))
    return (rows.mapInArrow(cut, "words binary, item string")
            .groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _load(rows: list, window: int) -> Windows:
    lengths = np.array([len(r["words"]) // 8 for r in rows], dtype=np.int64)
    hashes = np.zeros((len(rows), window), dtype=np.uint64)
    for i, r in enumerate(rows):
        hashes[i, :lengths[i]] = np.frombuffer(r["words"], dtype=np.uint64)
    return Windows(hashes, lengths, [r["items"] for r in rows])


def _shingle_table(windows: Windows, shingle: int) -> list[Anchors]:
    """All shingles of the windows; a window shorter than a shingle counts as one."""
    out = []
    for size in range(1, shingle + 1):
        own = np.flatnonzero(windows.lengths >= size if size == shingle else windows.lengths == size)
        parts = []
        for at in range(windows.hashes.shape[1] - size + 1):
            fits = own[windows.lengths[own] >= at + size]
            value = np.zeros(len(fits), dtype=np.uint64)
            if len(fits):
                value = words.shingles(windows.hashes[fits, at:at + size].ravel(), size)[::size]
            parts.append((value, fits, np.full(len(fits), at)))
        hashes, owners, places = map(np.concatenate, zip(*parts, strict=True))
        if len(hashes):
            order = np.argsort(hashes, kind="stable")
            out.append(Anchors(size, hashes[order], owners[order], places[order]))
    return out


def _held(sorted_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the values that occur among the sorted hashes; a small bitmap rules out most."""
    bits = np.zeros(1 << 22, dtype=bool)
    shift = np.uint64(42)
    bits[sorted_hashes >> shift] = True
    maybe = np.flatnonzero(bits[values >> shift])
    at = np.searchsorted(sorted_hashes, values[maybe])
    return maybe[sorted_hashes[np.minimum(at, len(sorted_hashes) - 1)] == values[maybe]]


def _rarest(documents: DataFrame, text: str, windows: Windows, tables: list[Anchors]) -> list[Anchors]:
    """For each window the shingle that occurs least often in all the documents."""
    out = []
    for table in tables:
        known = np.unique(table.hashes)
        shared = documents.sparkSession.sparkContext.broadcast(known)

        def count(batches, shared=shared, size=table.size):
            total = np.zeros(len(shared.value), dtype=np.int64)
            for batch in batches:
                for block in words.blocks(batch.column(0), words.ALPHANUMERIC):
                    values = words.shingles(block.hashes, size)[words.whole(block, size)]
                    found = values[_held(shared.value, values)]
                    total += np.bincount(np.searchsorted(shared.value, found), minlength=len(total))
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

        counted = documents.select(text).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
        seen = np.zeros(len(known), dtype=np.int64)
        for row in counted.toLocalIterator():
            seen[row["at"]] = row["n"]
        often = seen[np.searchsorted(known, table.hashes)]
        order = np.lexsort((table.hashes, often, table.windows))
        best = order[np.r_[True, np.diff(table.windows[order]) != 0]]
        best = best[np.argsort(table.hashes[best], kind="stable")]
        out.append(Anchors(table.size, table.hashes[best], table.windows[best], table.places[best]))
    return out


def _matches(block: words.Block, windows: Windows, tables: list[Anchors]) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence in a block of documents."""
    starts, found = [], []
    begin, end = np.repeat(block.bounds[:-1], block.counts), np.repeat(block.bounds[1:], block.counts)
    for table in tables:
        values = words.shingles(block.hashes, table.size)
        at = _held(table.hashes, values)
        low = np.searchsorted(table.hashes, values[at], "left")
        many = np.searchsorted(table.hashes, values[at], "right") - low
        row = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at = np.repeat(at, many)
        window, start = table.windows[row], at - table.places[row]
        length = windows.lengths[window]
        fits = (start >= begin[at]) & (start + length <= end[at])
        window, start, length = window[fits], start[fits], length[fits]
        for i in range(windows.hashes.shape[1]):
            here = block.hashes[np.minimum(start + i, len(block.hashes) - 1)]
            same = (here == windows.hashes[window, i]) | (i >= length)
            window, start, length = window[same], start[same], length[same]
        starts.append(start)
        found.append(window)
    return np.concatenate(starts), np.concatenate(found)


def _runs(covered: np.ndarray) -> np.ndarray:
    """Start and end of every stretch of true values, in turn."""
    return np.flatnonzero(np.diff(np.r_[False, covered, False]))


def find_passages(documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, shingle: int = SHINGLE,
                  windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """Every document row with the words and items of the benchmark that it repeats.

    `hit_runs` lists first word and end of each repeated stretch in turn.  Rows
    are judged one by one, so repeated rows and null ids are kept; a null or
    empty text has no words and no hits.  An item without text or words is
    ignored; passages of one without an id count, but it is in no list of items.
    Equal items all count.  Input columns named like a result give way to it.  Without documents or items the result is empty or clean.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    cut = item_windows(items, item_id, item_text, window).checkpoint()
    passes = max(1, -(-cut.count() // windows_per_pass))
    documents = text_column(documents, text)
    found = documents
    for number in range(passes):
        part = cut.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == number)
        index = _load(part.collect(), window)
        tables = _rarest(documents, text, index, _shingle_table(index, shingle))
        shared = spark.sparkContext.broadcast((index, tables))

        def search(batch, shared=shared, again=number > 0):
            index, tables = shared.value
            counts, runs, ids = [], [], []
            for block in words.blocks(batch.column(text), words.ALPHANUMERIC):
                counts.append(block.counts)
                hit: dict[int, list[int]] = {}
                own_runs: list = [[]] * block.texts
                own_ids: list = [[]] * block.texts
                starts, windows = _matches(block, index, tables) if tables and len(block.hashes) else ([], [])
                for n, row in enumerate((np.searchsorted(block.bounds, starts, "right") - 1).tolist()):
                    hit.setdefault(row, []).append(n)
                for row, which in hit.items():
                    covered = np.zeros(block.counts[row] + 1, dtype=np.int32)
                    np.add.at(covered, starts[which] - block.bounds[row], 1)
                    np.add.at(covered, starts[which] - block.bounds[row] + index.lengths[windows[which]], -1)
                    own_runs[row] = _runs(np.cumsum(covered[:-1]) > 0).tolist()
                    own_ids[row] = sorted({i for w in set(windows[which].tolist()) for i in index.items[w]})
                runs += own_runs
                ids += own_ids
            counts = np.concatenate(counts)
            if again:
                for i, (old_runs, old_ids) in enumerate(zip(batch.column("hit_runs").to_pylist(),
                                                            batch.column("item_ids").to_pylist(), strict=True)):
                    if old_runs:
                        covered = np.zeros(counts[i], dtype=bool)
                        for a, b in zip((old_runs + runs[i])[::2], (old_runs + runs[i])[1::2], strict=True):
                            covered[a:b] = True
                        runs[i], ids[i] = _runs(covered).tolist(), sorted({*old_ids, *ids[i]})
            hits = [sum(r[1::2]) - sum(r[::2]) for r in runs]
            return {
                "n_words": pa.array(counts, pa.int64()),
                "n_hit": pa.array(hits, pa.int64()),
                "n_items": pa.array([len(i) for i in ids], pa.int64()),
                "items_sha256": pa.array([hashlib.sha256(",".join(i).encode()).hexdigest() for i in ids], pa.string()),
                "contaminated": pa.array([h > 0 for h in hits], pa.bool_()),
                "item_ids": pa.array(ids, pa.list_(pa.string())),
                "hit_runs": pa.array(runs, pa.list_(pa.int64())),
            }

        found = with_results(found, RESULTS, search)
        if passes > 1:
            found = found.checkpoint()
    return found


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item, and how much of them."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_passages(documents, items).drop("text", "item_ids", "hit_runs")
