"""Takes passages out of documents that an earlier document holds already.

A passage is a run of at least `size` words.  Not every run is compared.  The
positions 1, 2 and 4 of every seven form a difference cover: whatever the
distance between two places is, modulo seven, two of these positions have it.  So
wherever two documents share a passage, they also share a shorter run, an
anchor, that starts at such a position in both.

1. Anchors, which start at three of seven words, are compared across documents.
2. Where an anchor is found in another document, it is extended: the runs of
   full length around it are compared, and those stay that an earlier document
   holds.

Both times hashes are dealt into ranges.  Before that, each batch settles what
it can and keeps each hash only with the smallest id that has it, so a passage
that very many documents share arrives once from each batch.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import words
from postflow.llm.columns import text_column
from postflow.sources.tables import table_path

SIZE = 13
#: A difference cover: every distance modulo the period lies between two of its positions.
PERIOD, COVER = 7, (1, 2, 4)
#: Characters of text whose documents, or whose hashes, are in one task's hands at a time.
PART_CHARS = 16_000_000
_HALF = np.uint64(32)
_PIECES = "bucket int, done boolean, hashes binary, ids binary, homes binary"
_FOUND = "home int, hashes binary, ids binary"


def _joined(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _compared(hashes: np.ndarray, ids: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether another id, or with `earlier` a smaller one, has the hash of each entry; and whether none smaller has."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
    lengths = np.diff(np.r_[begins, len(hashes)])
    least, greatest = np.repeat(ids[begins], lengths), np.repeat(ids[begins + lengths - 1], lengths)
    found, first = np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=bool)
    found[order], first[order] = ids > least if earlier else least < greatest, ids == least
    return found, first


def _by(groups: np.ndarray, ids: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group with the places of its chosen entries, ordered by id."""
    at = np.flatnonzero(chosen)
    at = at[np.lexsort((ids[at], groups[at]))]
    begins = np.flatnonzero(np.diff(groups[at], prepend=-1))
    for low, high in pairwise([*begins.tolist(), len(at)]):
        yield int(groups[at[low]]), at[low:high]


def _deal(hashes: np.ndarray, ids: np.ndarray, homes: np.ndarray, parts: int, kind: type, earlier: bool) -> pa.Table:
    """The entries of a batch for each range of hashes, less those that are settled within the batch.

    The upper half of a hash says where it goes; `kind` is the type in which the rest is kept.
    """
    found, first = _compared(hashes, ids, earlier)
    buckets = ((hashes >> _HALF) * np.uint64(parts) >> _HALF).astype(np.int32)
    rows = [(bucket, done, hashes[own].astype(kind).tobytes(), ids[own].tobytes(), homes[own].tobytes())
            for done, chosen in ((True, found), (False, first)) for bucket, own in _by(buckets, ids, chosen)]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
    return pa.table({n.split()[0]: pa.array(list(c), k) for n, c, k in zip(_PIECES.split(", "), columns, kinds, strict=True)})


def _settled(pieces: DataFrame, kind: type, earlier: bool) -> DataFrame:
    """The hashes that are found elsewhere, with their ids, by the part that the id's document belongs to."""
    def settle(table: pa.Table) -> pa.Table:
        hashes, ids, homes = (_joined(table[c], k) for c, k in (("hashes", kind), ("ids", np.int64), ("homes", np.int32)))
        done = np.repeat(table["done"].to_numpy(), [len(i) // 8 for i in table["ids"].to_pylist()])
        found = done.copy()
        found[~done], _ = _compared(hashes[~done], ids[~done], earlier)
        own = list(_by(homes, ids, found))
        return pa.table({"home": pa.array([home for home, _ in own], pa.int32()),
                         "hashes": pa.array([hashes[at].tobytes() for _, at in own], pa.binary()),
                         "ids": pa.array([ids[at].tobytes() for _, at in own], pa.binary())})

    return pieces.groupBy("bucket").applyInArrow(settle, _FOUND)


def _keys(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One number for a hash and the document that has it."""
    return words.mix(hashes.astype(np.uint64) ^ words.mix(ids))


def _anchors(block: words.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors for passages of `size` words start in a block, and their hashes."""
    length = size - PERIOD + 1
    every = words.shingles(block.hashes, length)
    position = np.arange(len(block.hashes)) - np.repeat(block.bounds[:-1], block.counts)
    at = np.flatnonzero(words.whole(block, length) & np.isin(position[:len(every)] % PERIOD, COVER))
    return at, every[at]


def _blocks(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[words.Block, np.ndarray, np.ndarray]]:
    """The words of the texts by blocks, with the id of each word's document and whether it has one."""
    for batch in table.to_batches() if isinstance(table, pa.Table) else [table]:
        ids, known = batch.column("doc_id").fill_null(0).to_numpy(), batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        for block in words.blocks(batch.column("text"), words.SPACED, cased=True):
            yield block, ids[block.first + block.rows], known[block.first + block.rows]


def _near(flags: np.ndarray, before: int, after: int) -> np.ndarray:
    """For every place whether a flag stands at most `before` places before it or `after` places behind it."""
    sums, at = np.r_[0, np.cumsum(flags)], np.arange(len(flags))
    return sums[np.minimum(at + after + 1, len(flags))] > sums[np.maximum(at - before, 0)]


def drop_repeated_passages(documents: DataFrame, size: int = SIZE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and kept of every document row.

    `kept` are the words, joined by single spaces, that are left when every
    run of `size` words goes which also stands in a document with a smaller
    id.  Words end at ASCII white space; case counts.  Runs are compared as they
    stand in the input, and are told apart by 64-bit hashes.

    Null and empty texts have no words.  Rows with the same id don't affect each
    other.  Rows without an id neither lose words nor make others lose any.  An
    empty table gives an empty one; other columns are not carried.  `size` is at
    least 8; longer runs have longer anchors.
    """
    if size <= PERIOD:
        raise ValueError(f"passages need more than {PERIOD} words")
    rows = text_column(documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")), "text")
    parts = max(1, -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS))
    # Rows without an id are spread by their texts.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    texts = rows.withColumn("home", F.pmod(spread, F.lit(parts)).cast("int"))

    def deal_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes, first = batch.column("home").to_numpy(), 0
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
            for block, ids, known in _blocks(batch):
                at, hashes = _anchors(block, size)
                at, hashes = at[known[at]], hashes[known[at]]
                found.append((hashes, ids[at], homes[block.first + block.rows[at]]))
            yield from _deal(*map(np.concatenate, zip(*found, strict=True)), parts, np.uint32, False).to_batches()

    def extend(table: pa.Table, anchors: pa.Table) -> pa.Table:
        shared = _keys(_joined(anchors["hashes"], np.uint32), _joined(anchors["ids"], np.int64))
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for block, ids, known in _blocks(table):
            at, hashes = _anchors(block, size)
            flags = np.zeros(len(ids), dtype=bool)
            flags[at] = np.isin(_keys(hashes.astype(np.uint32), ids[at]), shared)
            every = words.shingles(block.hashes, size)
            around = np.flatnonzero(words.whole(block, size) & (_near(flags, 0, PERIOD - 1) & known)[:len(every)])
            found.append((every[around], ids[around]))
        hashes, ids = map(np.concatenate, zip(*found, strict=True))
        home = table["home"][0].as_py() if len(table) else 0
        return _deal(hashes, ids, np.full(len(ids), home, dtype=np.int32), parts, np.uint64, True)

    def remove(table: pa.Table, passages: pa.Table) -> pa.Table:
        repeated = _keys(_joined(passages["hashes"], np.uint64), _joined(passages["ids"], np.int64))
        batches = [pa.RecordBatch.from_arrays([pa.array([], k) for k in (pa.int64(), pa.int64(), pa.int64(), pa.string())], names=results)]
        ids_of = pa.concat_arrays(table["doc_id"].chunks) if len(table) else pa.array([], pa.int64())
        done = 0
        for block, ids, known in _blocks(table):
            every = words.shingles(block.hashes, size)
            flags = np.zeros(len(ids), dtype=bool)
            flags[:len(every)] = words.whole(block, size) & np.isin(_keys(every, ids[:len(every)]), repeated) & known[:len(every)]
            kept = ~_near(flags, size - 1, 0)
            removed = np.r_[0, np.cumsum(~kept)][block.bounds]
            batches.append(pa.RecordBatch.from_arrays(
                [ids_of.slice(done, block.texts), pa.array(block.counts, pa.int64()), pa.array(np.diff(removed), pa.int64()),
                 _texts_of(block, kept)], names=results))
            done += block.texts
        return pa.Table.from_batches(batches)

    results = ["doc_id", "n_words", "n_removed", "kept"]
    anchors = _settled(texts.mapInArrow(deal_anchors, _PIECES), np.uint32, False)
    by_home = texts.groupBy("home")
    passages = _settled(by_home.cogroup(anchors.groupBy("home")).applyInArrow(extend, _PIECES), np.uint64, True)
    return by_home.cogroup(passages.groupBy("home")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def _texts_of(block: words.Block, kept: np.ndarray) -> pa.Array:
    """The kept words of each text of a block, joined by single spaces."""
    own = np.flatnonzero(kept)
    starts, ends, texts = block.starts[own], block.ends[own], block.rows[own]
    # The blank before a word stays with it, unless the word is the first.
    starts = starts - (np.diff(texts, prepend=-1) == 0)
    edges = np.zeros(len(block.data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    data = block.data.copy()
    blanks = starts[starts < block.starts[own]]
    data[blanks] = 0x20
    written = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    lengths = np.bincount(texts, ends - starts, block.texts).astype(np.int64)
    return pa.LargeStringArray.from_buffers(block.texts, pa.py_buffer(np.r_[0, np.cumsum(lengths)].tobytes()),
                                            pa.py_buffer(written.tobytes())).cast(pa.string())


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and the digest of those that don't."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return drop_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
