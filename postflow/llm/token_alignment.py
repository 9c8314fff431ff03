"""Aligns the tokens that two tokenizers make of the same texts.

Each tokenizer gives a sparse matrix that says which token covers which byte.
The product of one with the transpose of the other holds an entry wherever two
tokens overlap: these are the links.  Bytes where tokens of both end cut the
tokens into groups, and the product of the matrices of tokens and groups links
all tokens of a group.

How often two ids are linked is summed over the whole corpus.  Texts are
measured in blocks, so each pair of ids is counted and looked up once a block,
however often it occurs.
"""

import base64
import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.byte_bpe import Codec
from postflow.llm.columns import pieces, text_column
from postflow.sources.tables import table_path
from postflow.sources.workspace import run_dir

BYTE_LEVEL, WITH_SPACES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text whose links are counted together before they are shuffled.
BLOCK_BYTES = 32 << 20
#: Bytes of text whose matrices are held at once.
MATRIX_BYTES = 1 << 19
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")


class Sparse(NamedTuple):
    """A matrix of ones: the columns of row i stand from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> "Sparse":
        """The matrix with these entries, which are ordered by row."""
        return cls(np.r_[0, np.cumsum(np.bincount(rows, minlength=n_rows))], columns)

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; quickest where they are nearly in order."""
    ordered = np.sort(values, kind="stable")
    return ordered[np.diff(ordered, prepend=-1) > 0]


def product(left: Sparse, right: Sparse, width: int) -> Sparse:
    """Where the product of two matrices is not zero, row by row after Gustavson.

    A row of the result unites the rows of `right` that the left row's entries name.  `width` is the number of
    columns of `right`.
    """
    rows, begins = left.rows, right.starts[left.columns]
    lengths = right.starts[left.columns + 1] - begins
    if (lengths != 1).any():
        ends = np.cumsum(lengths)
        rows, begins = np.repeat(rows, lengths), np.arange(ends[-1]) + np.repeat(begins - ends + lengths, lengths)
    entries = _distinct(rows * width + right.columns[begins])
    return Sparse.of(entries // width, entries % width, len(left.starts) - 1)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> Sparse:
    """Tokens of A by the tokens of B that share a byte with them; both cover the same bytes without gaps."""
    size = int(a_ends[-1]) if len(a_ends) else 0
    by_byte = Sparse(np.arange(size + 1), np.repeat(np.arange(len(b_ends)), np.diff(b_ends, prepend=0)))
    return product(Sparse(np.r_[0, a_ends], np.arange(size)), by_byte, max(1, len(b_ends)))


def group_links(a_groups: np.ndarray, b_groups: np.ndarray) -> Sparse:
    """Tokens of A by the tokens of B in the same group, given the ascending group of each token."""
    groups = int(a_groups[-1]) + 1 if len(a_groups) else 0
    members = Sparse.of(b_groups, np.arange(len(b_groups)), groups)
    return product(Sparse(np.arange(len(a_groups) + 1), a_groups), members, max(1, len(b_groups)))


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level vocabulary (A) and a sentencepiece model (B), with the bytes of every token."""

    def __init__(self, byte_level: bytes, model: bytes):
        characters = _byte_characters()
        vocabulary = {i: bytes(characters[c] for c in token) for token, i in json.loads(byte_level)["model"]["vocab"].items()
                      if all(c in characters for c in token) and token != "<|endoftext|>"}
        # Ids follow the order of merges, so they serve as ranks.
        self._codec = Codec(b"\n".join(base64.b64encode(token) + b" %d" % i for i, token in vocabulary.items()))
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = [self._piece(i) for i in range(self._pieces.get_piece_size())]
        self.a_lengths = np.zeros(max(vocabulary) + 1, dtype=np.int64)
        self.a_lengths[list(vocabulary)] = [len(token) for token in vocabulary.values()]
        self.b_lengths = np.array([len(token) for token in self.b_bytes])
        self.n_ids = max(len(self.a_lengths), len(self.b_lengths))
        powers = 10 ** np.arange(len(str(self.n_ids)) - 1, -1, -1)
        numbers = np.arange(self.n_ids)[:, None]
        # Each id as text behind a sign, and which of these characters it needs.
        self.written = np.pad((numbers // powers % 10 + ord("0")).astype(np.uint8), ((0, 0), (1, 0)))
        self.used = np.pad(np.maximum(numbers, 1) >= powers, ((0, 0), (1, 0)), constant_values=True)
        self.widths = self.used.sum(axis=1)

    def _piece(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both; none if a tokenizer changes the text."""
        nothing = np.zeros(0, dtype=np.int64)
        if not text:
            return nothing, nothing
        b = self._pieces.encode(text, num_threads=1)
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return nothing, nothing
        return self._codec.encode(" " + text).astype(np.int64), np.array(b, dtype=np.int64)


@cache
def _tokenizers(byte_level: bytes, model: bytes) -> Tokenizers:
    return Tokenizers(byte_level, model)


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The files of both tokenizers, by default from the folder that TOKENIZER_DIR names."""
    found = []
    for name in (BYTE_LEVEL, WITH_SPACES):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            found.append(file.read())
    return found[0], found[1]


def _write_groups(both: Tokenizers, a: np.ndarray, a_groups: np.ndarray, b: np.ndarray, b_groups: np.ndarray,
                  opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids as text, `a1,a2|b1;a3|b2,b3`, and the length of each group in it.

    A group of `opening` has nothing before it, any other a semicolon.
    """
    a_at = np.arange(len(a)) + np.r_[0, np.cumsum(np.bincount(b_groups))][a_groups]
    b_at = np.arange(len(b)) + np.cumsum(np.bincount(a_groups))[b_groups]
    ids, groups = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.int64)
    ids[a_at], ids[b_at], groups[a_at], groups[b_at] = a, b, a_groups, b_groups
    written, used, widths = both.written[ids], both.used[ids], both.widths[ids]
    written[:, 0] = ord(",")
    first_a, first_b = (at[np.diff(own, prepend=-1) > 0] for at, own in ((a_at, a_groups), (b_at, b_groups)))
    written[first_a, 0], written[first_b, 0] = ord(";"), ord("|")
    used[first_a[opening], 0] = False
    widths[first_a[opening]] -= 1
    return written.ravel()[np.flatnonzero(used)], np.bincount(groups, widths, len(first_a)).astype(np.int64)


def align(texts: list[str | None], both: Tokenizers) -> dict[str, np.ndarray | list]:
    """The counts and the digest of groups of each text, and the linked pairs of ids with how often each occurs.

    `pairs` is ordered by text; `bounds` says where the pairs of each text begin.
    """
    known = {t: both.encode(t) for t in set(texts)}
    encoded = [known[t] for t in texts]
    a, b = (np.concatenate([e[i] for e in encoded]) if encoded else np.zeros(0, np.int64) for i in (0, 1))
    a_ends, b_ends = np.cumsum(both.a_lengths[a]), np.cumsum(both.b_lengths[b])
    n_a, n_b = (np.array([len(e[i]) for e in encoded], dtype=np.int64) for i in (0, 1))
    limits = np.r_[0, a_ends][np.r_[0, np.cumsum(n_a)]]
    counts = {"n_a": n_a, "n_b": n_b} | {c: np.zeros(len(texts), dtype=np.int64) for c in COUNTS[2:]}
    a_stops, b_stops = np.zeros(limits[-1] + 1, dtype=bool), np.zeros(limits[-1] + 1, dtype=bool)
    a_stops[a_ends], b_stops[b_ends] = True, True
    shared = np.flatnonzero(a_stops & b_stops)
    digests = [hashlib.sha256() for _ in texts]
    keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    done = 0
    while done < limits[-1]:
        # Up to the last common end within reach, or the next one if a group is longer.
        last = max(int(np.searchsorted(shared, done + MATRIX_BYTES, "right")) - 1, int(np.searchsorted(shared, done, "right")))
        end = int(shared[last])
        ends = shared[np.searchsorted(shared, done, "right"):last + 1] - done
        (a_now, a_to), (b_now, b_to) = ((ids[slice(*np.searchsorted(e, (done, end), "right"))],
                                         e[slice(*np.searchsorted(e, (done, end), "right"))] - done)
                                        for ids, e in ((a, a_ends), (b, b_ends)))
        a_groups, b_groups = (np.cumsum(last) - last for last in (b_stops[a_to + done], a_stops[b_to + done]))
        owner = np.searchsorted(limits, ends + done, "left") - 1
        linked = overlaps(a_to, b_to)
        of_link = owner[a_groups[linked.rows]]
        sizes = np.bincount(a_groups, minlength=len(ends)) * np.bincount(b_groups, minlength=len(ends))
        for name, values, weights in (("n_groups", owner, None), ("n_links", of_link, None), ("n_group_links", owner, sizes)):
            counts[name] += np.bincount(values, weights, len(texts)).astype(np.int64)
        key, n = np.unique((of_link * both.n_ids + a_now[linked.rows]) * both.n_ids + b_now[linked.columns], return_counts=True)
        keys.append(key)
        times.append(n)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        opening = starts[limits[owner[starts]] >= done]
        written, lengths = _write_groups(both, a_now, a_groups, b_now, b_groups, opening)
        to = np.r_[0, np.cumsum(lengths)][np.r_[starts, len(owner)]]
        for text, low, high in zip(owner[starts].tolist(), to[:-1].tolist(), to[1:].tolist(), strict=True):
            digests[text].update(written[low:high])
        done = end
    # A long text is met in several steps.
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(key), dtype=np.int64)
    np.add.at(total, at, np.concatenate(times))
    return counts | {"groups_sha256": [d.hexdigest() if n else "" for d, n in zip(digests, n_a.tolist(), strict=True)],
                     "pairs": key % both.n_ids ** 2, "times": total,
                     "bounds": np.searchsorted(key, np.arange(len(texts) + 1) * both.n_ids ** 2)}


def _measured(documents: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """Each row's counts, digest and linked pairs of ids, with the block that it belongs to."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizers)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*shared.value)
        room, block = 0, 0
        for batch in (p for b in batches for p in pieces(b)):
            if room <= 0:
                room, block = BLOCK_BYTES, uuid.uuid4().int >> 65
            room -= batch.nbytes
            found = align(batch.column("text").to_pylist(), both)
            spans = list(zip(found["bounds"][:-1].tolist(), found["bounds"][1:].tolist(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * batch.num_rows, pa.int64()), batch.column("doc_id"),
                 *(pa.array(found[c], pa.int64()) for c in COUNTS), pa.array(found["groups_sha256"], pa.string()),
                 *(pa.array([found[c][low:high].tobytes() for low, high in spans], pa.binary()) for c in ("pairs", "times"))],
                names=["block", "doc_id", *COUNTS, "groups_sha256", "pairs", "times"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return documents.mapInArrow(measure, f"block long, doc_id {kind}, {counts}, groups_sha256 string, pairs binary, times binary")


def _longs(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64)


def _pairs_of_blocks(measured: DataFrame) -> DataFrame:
    """block, pair and n: how often each pair of ids is linked in each block; a pair may have several rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks).tolist():
                own = batch.filter(pa.array(blocks == block))
                pairs, at = np.unique(_longs(own.column("pairs")), return_inverse=True)
                n = np.zeros(len(pairs), dtype=np.int64)
                np.add.at(n, at, _longs(own.column("times")))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(n)],
                                                 names=["block", "pair", "n"])

    return measured.select("block", "pairs", "times").mapInArrow(count, "block long, pair long, n long")


def align_tokens(documents: DataFrame, tokenizers: tuple[bytes, bytes], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and, for every row, how its tokens under tokenizer A and tokenizer B correspond.

    n_a and n_b count the tokens, n_groups the groups, n_links the pairs of
    tokens that overlap and n_group_links those that share a group.  A pair of
    ids counts as often as it is linked in all rows together: n_best are the
    links whose count is the highest that their B id reaches with any A id, and
    count_sum adds the counts of all links.  groups_sha256 is the digest of
    the groups' ids, empty without tokens.

    Null and empty texts, and texts that a tokenizer does not reproduce, have
    no tokens and zeros.  Rows with a null or repeated id are each returned and
    counted; an empty table gives an empty one.  Other columns are not carried.
    """
    spark = documents.sparkSession
    rows = text_column(documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), "text")
    path = run_dir(spark, "token-alignment")
    _measured(rows, tokenizers).write.parquet(path)
    measured = spark.read.parquet(path)
    n_ids = _tokenizers(*tokenizers).n_ids
    _pairs_of_blocks(measured).write.parquet(f"{path}-pairs")
    linked = spark.read.parquet(f"{path}-pairs")
    totals = linked.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.pmod("pair", F.lit(n_ids)))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    known = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    looked_up = linked.select("block", "pair").join(known, "pair")

    def describe(texts: pa.Table, counted: pa.Table) -> pa.Table:
        order = np.argsort(pairs := counted["pair"].to_numpy())
        at = order[np.searchsorted(pairs, _longs(texts["pairs"]), sorter=order)]
        times = _longs(texts["times"])
        bounds = np.r_[0, np.cumsum([len(p) // 8 for p in texts["pairs"].to_pylist()])]
        for name, value in (("n_best", counted["best"].to_numpy()), ("count_sum", counted["total"].to_numpy())):
            sums = np.r_[0, np.cumsum(times * value[at])]
            texts = texts.append_column(name, pa.array(np.diff(sums[bounds]), pa.int64()))
        return texts.select(results)

    results = ["doc_id", *COUNTS[:4], "n_best", "count_sum", "groups_sha256", COUNTS[4]]
    kinds = dict(measured.dtypes) | {"n_best": "bigint", "count_sum": "bigint"}
    return (measured.groupBy("block").cogroup(looked_up.groupBy("block"))
            .applyInArrow(describe, ", ".join(f"{c} {kinds[c]}" for c in results)))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentencepiece model correspond in each document."""
    return align_tokens(spark.read.parquet(table_path(data_dir, "documents")), read_tokenizers())
