"""Byte-level BPE encoding of whole texts, long ones in parallel chunks, and decoding.

A token never holds white space after another character, so wherever white
space follows a word every way to split the text has a boundary.  A long text
is cut into chunks that overlap; two neighbours are stitched at the first such
boundary that both see in their overlap.  Each chunk is encoded between its
boundaries on its own, and the parts are put together again in order.  Where an
overlap holds no boundary, because a single token is longer, the chunks around
it are joined before they are encoded.
"""

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.columns import text_column, with_results
from postflow.sources.tables import table_path

#: How texts are split before merges apply; it belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
CHUNK = 1 << 16
OVERLAP = 1 << 10
RESULTS = "n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>"

_BOUNDARY = regex.compile(r"\S(?=\s)")
_LONG_SPACE = regex.compile(r"\s{10000,}+")


class Codec:
    """Encodes and decodes with one vocabulary of ranked byte strings."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._ranks = ranks
        self._split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        """Few texts need it, and it takes as much memory as the other."""
        return tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids; a long run of white space, which would exhaust the splitter's stack, is cut out by hand."""
        parts, done = [], 0
        if len(text) >= 10_000:
            for run in _LONG_SPACE.finditer(text):
                # The last blank of a run belongs to what follows it.
                end = run.end() - (run.end() < len(text))
                parts += [self._ids(self._split, text[done:run.start()]), self._ids(self._whole, text[run.start():end])]
                done = end
        return np.concatenate([*parts, self._ids(self._split, text[done:])])

    @staticmethod
    def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
        return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self._split.decode_bytes(ids.tolist())


@cache
def codec_of(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A file of ranked tokens, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _described(codec: Codec, ids: np.ndarray, keep: bool, digest: bool) -> tuple:
    digests = [hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), codec.decode(ids))] if digest else [None, None]
    return len(ids), *digests, ids.astype(np.int32) if keep else None


def _columns(found: list[tuple]) -> dict[str, pa.Array]:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()))
    names = ("n_tokens", "ids_sha256", "decoded_sha256", "token_ids")
    return {n: pa.array(v, k) for n, v, k in zip(names, zip(*found, strict=True), kinds, strict=True)}


def _encode_chunks(long_texts: DataFrame, shared, chunk: int, overlap: int, keep: bool, digest: bool) -> DataFrame:
    """Digest and encoding of every distinct long text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, text in (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("digest", "text")), strict=True)):
            for at in range(-(-len(text) // chunk)):
                yield pa.RecordBatch.from_pylist([{"digest": name, "at": at, "text": text[at * chunk:(at + 1) * chunk + overlap]}], kinds)

    kinds = pa.schema({"digest": pa.string(), "at": pa.int32(), "text": pa.string()})
    pieces = long_texts.mapInArrow(cut, "digest string, at int, text string").repartition("digest", "at")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            rows = []
            for digest, at, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                opening = _BOUNDARY.search(text, 0, overlap) if at else None
                ending = _BOUNDARY.search(text, chunk, chunk + overlap) if len(text) > chunk else None
                own = text[opening.end() if opening else 0:ending.end() if ending else chunk]
                joined = at > 0 and not opening or len(text) > chunk and not ending
                rows.append((digest, at, bool(opening), own if joined else None,
                             None if joined else codec.encode(own).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(zip(*rows, strict=True), (
                    pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.binary()), strict=True)],
                names=["digest", "at", "opens", "text", "ids"])

    def stitch(table: pa.Table) -> pa.Table:
        codec = codec_of(shared.value)
        parts, waiting = [], []
        for row in table.sort_by("at").to_pylist():
            if row["opens"] and waiting:
                parts.append(codec.encode("".join(waiting)))
                waiting = []
            if row["text"] is None:
                parts.append(np.frombuffer(row["ids"], dtype="<u4"))
            else:
                waiting.append(row["text"])
        if waiting:
            parts.append(codec.encode("".join(waiting)))
        found = _columns([_described(codec, np.concatenate(parts), keep, digest)])
        return pa.table({"digest": table["digest"].slice(0, 1), **found})

    encoded = pieces.mapInArrow(encode, "digest string, at int, opens boolean, text string, ids binary")
    return encoded.groupBy("digest").applyInArrow(stitch, f"digest string, {RESULTS}")


def encode_texts(documents: DataFrame, vocabulary: bytes, text: str = "text", chunk: int = CHUNK,
                 overlap: int = OVERLAP, keep_ids: bool = True, digests: bool = True) -> DataFrame:
    """Every row with its number of tokens, their ids and the digests of the ids and of the decoded bytes.

    Ids are digested as little-endian 32-bit integers.  A null text counts as
    empty and has no tokens.  Repeated texts are encoded alike, whatever their
    ids.  `token_ids` is null unless `keep_ids`, and the digests are unless `digests`.  Input columns named like a
    result, or `digest`, give way to it.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    documents = text_column(documents.drop("digest"), text)
    size = F.length(F.coalesce(F.col(f"`{text}`"), F.lit("")))

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        codec = codec_of(shared.value)
        return _columns([_described(codec, codec.encode(t or ""), keep_ids, digests) for t in batch.column(text).to_pylist()])

    short = with_results(documents.where(size <= chunk), RESULTS, encode)
    long = documents.where(size > chunk).withColumn("digest", F.sha2(F.col(f"`{text}`").cast("binary"), 256))
    texts = long.groupBy("digest").agg(F.first(F.col(f"`{text}`")).alias("text"))
    encoded = _encode_chunks(texts, shared, chunk, overlap, keep_ids, digests)
    results = encoded.columns[1:]
    return short.unionByName(long.drop(*results).join(encoded, "digest").select(*(f"`{c}`" for c in short.columns)))


def decode_texts(encoded: DataFrame, vocabulary: bytes, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Every row with the text its ids stand for in column `text`; null ids give a null text.

    Bytes that are not valid UTF-8, as where ids were cut off, are replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        codec = codec_of(shared.value)
        rows = (r.values for r in batch.column(ids))
        return {text: pa.array([None if r is None else codec.decode(r.to_numpy()).decode(errors="replace")
                                for r in rows], pa.string())}

    return with_results(encoded, f"`{text}` string", decode)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode_texts(documents, read_vocabulary(), keep_ids=False).drop("text", "token_ids")
