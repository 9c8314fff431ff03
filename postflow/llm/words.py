"""Vectorised word splitting and hashing over Arrow string columns.

Texts are scanned as UTF-8 bytes.  A-Z count as a-z unless asked otherwise, and every byte of a
non-ASCII character belongs to a word, so no text is decoded.  A word becomes
a 64-bit hash; jobs compare sequences of these hashes instead of strings.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_WINDOW_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

_CODES = np.arange(256)
#: Words of letters, digits and non-ASCII characters; all else separates.
ALPHANUMERIC = ((_CODES >= 0x30) & (_CODES <= 0x39) | (_CODES >= 0x41) & (_CODES <= 0x5A)
                | (_CODES >= 0x61) & (_CODES <= 0x7A) | (_CODES >= 0x80))
#: Words separated by ASCII white space only.
SPACED = ~((_CODES == 0x20) | (_CODES >= 0x09) & (_CODES <= 0x0D))


class Block(NamedTuple):
    """Some consecutive texts of a column: each word's hash, and where each text's words begin.

    `data` holds the bytes of the texts, `limits` where each text begins in
    them, `starts` and `ends` where each word does.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    limits: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """For each word, the number of its text within the block."""
        return np.repeat(np.arange(self.texts), self.counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64) + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and every other character as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES)
_BYTE_KEYS, _CASED_KEYS = mix(_LOWER), mix(_CODES)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _WINDOW_BYTES + 1), _powers(_INVERSE, _WINDOW_BYTES + 1)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_keys: np.ndarray) -> np.ndarray:
    """A polynomial hash of every span, from running sums over windows of the data.

    A span is cut where windows meet and its parts are added up, so neither
    long texts nor long words need more than one window of scratch memory.
    """
    out = np.zeros(len(starts), dtype=np.uint64)
    for low in range(0, len(data), _WINDOW_BYTES):
        part = data[low:low + _WINDOW_BYTES]
        a, b = np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + len(part), "left")
        if a == b:
            continue
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(byte_keys[part] * _UP[:len(part)], out=sums[1:])
        s, e = starts[a:b] - low, np.minimum(ends[a:b] - low, len(part))
        begun = s < 0
        piece = (sums[e] - sums[np.maximum(s, 0)]) * _DOWN[np.maximum(s, 0)]
        if begun.any():
            # Only the first span can have begun in an earlier window: shift its part by the bytes before.
            piece[:1] *= np.uint64(pow(_BASE, int(-s[0]), 1 << 64))
        out[a:b] += piece
    return mix(out ^ (ends - starts).astype(np.uint64))


def hash_words(phrase: str, word_bytes: np.ndarray = ALPHANUMERIC) -> np.ndarray:
    """The word hashes of one text."""
    return np.concatenate([b.hashes for b in blocks(pa.array([phrase]), word_bytes)])


def blocks(column: pa.Array, word_bytes: np.ndarray, block_bytes: int = BLOCK_BYTES, cased: bool = False) -> Iterator[Block]:
    """Split every text of a string column into words, some megabytes of text at a time.

    Words that differ only in the case of A-Z get the same hash unless `cased`.  Null and empty texts have no words.  A text is never divided between blocks.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    held = column.buffers()[2]
    content = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        limits = offsets[first:last + 1] - offsets[first]
        data = content[offsets[first]:offsets[last]]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[data]
        begins, finishes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        filled = limits[:-1] < limits[1:]
        at_start, at_end = limits[:-1][filled], limits[1:][filled] - 1
        begins[at_start] = inside[1:-1][at_start]
        finishes[at_end] = inside[1:-1][at_end]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        yield Block(first, _hash_spans(data, starts, ends, _CASED_KEYS if cased else _BYTE_KEYS), np.searchsorted(starts, limits, "left"), data,
                    limits, starts, ends)
        first = last


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` words, by its first word; runs may cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = (out + hashes[i:i + n]) * np.uint64(_BASE)
    return mix(out)


def whole(block: Block, size: int) -> np.ndarray:
    """Which runs of `size` words, by their first word, lie inside one text."""
    n = max(0, len(block.hashes) - size + 1)
    room = np.repeat(block.bounds[1:], block.counts)[:n] - np.arange(n)
    return room >= size
