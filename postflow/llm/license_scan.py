"""Finds licence names and short licence notices in texts, small changes included.

A notice with at most k edits still holds one of any k + 1 parts of it
unchanged.  An Aho-Corasick automaton finds such parts; only the text around
them is searched for the whole notice with up to k edits.
"""

from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from postflow.llm import words
from postflow.llm.columns import text_column, with_results
from postflow.sources.tables import table_path

#: Licence names that count wherever their words follow each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices that count with a few changed characters, and their labels.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the apache license, version 2.0": "apache",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4.0": "cc-by",
    "licensed under cc by-sa 4.0": "cc-by-sa",
    "licensed under cc by-nc 4.0": "cc-by-nc",
    "licensed under cc by-nd 4.0": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
#: One edit is allowed for each so many characters of a notice.
CHARACTERS_PER_EDIT = 12

RESULTS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, notices array<struct<label: string, start: int, end: int, edits: int>>")


class Notice(NamedTuple):
    label: str
    start: int
    end: int
    edits: int
    length: int


@cache
def _search() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern], dict[str, int]]:
    seeds: dict[str, list[tuple[str, int]]] = {}
    forms, edits = {}, {}
    for notice in NOTICES:
        k = edits[notice] = len(notice) // CHARACTERS_PER_EDIT
        forms[notice] = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={k}}}")
        cuts = [len(notice) * i // (k + 1) for i in range(k + 2)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            seeds.setdefault(notice[a:b], []).append((notice, a))
    automaton = ahocorasick.Automaton()
    for seed, places in seeds.items():
        automaton.add_word(seed, (len(seed), places))
    automaton.make_automaton()
    return automaton, forms, edits


def find_notices(text: str) -> list[Notice]:
    """Notices with their place in code points and their number of edits, in order.

    Where several notices fit overlapping places, that with the fewest edits
    counts, and of those the longest.
    """
    automaton, forms, edits = _search()
    lowered = words.lower_ascii(text)
    searched: dict[str, int] = {}
    found = set()
    for last, (length, places) in automaton.iter(lowered):
        for notice, offset in places:
            begin = last + 1 - length - offset
            low, high = max(0, begin - edits[notice]), begin + len(notice) + edits[notice]
            if high <= searched.get(notice, 0):
                continue
            searched[notice] = high
            if match := forms[notice].search(lowered, low, high):
                found.add(Notice(NOTICES[notice], *match.span(), sum(match.fuzzy_counts), len(notice)))
    kept: list[Notice] = []
    for notice in sorted(found, key=lambda n: (n.start, n.edits / n.length, -n.length)):
        if kept and notice.start < kept[-1].end:
            kept[-1] = min(kept[-1], notice, key=lambda n: (n.edits, -n.length))
        else:
            kept.append(notice)
    return kept


def _named(block: words.Block, phrases: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Place and phrase number of each licence name among the words of a block."""
    places, which = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for number, phrase in enumerate(phrases.values()):
        at = np.flatnonzero(block.hashes[:max(0, len(block.hashes) - len(phrase) + 1)] == phrase[0])
        at = at[words.whole(block, len(phrase))[at]]
        for i in range(1, len(phrase)):
            at = at[block.hashes[at + i] == phrase[i]]
        places.append(at)
        which.append(np.full(len(at), number))
    return np.concatenate(places), np.concatenate(which)


def scan_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every row with the licence names and notices of its text.

    `n_base`, `first_word`, `last_word` and `base_labels` tell of the names:
    how many there are, where the first and the last begin, counted in words,
    and their labels.  `labels` adds those of `notices`.  `score` is 1 for a
    name or an unchanged notice, less for each edit of the best notice, 0 for
    none.  A null or empty text has no words, places or labels.  Rows are
    judged one by one; input columns named like a result give way to it.
    """
    phrases = {p: words.hash_words(p) for p in PHRASES}
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))

    def scan(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        counts, named = [], {}
        labels = list(PHRASES.values())
        for block in words.blocks(batch.column(text), words.ALPHANUMERIC):
            counts.append(block.counts)
            places, which = _named(block, phrases)
            rows = np.searchsorted(block.bounds, places, "right") - 1
            for row, place, number in zip(rows.tolist(), (places - block.bounds[rows]).tolist(), which.tolist(), strict=True):
                named.setdefault(block.first + row, []).append((place, labels[number]))
        notices = [find_notices(t) if t else [] for t in batch.column(text).to_pylist()]
        base = [named.get(i, []) for i in range(batch.num_rows)]
        own = [{label for _, label in names} for names in base]
        every = [a | {n.label for n in b} for a, b in zip(own, notices, strict=True)]
        return {
            "n_words": pa.array(np.concatenate(counts), pa.int64()),
            "n_base": pa.array([len(b) for b in base], pa.int64()),
            "first_word": pa.array([min(b)[0] if b else None for b in base], pa.int64()),
            "last_word": pa.array([max(b)[0] if b else None for b in base], pa.int64()),
            "base_labels": pa.array([",".join(sorted(x)) for x in own], pa.string()),
            "labels": pa.array([",".join(sorted(x)) for x in every], pa.string()),
            "score": pa.array([1.0 if b else max((1 - n.edits / n.length for n in found), default=0.0)
                               for b, found in zip(base, notices, strict=True)], pa.float64()),
            "notices": pa.array([[n._asdict() for n in found] for found in notices], kind),
        }

    return with_results(text_column(documents, text), RESULTS, scan)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names or states."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return scan_licenses(documents).drop("text", "notices")
