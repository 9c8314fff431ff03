import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from postflow.llm import token_alignment


def plain_version(rows):
    """Walk through every text byte by byte, with each tokenizer's own library."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.WITH_SPACES))
    characters = token_alignment._byte_characters()
    measured, times = [], Counter()
    for doc_id, text in rows:
        a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(characters[c] for c in byte_level.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
                   for i in b]
        if b"".join(a_bytes) != b"".join(b_bytes):
            a, b, a_bytes, b_bytes = [], [], [], []
        spread = [[i for i, t in enumerate(own) for _ in t] for own in (a_bytes, b_bytes)]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(*spread, strict=True)))]
        groups, open_a, open_b = [], [], []
        for at, (i, j) in enumerate(zip(*spread, strict=True), 1):
            last_a, last_b = (at == len(own) or own[at] != own[at - 1] for own in spread)
            open_a += [a[i]] * last_a
            open_b += [b[j]] * last_b
            if last_a and last_b:
                groups.append((open_a, open_b))
                open_a, open_b = [], []
        times.update(links)
        measured.append((doc_id, a, b, groups, links))
    highest = defaultdict(int)
    for (_, j), n in times.items():
        highest[j] = max(highest[j], n)
    written = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    return sorted(((doc_id, len(a), len(b), len(groups), len(links), sum(times[k] == highest[k[1]] for k in links), sum(times[k] for k in links),
                    hashlib.sha256(written(groups).encode()).hexdigest() if a else "", sum(len(x) * len(y) for x, y in groups))
                   for doc_id, a, b, groups, links in measured), key=str)


@pytest.mark.parametrize(("matrix_bytes", "block_bytes"), [(1 << 19, 1 << 25), (40, 2000)])
def test_equals_walking_byte_by_byte(spark, monkeypatch, matrix_bytes, block_bytes):
    monkeypatch.setattr(token_alignment, "MATRIX_BYTES", matrix_bytes)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    rnd = random.Random(4)
    parts = ["understanding", "tokenisation", " ", "  ", "\n", "日本語", "é", "😀", "<|endoftext|>", "<s>", "▁", "1234", "don't", " the", "\t", "ﬁ"]
    rows = [(i, "".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 40)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, " "), (None, "no id"), (0, rows[0][1]), rows[1], (503, "word " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = token_alignment.align_tokens(docs, token_alignment.read_tokenizers())
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_version(rows)


def test_products_equal_dense_ones():
    rnd = np.random.default_rng(1)
    left, right = rnd.random((9, 14)) < 0.2, rnd.random((14, 11)) < 0.2
    sparse = [token_alignment.Sparse.of(*np.nonzero(m), len(m)) for m in (left, right)]
    found = token_alignment.product(*sparse, 11)
    assert np.column_stack([found.rows, found.columns]).tolist() == np.argwhere(left.astype(int) @ right).tolist()


def test_links_within_groups():
    found = token_alignment.group_links(np.array([0, 0, 1]), np.array([0, 1, 1]))
    assert list(zip(found.rows.tolist(), found.columns.tolist(), strict=True)) == [(0, 0), (1, 0), (2, 1), (2, 2)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, token_alignment.read_tokenizers()).collect() == []
