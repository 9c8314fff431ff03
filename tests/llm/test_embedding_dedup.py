"""Near-equal embeddings against a comparison of all pairs, on made-up vectors."""

import numpy as np

from postflow.llm.embedding_dedup import near_vectors


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = np.repeat(centres, 8, axis=0) + 0.12 * rng.standard_normal((320, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(400, rows[5][1], 1), (400, rows[5][1], 1)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, rows[5][1], None), (503, [float("nan")] + [1.0] * 15, 1), (504, [], 1)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    least = np.array([r[0] for r in rows])
    for _ in rows:
        least = np.where(linked, least[None, :], 1 << 30).min(axis=1)
    want = sorted((r[0], int(n) - 1, int(c), bool(r[0] == c)) for r, n, c in zip(rows, linked.sum(axis=1), least, strict=True))
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    for block_values in (1 << 19, 500):
        got = sorted(map(tuple, near_vectors(frame, block_values=block_values).collect()))
        assert [r for r in got if r[0] >= 500] == [(i, 0, i, True) for i in range(500, 505)]
        assert [r for r in got if r[0] < 500] == want


def test_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(5)
    group = rng.standard_normal(32) + 0.02 * rng.standard_normal((3000, 32))
    pairs = np.repeat(rng.standard_normal((300, 32)), 2, axis=0)
    pairs[1::2] += 0.3 * rng.standard_normal((300, 32))
    unit = pairs / np.linalg.norm(pairs, axis=1, keepdims=True)
    want = {2 * i for i in np.flatnonzero((unit[::2] * unit[1::2]).sum(axis=1) >= 0.93).tolist()}
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([pairs, group]))]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(want) > 250
    assert {r.component_id for r in got if r.vec_id < 600 and not r.kept} == want
    assert {(r.component_id, r.n_links) for r in got if r.vec_id >= 600} == {(600, 2999)}


def test_groups_joined_by_one_link(spark):
    """Two dense groups 24 degrees apart; one vector of each leans towards the other group."""
    rng = np.random.default_rng(7)
    degrees = np.r_[rng.uniform(0, 0.1, 60), 2, 22.5, rng.uniform(24, 24.1, 60)]
    rows = [(i, [float(np.cos(a)), float(np.sin(a))], 1) for i, a in enumerate(np.radians(degrees))]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.component_id for r in got} == {0}
    assert {r.vec_id: r.n_links for r in got} == {i: 61 if i in (60, 61) else 60 for i in range(122)}
