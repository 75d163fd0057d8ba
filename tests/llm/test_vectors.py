"""Operators on embeddings, compared with brute force on small made-up vectors."""

import random
from collections import Counter

import numpy as np
import pytest

from smogcast.llm import hard_negatives, vector_duplicates, whitening

ODD = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 0.0]]


def test_whitening_by_brute_force(spark):
    rnd = np.random.default_rng(3)
    distinct = (rnd.normal(size=(60, 5)) @ rnd.normal(size=(5, 5)) * 40 + 1000).astype(int).tolist()
    rows = [(i, distinct[i % 60] if i < 90 else distinct[0], "z") for i in range(4000)] + [(4001, [1, None], ""), (4002, None, ""), (None, [1, 2], "")]
    table = spark.createDataFrame(rows, "vec_id long, x array<long>, weight string")
    for by_copies in (False, True):
        weights = Counter(tuple(r[1]) for r in rows[:4000]) if by_copies else dict.fromkeys(map(tuple, distinct), 1)
        x, w = np.array(list(weights)), np.array(list(weights.values()))
        n, sums = w.sum(), w @ x
        v = np.cov(x.T, bias=True, fweights=w)
        got = whitening.whiten(table, by_copies, most=3).collect()
        assert len(got) == 4000 and {r.n for r in got} == {n}
        assert got[0].explained == pytest.approx(sorted(np.linalg.eigvalsh(v) / np.trace(v))[:1:-1]) and got[0].identity_error < 1e-9
        by_id = {r.vec_id: r for r in got}
        assert all(int(by_id[i].deviation) == sum((int(n) * c - int(s)) ** 2 for c, s in zip(rows[i][1], sums)) for i in range(100))
        white = np.array([by_id[distinct.index(list(k))].whitened for k in weights])
        assert np.allclose((white * w[:, None]).T @ white / n, np.eye(3), atol=1e-9)
        assert np.allclose((white * np.sqrt(np.sort(np.linalg.eigvalsh(v))[:1:-1])) ** 2 @ np.ones(3) <= ((x - sums / n) ** 2).sum(1) + 1e-6, True)


def test_whitening_of_vectors_without_spread(spark):
    schema = "vec_id long, x array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).isEmpty()
    one = whitening.whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], schema)).collect()
    assert [(r.vec_id, r.n, int(r.deviation), r.whitened) for r in sorted(one)] == [(1, 1, 0, []), (2, 1, 0, [])]


def test_sums_of_squares_beyond_64_bits():
    assert whitening.squared_lengths(np.array([[2**40, 3], [0, 1]])).to_pylist() == [2**80 + 9, 1]


@pytest.mark.parametrize("block", [512, 9])
def test_similar_vectors_by_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates.in_block_pairs, "__defaults__", (block,))
    rnd = np.random.default_rng(5)
    rows = []
    for group, (size, noise) in enumerate([(40, 0.02), (30, 0.045), (3, 0.01)] + [(1, 0)] * 40):
        centre = rnd.normal(size=16) / 4
        rows += [(group % 2 + (k % 10 == 9), (centre + noise * rnd.normal(size=16)).tolist()) for k in range(size)]
    rows += [rows[0]] * 20 + [(0, [2 * c for c in rows[0][1]]), (None, rows[0][1]), (None, rows[0][1]), (0, [0.0] * 16)] + [(0, v) for v in ODD]
    x = np.array([v if v and len(v) == 16 else [0.0] * 16 for _, v in rows])
    x = x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]
    linked = (x @ x.T >= 0.93) & np.array([[a == b and a is not None for b, _ in rows] for a, _ in rows])
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.array([min([root[i], *root[linked[i]]]) for i in range(len(rows))])
    table = spark.createDataFrame([(i, a, v, 0) for i, (a, v) in enumerate(rows)], "vec_id long, label int, embedding array<double>, fp int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.similar_vectors(table).collect()}
    assert got == {i: (linked[i].sum(), root[i]) for i in range(len(rows))}


def test_most_pairs_at_the_threshold_share_pivots(spark):
    rnd = np.random.default_rng(6)
    x = vector_duplicates.unit(rnd.normal(size=(1500, 64)))
    aside = rnd.normal(size=x.shape)
    aside = vector_duplicates.unit(aside - (aside * x).sum(axis=1)[:, None] * x)
    near = 0.931 * x + (1 - 0.931**2) ** 0.5 * aside
    table = spark.createDataFrame([(i, 1, v) for i, v in enumerate([*x.tolist(), *near.tolist()])], "vec_id long, label int, embedding array<double>")
    found = vector_duplicates.similar_vectors(table).where("n_links > 0").count()
    assert found >= 0.97 * len(table.collect())


def test_no_vectors(spark):
    assert vector_duplicates.similar_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).isEmpty()
    empty = spark.createDataFrame([], "vec_id long, label int, x array<long>")
    assert hard_negatives.hard_negatives(empty, empty).isEmpty()


@pytest.mark.parametrize("shape", [(1, 1, 1), (7, 33, 65), (70, 64, 130)])
def test_strassen_is_exact(shape):
    rnd = np.random.default_rng(7)
    a, b = rnd.integers(-2**25, 2**25, shape[:2]), rnd.integers(-2**25, 2**25, shape[1:])
    assert (hard_negatives.strassen(a, b, 4) == a @ b).all()


def test_hard_negatives_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", 40)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 4)
    rnd = random.Random(8)
    rows = {i: (rnd.randrange(3), [rnd.randrange(-3, 9) for _ in range(4)]) for i in range(200)}
    rows[200] = (7, [5, 5, 5, 5])  # no other row has its label
    anchors = range(0, 201, 10)
    table = [(i, *r, 0) for i, r in rows.items()] + [(3, *rows[3], 0), (4, 99, [9] * 4, 0), (None, 1, [9] * 4, 0), (300, None, [9] * 4, 0), (301, 1, None, 0), (302, 1, [None], 0)]
    frame = spark.createDataFrame(table, "vec_id long, label int, x array<long>, rank int")

    def best(anchor, fits):
        scored = [(-sum(a * b for a, b in zip(rows[anchor][1], x)), i) for i, (label, x) in rows.items() if i != anchor and fits(label == rows[anchor][0])]
        return [(i, -s) for s, i in sorted(scored)]

    want = set()
    for a in anchors:
        for p, score in best(a, lambda same: same)[:5]:
            inside = [(i, s) for i, s in best(a, lambda same: not same) if 80 * score <= 100 * s <= 100 * score][:5]
            want |= {(a, p, k + 1, i, score, s) for k, (i, s) in enumerate(inside)}
    got = hard_negatives.hard_negatives(frame.where("vec_id % 10 = 0"), frame).collect()
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want
