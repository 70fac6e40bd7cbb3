"""Nearest neighbours against brute force on small invented vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from demandtree.llm import nearest_neighbours as nn

SCHEMA = "vec_id long, embedding array<float>, score string"


def _brute(rows, k):
    sound = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = []
    for q, one in sound.items():
        if q % 5 == 0:
            others = sorted((-float(one @ v), i) for i, v in sound.items() if i != q and len(v) == len(one))
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(others[:k], 1)]
    return sorted(out)


def _found(spark, rows, k):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = nn.nearest_neighbours(table, F.col("vec_id") % 5 == 0, k=k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, found.collect()))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nn, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(300, 8)) * rng.choice([0.01, 1, 50], size=(300, 1)), 3).astype(np.float32)
    vectors[100:180] = vectors[100]          # a group of copies, larger than k
    vectors[180:220] = vectors[180] + rng.normal(size=(40, 8)).astype(np.float32) * 1e-4
    rows = [(i, v.tolist(), "a clashing column") for i, v in enumerate(vectors)]
    rows += [(500, None, None), (505, [], None), (510, [0.0] * 8, None), (515, [1.0, None] * 4, None),
             (520, [float("nan")] * 8, None), (525, [float("inf")] * 8, None), (530, [1.0, 2.0], None), (531, [3.0, 1.0], None),
             (535, [5.0], None), (None, [1.0] * 8, None)]
    got, want = _found(spark, rows, 7), _brute(rows, 7)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want], rtol=1e-12)


def test_few_candidates_no_rows_and_shared_ids(spark):
    assert _found(spark, [(5, [1.0, 0.0], None), (6, [0.5, 1.0], None)], 20) == [(5, 1, 6, 0.5)]
    assert _found(spark, [], 20) == []
    twice = [(5, [1.0, 0.0], None), (5, [2.0, 0.0], None), (6, [3.0, 0.0], None)]
    assert _found(spark, twice, 20) == [(5, 1, 6, 3.0)]


def test_error_bound_holds_in_many_dimensions():
    rng = np.random.default_rng(2)
    for size in (3, 1500):
        vectors = rng.normal(size=(200, size))
        query, place, score = nn.nearest_in_block(np.arange(20), vectors[:20], np.arange(200), vectors, 5)
        exact = vectors[:20] @ vectors.T
        exact[np.arange(20), np.arange(20)] = -np.inf
        assert (place.reshape(20, 5) == np.argsort(-exact, axis=1)[:, :5]).all()
        assert np.allclose(score, exact[query, place])
