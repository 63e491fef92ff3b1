"""Hard negatives against plain loops over small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitflow.llm import negatives

SCHEMA = "vec_id bigint, vector array<double>, label int, id string, score int"


def slow_negatives(rows, every):
    """rows: (id, whole-number vector, label)."""
    out = set()
    for a, x, label in rows:
        if a % every:
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, y, other in rows if i != a)
        for s, p, _ in [r for r in scores if r[2] == label][:5]:
            fit = [(i, -n) for n, i, other in scores if other != label and 30 * -s <= 100 * -n <= 90 * -s]
            out |= {(a, p, rank + 1, i, -s, n) for rank, (i, n) in enumerate(fit[:10])}
    return out


def made_up_vectors(n, size, spread):
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    return [(i, [c + rng.gauss(0, spread) for c in centres[i % 6]], rng.randrange(4)) for i in range(n)]


@pytest.mark.parametrize("spread, scale", [(0.05, 256), (1.0, 8), (0.3, 1 << 25)])
def test_matches_brute_force(spark, monkeypatch, spread, scale):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 40)
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", 70)
    rows = made_up_vectors(400, 8, spread)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = negatives.mine(frame.withColumn("vector", negatives.quantised(F.col("vector"), scale)), F.col("vec_id") % 5 == 0, "vec_id", "label", "vector")
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == slow_negatives([(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows], 5)


def test_odd_rows(spark):
    nan, inf = math.nan, math.inf
    rows = [(0, [1.0, 1.0], 1), (1, [0.9, 0.9], 1), (2, [0.5, 0.5], 2), (3, [0.5, 0.5], 2), (4, [0.6], 2), (5, [], 2), (6, None, 2), (7, [nan, 0.5], 2), (8, [0.5, None], 2),
            (9, [inf, 0.0], 1), (10, [0.5, 0.5], None), (None, [0.5, 0.5], 2), (11, [1e300, 0.5], 2), (2, [0.5, 0.5], 2), (0, [1.0, 1.0], 1)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    mine = lambda f: negatives.mine(f.withColumn("vector", negatives.quantised(F.col("vector"), 10)), F.col("vec_id") == 0, "vec_id", "label", "vector")
    assert sorted(r[1:] for r in mine(frame).collect()) == [(1, 1, 2, 180, 100), (1, 2, 2, 180, 100), (1, 3, 3, 180, 100), (1, 4, 4, 180, 60)]
    assert mine(frame.filter("label = 2")).count() == mine(frame.limit(0)).count() == 0


def test_bounds_spare_most_scores():
    """With anchors close to each other, few rows are scored anew."""
    rng = np.random.default_rng(1)
    row = lambda i, v: type("Row", (), {"id": i, "label": 0, "vector": v.tolist()})
    anchors = negatives.Anchors([row(i, np.array([1000, 0, 0]) + rng.integers(-3, 3, 3)) for i in range(50)])
    search = negatives.Search(anchors, [np.array([[900_000, 1 << 62]])] * 50, True, 5)
    vectors = rng.integers(-600, 600, (5000, 3))
    vectors[:20, 0] = 990
    search.see(np.arange(100, 5100), np.zeros(5000, dtype=np.int64), vectors)
    assert search.rescored <= 20 * 49
    best = sorted(((-int(v @ anchors.vectors[7]), i) for i, v in enumerate(vectors, 100)))[:5]
    assert [(-s, i) for s, i in zip(*map(np.ndarray.tolist, search.found[7][0]))] == best
