"""Hard negatives against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skypulse.llm import hard_negatives as H


def _by_hand(rows, asks, positives=5, negatives=10, low=30, high=90):
    want = set()
    for i, label, v in {(i, label, tuple(v)) for i, label, v in rows if asks(i)}:
        score = lambda r: sum(a * b for a, b in zip(v, r[2]))
        ranked = sorted(((-score(r), r[0], r[1]) for r in rows if r[0] != i))
        for s, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and low * -s <= 100 * -r[0] <= high * -s][:negatives]
            want |= {(i, positive, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(fits)}
    return want


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_equals_all_pairs(spark, spread, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 10, (12, 6))
    vectors = np.floor((centres[rng.integers(12, size=700)] + rng.normal(0, spread, (700, 6))) * rng.choice([1, 1, 5], (700, 1)))
    rows = [(k, int(rng.integers(4)), v.tolist()) for k, v in enumerate(vectors)]
    rows += [(k, 1, rows[5][2]) for k in range(700, 730)] + [(730, 2, [0.0] * 6)]  # ties, and a vector of length zero
    odd = [(None, 1, [1.0] * 6), (900, None, [1.0] * 6), (910, 1, None), (920, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (930, 1, [float("nan")] * 6),
           (940, 1, [float("inf")] * 6), (950, 1, [1.0]), (960, 1, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, label int, embedding array<double>, id string").repartition(5)
    got = H.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, part=30)
    assert {tuple(r) for r in got.collect()} == _by_hand(rows, lambda i: i % 10 == 0)
    assert H.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_ranges_leave_out_rows_and_lose_none():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(2000, 4))
    vectors *= rng.uniform(0.95, 1, (2000, 1)) / np.sqrt((vectors**2).sum(1))[:, None]
    block = H.Block(np.arange(2000), np.zeros(2000), vectors)
    asked = rng.normal(size=(40, 4))
    exact = asked @ vectors.T
    least = np.sort(exact, axis=1)[:, -10]
    got = block.scores(asked, least)
    assert np.allclose(got[exact >= least[:, None]], exact[exact >= least[:, None]])
    assert (got > -np.inf).mean() < 0.3
    assert (block.scores(asked, np.full(40, 1e9)) == -np.inf).all()
