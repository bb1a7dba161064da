from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import negatives
from emberline.llm.negatives import hard_negatives, score_bounds


def plain_negatives(rows, is_anchor, k=5, n=3, low=50, high=95):
    """Every pair compared, by the definition."""
    rows = [r for r in rows if None not in r and None not in r[2] and all(map(math.isfinite, r[2]))]
    out = set()
    for a, label, u in filter(is_anchor, rows):
        scored = sorted((-float(np.dot(u, v)), i, other == label) for i, other, v in rows if i != a)
        for p, positive in [(-s, i) for s, i, same in scored if same][:k]:
            fit = [(i, -s) for s, i, same in scored if not same and low * p <= -100 * s <= high * p][:n]
            out |= {(a, positive, r, i, p, s) for r, (i, s) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("numbers", [1 << 20, 600])
def test_matches_all_pairs(spark, monkeypatch, numbers):
    """Small blocks, a vector with many copies, and odd rows."""
    monkeypatch.setattr(negatives, "BLOCK_NUMBERS", numbers)
    rng = np.random.default_rng(numbers)
    centres = rng.integers(-20, 20, (6, 6))
    vectors = (centres[rng.integers(0, 6, 700)] + rng.integers(-6, 7, (700, 6))).astype(float).tolist()
    vectors[100:300] = [vectors[0]] * 200
    rows = [(i, int(rng.integers(0, 4)), v) for i, v in enumerate(vectors)]
    rows += [(700, 1, [0.0] * 6), (705, 1, [-0.0] * 6), (710, None, vectors[0]), (715, 2, None), (720, 2, [1.0] * 5 + [None]),
             (725, 2, [1.0] * 5 + [math.inf]), (730, 2, [math.nan] * 6), (735, 9, vectors[3])]
    df = spark.createDataFrame([(*r, "x") for r in rows] + [(740, 1, [1.0, 2.0], "x")],
                               "vec_id long, label int, embedding array<double>, anchor_id string")
    got = hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_negatives(rows, lambda r: r[0] % 5 == 0)


def test_empty_tables_and_no_anchors(spark):
    df = spark.createDataFrame([(1, "a", [1.0]), (2, "b", [2.0])], "vec_id long, label string, embedding array<double>")
    assert hard_negatives(df, F.lit(False)).collect() == []
    assert hard_negatives(df.where("false"), F.lit(True)).collect() == []


def test_walks_end_early_without_a_loss(monkeypatch):
    monkeypatch.setattr(negatives, "STEP", 16)
    rng = np.random.default_rng(2)
    vectors = np.rint((rng.normal(size=(900, 5)) + [9, 0, 0, 0, 0]) * rng.choice([1, 2, 40], (900, 1)))
    anchors, visited, best = vectors[::9], 0, np.full((100, 3), -np.inf)
    ids = np.zeros((100, 3), np.int64)

    def visit(walking, step, scores):
        nonlocal visited
        visited += scores.size
        kept, named = best[walking], ids[walking]
        negatives.keep_best(kept, named, scores, step)
        best[walking], ids[walking] = kept, named
        return kept[:, -1]

    negatives.walk(anchors, np.arange(100) % 3, vectors, visit, np.full(100, -np.inf))
    scores = anchors @ vectors.T
    assert (best == -np.sort(-scores, axis=1)[:, :3]).all() and visited < scores.size / 2
    assert (ids == np.lexsort([np.tile(np.arange(900), (100, 1)), -scores], axis=1)[:, :3]).all()


def test_bounds_hold():
    rng = np.random.default_rng(1)
    for spread in (0.01, 0.5, 5):
        members = rng.normal(size=8) + spread * rng.normal(size=(50, 8))
        rows = rng.normal(size=(400, 8)) * rng.random((400, 1)) * 9
        scores = members @ rows.T / np.linalg.norm(members, axis=1)[:, None]
        assert (scores.max(axis=0) <= score_bounds(members, rows) + 1e-9).all()
