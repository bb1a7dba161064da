from __future__ import annotations

import os

import numpy as np
import pytest

from emberline.llm.embeddings import linked_pairs, near_embeddings
from emberline.sources import load_table
from tests.llm.brute import components

SCHEMA = "vec_id long, embedding array<float>, label int, item string, copies string"


def expected(rows, least=0.98):
    def vector(r):
        if r[1] is None or r[2] is None or any(x is None or not np.isfinite(x) for x in r[1]) or not any(r[1]):
            return None
        return np.array(r[1], np.float32).astype(float)

    vectors = [vector(r) for r in rows]
    unit = [None if v is None else v / np.linalg.norm(v) for v in vectors]
    linked = lambda i, j: (i != j and unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2]
                           and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least)
    found = components([r[0] for r in rows], linked)
    return {(r[0], sum(linked(i, j) for j in range(len(rows))), found[r[0]], found[r[0]] == r[0]) for i, r in enumerate(rows)}


def made_rows():
    rng = np.random.default_rng(3)
    rows = []
    for label in (1, 1, 1, 2, None):
        base = rng.normal(size=16)
        for noise in [0, 0, 0, *np.linspace(0.01, 0.3, 30)]:
            rows.append((len(rows) * 3, [float(x) for x in base + noise * rng.normal(size=16)], label, "", ""))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    return rows + [(1000 + i, v, 1, "", "") for i, v in enumerate(odd)]


@pytest.mark.parametrize("block", [7, 1024])
def test_matches_brute_force(spark, block):
    rows = made_rows()
    found = near_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(3), block=block)
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_tables_match_brute_force(spark, data_root):
    table = load_table(spark, os.path.join(data_root, "odd"), "embeddings").select("vec_id", "embedding", "label")
    assert {tuple(r) for r in near_embeddings(table).collect()} == expected([tuple(r) for r in table.collect()])


def test_bound_never_loses_a_link():
    rng = np.random.default_rng(0)
    for dims in (2, 64, 300):
        a = rng.normal(size=(200, dims)) * rng.lognormal(3, 3, size=(200, 1))
        b = np.concatenate([a + rng.normal(size=a.shape) * np.abs(a).mean(1, keepdims=True) * t for t in (0.1, 0.2, 0.3)])
        cosine = (a @ b.T) / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)[None]
        clear = np.abs(cosine - 0.98) > 1e-12
        assert (linked_pairs(a, b, 0.98) == (cosine >= 0.98))[clear].all()


def test_no_rows(spark):
    assert near_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
