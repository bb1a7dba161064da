from __future__ import annotations

import os
import random
import zlib

import numpy as np

from emberline.llm.toxicity import FactorizationMachine, document_toxicity, drop_toxic, fit, score_toxicity, train
from emberline.sources import load_table


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in load_table(spark, tables, "labels").collect()}
    rows = document_toxicity(spark, tables).collect()
    assert len(rows) == load_table(spark, tables, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.3) for r in rows)
    scores = {y: np.array([r.score for r in rows if r.held_out and labels.get(r.doc_id) == y]) for y in (0, 1)}
    assert (scores[1][:, None] > scores[0][None, :]).mean() > 0.93
    assert (scores[1] >= 0.3).mean() > 0.8 and (scores[0] >= 0.3).mean() < 0.02


def test_learns_a_pair_that_single_terms_miss():
    # Made up: term 1 and term 2 each mean nothing, together they are toxic.
    rng = np.random.default_rng(1)
    has = rng.random((4000, 2)) < 0.5
    labels = (has[:, 0] & has[:, 1]).astype(float)
    text, term = np.nonzero(has)
    model = fit(text, term.astype(np.int32) + 1, labels)
    score = lambda *columns: model.score(np.array(columns, int), np.array([0, len(columns)]))[0]
    both, alone = score(0, 1), max(score(0), score(1), score())
    assert both > 0.95 and alone < 0.1
    odds = lambda p: np.log(p / (1 - p))
    assert odds(both) > odds(score(0)) + odds(score(1)) - odds(score()) + 1


def test_odd_rows(spark):
    """Made-up insults and odd texts."""
    rng = random.Random(0)
    word = lambda: rng.choice(["alpha", "beta", "gamma", "delta", "omega"])
    rows = [(i, " ".join([word() for _ in range(20)] + ["nastyword!"] * (i % 5 == 0)), "x") for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0), None) for i in range(500)] + [(7, 0, 1), (None, 1, 1), (8, None, 1), (9, 5, 1)],
                                   "doc_id long, toxic int, text int")
    odd = [(1000, None, "x"), (1001, "", "x"), (None, "nastyword", "x"), (1002, "NastyWord", "x"), (1002, "NastyWord", "x"),
           (1003, "alpha " * 50_000, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    model = train(docs, labels)
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all(found[i].predicted == (i % 5 == 0) for i in range(500))
    assert [found[i].predicted for i in (1000, 1001, None, 1002, 1003)] == [0, 0, 1, 1, 0]
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 403
    none = docs.where("false")
    assert score_toxicity(none, train(none, labels.where("false"))).count() == 0
    assert score_toxicity(docs, train(none, labels)).count() == len(rows + odd)


def test_score_is_the_sum_over_terms_and_pairs():
    rng = np.random.default_rng(2)
    model = FactorizationMachine(np.arange(5), -0.7, rng.normal(size=5), rng.normal(size=(5, 8)))
    texts = [[], [3], [0, 2], [0, 1, 2, 3, 4], [1, 4]]
    bounds = np.cumsum([0, *map(len, texts)])
    got = model.score(np.array([t for text in texts for t in text], int), bounds)
    for text, score in zip(texts, got):
        odds = model.bias + sum(model.weights[i] for i in text) + sum(
            model.factors[i] @ model.factors[j] for i in text for j in text if i < j)
        assert abs(score - 1 / (1 + np.exp(-odds))) < 1e-9


def test_batches_without_known_terms():
    """Made-up labels: with one rare telling term many batches hold none of it."""
    labels = np.zeros(20_000)
    labels[:100] = 1
    for toxic_term in (9, 5):  # telling, or the term that all texts share
        term = np.full(20_000, 5, np.int32)
        term[:100] = toxic_term
        model = fit(np.arange(20_000), term, labels, batch=16)
        assert len(model.terms) == (2 if toxic_term == 9 else 0)
        base = model.score(np.empty(0, int), np.array([0, 0]))[0]
        assert np.isfinite(base) and base < 0.3


def test_training_finds_a_rare_pair_of_neutral_words(spark):
    """Made-up texts: an insult is toxic alone; two words occur in toxic and other
    texts alike, and are toxic only where both stand."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(6000):
        words = [rng.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(12)]
        insult, both = i % 5 == 0, i % 40 == 1
        one = ["northern", "people"][i % 2] if i % 10 in (0, 2, 3, 5) else None
        words += ["nastyword"] * insult + ["northern", "people"] * both + [one] * (one is not None and not both)
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(insult or both)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    fresh = [(0, "alpha northern beta people gamma"), (1, "alpha northern beta gamma"), (2, "people beta gamma"), (3, "nastyword"), (4, "alpha")]
    got = {r.doc_id: r.predicted for r in score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()}
    assert got == {0: 1, 1: 0, 2: 0, 3: 1, 4: 0}
