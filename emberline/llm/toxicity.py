"""Toxicity of texts by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.similar import map_batches
from emberline.llm.storage import saved
from emberline.llm.textarrays import distinct, find_words, hash_words, lower_ascii, text_pieces
from emberline.sources import load_table

# Labelled texts that the model is fitted on, at most about so many.
SAMPLE_TEXTS = 20_000
# Scores from here on count as toxic.
TOXIC_FROM = 0.3

TERM_BITS = 20
# Besides whole words, their first bytes are terms, so that inflected forms share evidence.
PREFIXES = (4, 6)
# Terms that a choice adds to the model: the most telling ones, and how telling (in standard errors).
MOST_TERMS = 4096
LEAST_TELLING = 5.0
FACTORS = 8

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?\"')(")] = True


def hashed_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, terms, bounds)`` per piece of a text column: the hashed terms
    of each text, in order of kind. Words are lower-cased and lose punctuation at
    their ends."""
    for row, offsets, data in text_pieces(texts):
        data = lower_ascii(data)
        starts, ends, first = find_words(offsets, data)
        for _ in range(3):
            ends = ends - (_PUNCTUATION[data[ends - 1]] & (ends - starts > 1))
            starts = starts + (_PUNCTUATION[data[starts]] & (ends - starts > 1))
        kinds = [hash_words(data, starts, ends)]
        for size in PREFIXES:
            # A prefix is another term than the same word standing alone.
            kinds.append(hash_words(data, starts, np.minimum(ends, starts + size)) * np.uint64(2 * size + 1))
        yield row, np.stack([(k >> np.uint64(64 - TERM_BITS)).astype(np.int32) for k in kinds], axis=1), first


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of factor products),
    over the distinct known terms of a text."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, columns: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds per text, and the factor sums behind them. ``columns`` holds
        the positions in ``terms`` of each text's terms."""
        total = np.zeros(len(bounds) - 1)
        sums = np.zeros((len(bounds) - 1, self.factors.shape[1]))
        some = np.flatnonzero(np.diff(bounds))
        if len(some):
            own = self.factors[columns]
            sums[some] = np.add.reduceat(own, bounds[some])
            total[some] = np.add.reduceat(self.weights[columns] - 0.5 * (own ** 2).sum(axis=1), bounds[some])
        return self.bias + total + 0.5 * (sums ** 2).sum(axis=1), sums

    def score(self, columns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(columns, bounds)[0], -35, 35)))


def distinct_columns(text: np.ndarray, columns: np.ndarray, texts: int, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct known terms, and their bounds."""
    found = distinct(text.astype(np.int64) * terms + columns)
    return found % terms, np.searchsorted(found, np.arange(texts + 1, dtype=np.int64) * terms)


def telling_terms(text: np.ndarray, term: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Terms whose share of toxic and of other texts differs most, in standard errors."""
    pairs = distinct(text.astype(np.int64) << TERM_BITS | term)
    text, term = pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)
    toxic = np.bincount(term, labels[text], 1 << TERM_BITS)
    all_ = np.bincount(term, minlength=1 << TERM_BITS)
    n, n_toxic = len(labels), max(labels.sum(), 1)
    share = (all_ + 1) / (n + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / max(n - n_toxic, 1)))
    telling = np.abs(toxic / n_toxic - (all_ - toxic) / max(n - n_toxic, 1)) / error
    best = np.argsort(-telling, kind="stable")[:MOST_TERMS]
    return np.sort(best[telling[best] >= LEAST_TELLING])


def fit(text: np.ndarray, term: np.ndarray, labels: np.ndarray, passes: int = 30, batch: int = 256,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fit a model to texts. ``text`` and ``term`` are parallel; ``labels`` is per text.

    The first terms are those that are telling on their own. Words that are toxic
    only together need not be: they stand out in the toxic texts that a model of
    the first terms misses. Such terms join, and the model is fitted again. Without
    any telling term, every text gets the share of toxic texts as its score.
    """
    terms = telling_terms(text, term, labels)
    model = fit_terms(terms, text, term, labels, passes, batch, rate, decay, seed)
    found = model.score(*known_columns(terms, text, term, len(labels))) >= 0.5
    rest = (labels == 0) | ~found
    if len(terms) and (labels[rest] == 1).any():
        number = np.cumsum(rest) - 1
        inside = rest[text]
        more = np.union1d(terms, telling_terms(number[text[inside]], term[inside], labels[rest]))
        if len(more) > len(terms):
            return fit_terms(more, text, term, labels, passes, batch, rate, decay, seed)
    return model


def known_columns(terms: np.ndarray, text: np.ndarray, term: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct positions in ``terms``, and their bounds."""
    place = np.full(1 << TERM_BITS, -1, np.int64)
    place[terms] = np.arange(len(terms))
    known = place[term] >= 0
    return distinct_columns(text[known], place[term[known]], texts, max(len(terms), 1))


def fit_terms(terms: np.ndarray, text: np.ndarray, term: np.ndarray, labels: np.ndarray, passes: int, batch: int,
              rate: float, decay: float, seed: int) -> FactorizationMachine:
    """Fit by stochastic gradient steps with per-weight rates (AdaGrad) on the logistic loss."""
    n = len(labels)
    columns, bounds = known_columns(terms, text, term, n)
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (n + 1)
    model = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)),
                                 rng.normal(0, 0.01, (len(terms), FACTORS)))
    past_bias, past_weights, past_factors = 1e-6, np.full(len(terms), 1e-6), np.full(model.factors.shape, 1e-6)
    for _ in range(passes if len(terms) else 0):
        order = rng.permutation(n)
        for at in range(0, n, batch):
            some = order[at:at + batch]
            sizes = bounds[some + 1] - bounds[some]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            own = columns[np.repeat(bounds[some] - ends[:-1], sizes) + np.arange(ends[-1])]
            known = np.zeros(len(terms), bool)
            known[own] = True
            used = np.flatnonzero(known)
            # Which text has which term: terms are distinct within a text.
            has = np.zeros((len(some), len(used)), np.float32)
            has[np.repeat(np.arange(len(some)), sizes), (np.cumsum(known) - 1)[own]] = 1
            factors = model.factors[used]
            sums = has @ factors.astype(np.float32)
            raw = model.bias + has @ (model.weights[used] - 0.5 * (factors ** 2).sum(axis=1)).astype(np.float32) + 0.5 * (sums ** 2).sum(axis=1)
            slope = (1 / (1 + np.exp(-np.clip(raw, -35, 35))) - labels[some]) / len(some)
            past_bias += slope.sum() ** 2
            model.bias -= rate * slope.sum() / np.sqrt(past_bias)
            pull = has.T @ np.column_stack([slope, slope[:, None] * sums]).astype(np.float32)
            step = pull[:, 0] + decay * model.weights[used]
            turn = pull[:, 1:] - pull[:, :1] * factors + decay * factors
            past_weights[used] += step ** 2
            past_factors[used] += turn ** 2
            model.weights[used] -= rate * step / np.sqrt(past_weights[used])
            model.factors[used] -= rate * turn / np.sqrt(past_factors[used])
    return model


def is_held_out(doc_id) -> F.Column:
    """Whether a document serves to test the model and never to fit it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> FactorizationMachine:
    """Fit a model to labelled texts (``labels``: ``doc_id, toxic``) that aren't held out.

    At most about ``sample_texts`` of them are used, chosen by a hash of their id;
    that bound also holds for the table broadcast to find their texts, for the
    task that fits the model, and (by the number of terms) for the model itself.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("label_id"), F.col("toxic").cast("double").alias("toxic")).where(
        "label_id IS NOT NULL AND toxic IN (0, 1)").where(~is_held_out(F.col("label_id"))).groupBy("label_id").agg(
        F.max("toxic").alias("toxic"))
    share = min(1.0, sample_texts / max(usable.count(), 1))
    sample = usable.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.join(F.broadcast(sample), docs["doc_id"] == sample["label_id"]).select(
        F.col("label_id"), F.col("toxic"), docs["text"].cast("string").alias("text"))

    def features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, terms, first in hashed_terms(batch.column("text")):
            part = batch.slice(row, len(first) - 1)
            own = [distinct(terms[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("label_id"), part.column("toxic"), pa.array(own, pa.binary())],
                                             ["label_id", "toxic", "terms"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((i, y, t) for b in batches for i, y, t in zip(*(c.to_pylist() for c in b.columns)))
        terms = [np.frombuffer(t, np.int32) for _, _, t in rows]
        model = fit(np.repeat(np.arange(len(rows)), [len(t) for t in terms]),
                    np.concatenate([*terms, np.empty(0, np.int32)]), np.array([y for _, y, _ in rows]))
        yield pa.RecordBatch.from_pylist([{"terms": model.terms.tolist(), "bias": model.bias,
                                           "weights": model.weights.tolist(), "factors": model.factors.ravel().tolist()}])

    described = saved(map_batches(texts, "label_id long, toxic double, terms binary", features))
    (row,) = described.repartition(1).mapInArrow(
        learn, "terms array<long>, bias double, weights array<double>, factors array<double>").collect()
    return FactorizationMachine(np.array(row.terms, np.int64), row.bias, np.array(row.weights, float),
                                np.array(row.factors, float).reshape(-1, FACTORS))


def batch_scores(batch: pa.RecordBatch, model: FactorizationMachine) -> Iterator[tuple[int, np.ndarray]]:
    """``(first row, scores)`` of the texts of a batch, piece by piece."""
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[model.terms] = np.arange(len(model.terms))
    for row, terms, first in hashed_terms(batch.column("text")):
        columns = place[terms]
        word, kind = np.nonzero(columns >= 0)
        text = np.searchsorted(first, word, "right") - 1
        yield row, model.score(*distinct_columns(text, columns[word, kind], len(first) - 1, max(len(model.terms), 1)))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Only the text decides the score. A NULL or empty text, or one without known
    terms, gets the model's base rate. Repeated rows give equal results.
    """
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, score in batch_scores(batch, model):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(score)), pa.array(score)], ["doc_id", "score"])

    scored = map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                         "doc_id long, score double", work)
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from their labels."""
    docs = load_table(spark, tables_dir, "documents")
    return score_toxicity(docs, train(docs, load_table(spark, tables_dir, "labels")))


def drop_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """The rows of ``docs`` whose text the model doesn't find toxic."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, score in batch_scores(batch, model):
            yield batch.slice(row, len(score)).filter(pa.array(score < TOXIC_FROM))

    return map_batches(docs, docs.schema, work)
