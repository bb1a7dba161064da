"""Hard negatives for contrastive training: rows of another label that score
just below an anchor's best rows of its own label.

Anchors are clustered by direction. For each cluster, rows are sorted once by an
upper bound of their score with any member; every member walks down that shared
list and stops where the bound proves that nothing better follows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.storage import saved
from emberline.operators.ranking import top_k_per_group

# Numbers in the vectors of a block of rows, and of a bundle of anchors.
BLOCK_NUMBERS = 1 << 20
# Clusters of anchors, and the anchors that their centres are fitted to, at most.
CLUSTERS = 64
SAMPLE_ANCHORS = 4096
# Anchors that walk together, and rows taken in one step.
WALKERS = 512
STEP = 2048


def fit_centres(vectors: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Unit vectors around which the directions of ``vectors`` gather."""
    unit = directions(vectors)
    centres = unit[np.linspace(0, len(unit) - 1, clusters).astype(int)]
    for _ in range(rounds):
        own = np.argmax(unit @ centres.T, axis=1)
        sums = np.stack([np.bincount(own, unit[:, d], clusters) for d in range(unit.shape[1])], axis=1)
        found = np.linalg.norm(sums, axis=1) > 0
        centres[found] = directions(sums[found])
    return centres


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; zero vectors stay."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length == 0, 1, length)


def score_bounds(members: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per row an upper bound of its inner product with any member of length 1.

    An angle between a member and a row is at least the row's angle to the centre
    less the widest angle between a member and the centre.
    """
    unit = directions(members)
    (centre,) = directions(unit.sum(axis=0, keepdims=True))
    angle = lambda cosines: np.arccos(np.clip(cosines, -1, 1))
    # A zero vector scores 0 with every row, whatever its direction.
    widest = angle(unit[np.abs(unit).any(axis=1)] @ centre).max(initial=0.0)
    length = np.linalg.norm(rows, axis=1)
    apart = angle(directions(rows) @ centre) - widest - 1e-7
    return length * np.cos(np.clip(apart, 0, np.pi))


def keep_best(best: np.ndarray, ids: np.ndarray, scores: np.ndarray, names: np.ndarray) -> None:
    """Merge ``scores`` (walkers x rows, -inf: not wanted) of the rows ``names`` into
    each walker's ``best`` scores and their ``ids``: higher first, ties by id."""
    k = best.shape[1]
    wanted = (scores >= best[:, -1:]) & (scores > -np.inf)
    if wanted.sum() > 16 * k * len(best) and scores.shape[1] > k:
        wanted &= scores >= -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    walker, row = np.nonzero(wanted)
    if not len(walker):
        return
    own = np.repeat(np.arange(len(best)), k)
    walker = np.concatenate([own, walker])
    score = np.concatenate([best.ravel(), scores[wanted]])
    name = np.concatenate([ids.ravel(), names[row]])
    order = np.lexsort([name, -score, walker])
    walker = walker[order]
    rank = np.arange(len(walker)) - np.searchsorted(walker, walker)
    order = order[rank < k]
    best[:], ids[:] = score[order].reshape(best.shape), name[order].reshape(best.shape)


def walk(anchors: np.ndarray, clusters: np.ndarray, rows: np.ndarray,
         visit: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], least: np.ndarray) -> None:
    """Let every anchor walk its cluster's list. ``visit(anchors, rows, scores)``
    takes the scores of some anchors and rows (by position) and returns the score
    below which each of these anchors needs no row; ``least`` is that score at first."""
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        bounds = score_bounds(anchors[members], rows)
        order = np.argsort(-bounds, kind="stable")
        length = np.linalg.norm(anchors[members], axis=1)
        for some in range(0, len(members), WALKERS):
            walking, reach = members[some:some + WALKERS], length[some:some + WALKERS]
            for at in range(0, len(order), STEP):
                # Rounding must never end a walk early.
                highest = reach * bounds[order[at]]
                going = highest + 1e-9 * np.abs(highest) + 1e-9 >= least[walking]
                walking, reach = walking[going], reach[going]
                if not len(walking):
                    break
                step = order[at:at + STEP]
                least[walking] = visit(walking, step, anchors[walking] @ rows[step].T)


def _matrix(table: pa.Table, name: str = "embedding") -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _nearest_rows(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each anchor's best ``k`` other rows of its label."""
    def work(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, names = anchors.column("anchor_id").to_numpy(), rows.column("vec_id").to_numpy()
        label, labels = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
        best, ids = np.full((len(own), k), -np.inf), np.zeros((len(own), k), np.int64)

        def visit(walking: np.ndarray, step: np.ndarray, scores: np.ndarray) -> np.ndarray:
            scores[(label[walking, None] != labels[step]) | (own[walking, None] == names[step])] = -np.inf
            kept, named = best[walking], ids[walking]
            keep_best(kept, named, scores, names[step])
            best[walking], ids[walking] = kept, named
            return kept[:, -1]

        if len(own) and len(names):
            walk(_matrix(anchors), anchors.column("cluster").to_numpy(), _matrix(rows), visit, np.full(len(own), -np.inf))
        anchor, place = np.nonzero(best > -np.inf)
        return pa.table({"anchor_id": own[anchor], "positive_id": ids[anchor, place], "positive_score": best[anchor, place]})

    return work


def _rows_below(k: int, low: float, high: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor and positive the best ``k`` rows of other labels whose score
    is from ``low`` to ``high`` percent of the positive's."""
    def work(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, names = anchors.column("anchor_id").to_numpy(), rows.column("vec_id").to_numpy()
        label, labels = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
        found = anchors.column("positives").combine_chunks()
        count = np.diff(found.offsets.to_numpy())
        width = int(count.max(initial=0))
        positive, score = np.zeros((len(own), width), np.int64), np.full((len(own), width), np.nan)
        filled = np.arange(width) < count[:, None]
        positive[filled], score[filled] = (found.flatten().field(f).to_numpy() for f in ("id", "score"))
        best = np.full((len(own), width, k), -np.inf)
        ids = np.zeros((len(own), width, k), np.int64)
        # No row can lie within the bounds of a negative score.
        floor = np.where(score >= 0, score * low / 100, np.inf)

        def visit(walking: np.ndarray, step: np.ndarray, scores: np.ndarray) -> np.ndarray:
            scores[label[walking, None] == labels[step]] = -np.inf
            for p in range(width):
                limit = score[walking, p, None]
                inside = np.where((100 * scores >= low * limit) & (100 * scores <= high * limit), scores, -np.inf)
                kept, named = best[walking, p], ids[walking, p]
                keep_best(kept, named, inside, names[step])
                best[walking, p], ids[walking, p] = kept, named
            return np.maximum(floor[walking], best[walking, :, -1]).min(axis=1)

        if width and len(names):
            walk(_matrix(anchors), anchors.column("cluster").to_numpy(), _matrix(rows), visit, floor.min(axis=1))
        anchor, p, place = np.nonzero(best > -np.inf)
        return pa.table({"anchor_id": own[anchor], "positive_id": positive[anchor, p], "positive_score": score[anchor, p],
                         "negative_id": ids[anchor, p, place], "negative_score": best[anchor, p, place]})

    return work


def _cluster_anchors(anchors: DataFrame, dimensions: int, sample_anchors: int) -> DataFrame:
    """``anchors`` with ``cluster`` and ``bundle``. The centres are fitted to a sample
    of at most ``sample_anchors``, the only vectors that reach the driver. Clusters
    lie side by side in bundles of bounded size; a large one is spread over several."""
    sample = anchors.orderBy(F.xxhash64("anchor_id"), "anchor_id").limit(sample_anchors).select("embedding").toArrow()
    vectors = _matrix(sample) if sample.num_rows else np.zeros((1, dimensions))
    centres = fit_centres(vectors, min(CLUSTERS, -(-len(vectors) // 16)))

    def work(batches):
        for batch in batches:
            own = np.argmax(_matrix(pa.Table.from_batches([batch])) @ centres.T, axis=1) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int32))], [*batch.schema.names, "cluster"])

    clustered = saved(anchors.mapInArrow(work, "anchor_id long, label string, embedding array<double>, cluster int"))
    sizes = {r.cluster: r.n for r in clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    before, rows = 0, []
    for cluster, n in sorted(sizes.items()):
        rows.append((cluster, before, n))
        before += n
    places = anchors.sparkSession.createDataFrame(rows, "cluster int, before long, n long")
    place = F.col("before") + F.pmod(F.xxhash64("anchor_id"), F.col("n"))
    return clustered.join(F.broadcast(places), "cluster").withColumn(
        "bundle", F.floor(place / max(BLOCK_NUMBERS // dimensions, 1)).cast("int")).drop("before", "n")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: float = 50,
                   high: float = 95, sample_anchors: int = SAMPLE_ANCHORS) -> DataFrame:
    """For each anchor and each of its positives, rows of another label that score
    nearly as high.

    Scores are inner products in double precision; higher ones come first, ties by
    the smaller id. An anchor's positives are its first ``positives`` other rows of
    the same label. Returned are, per anchor and positive, the first ``negatives``
    rows of other labels whose score is between ``low`` and ``high`` percent of the
    positive's: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. A positive with a score below 0 has none.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on them. Rows without an id or label, with a NULL vector, or with a
    NULL or non-finite component take no part, nor do vectors of another length
    than most. Ids are expected once.

    Rows are dealt over blocks and anchors over bundles of bounded size, and each
    pair is compared in a group of its own. Of rows with equal label and vector only
    the first few by id can be found, so only those are compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = usual.n if usual else 1
    rows = rows.where(F.size("embedding") == dimensions)
    anchors = saved(_cluster_anchors(rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "embedding"),
                                     dimensions, sample_anchors))
    bundles = (anchors.agg(F.max("bundle")).first()[0] or 0) + 1
    first = saved(top_k_per_group(rows.drop("is_anchor"), ["label", "embedding"], [F.asc("vec_id")], max(positives + 1, negatives)).drop("rank"))
    blocks = -(-first.count() // max(BLOCK_NUMBERS // dimensions, 1)) or 1
    dealt = first.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))

    def compare(side: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        spread = side.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return spread.groupBy("bundle", "block").cogroup(dealt.groupBy("bundle", "block")).applyInArrow(work, schema)

    near = compare(anchors, _nearest_rows(positives), "anchor_id long, positive_id long, positive_score double")
    near = top_k_per_group(near, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives)
    with_positives = anchors.join(near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))).alias("positives")), "anchor_id")
    below = compare(with_positives, _rows_below(negatives, low, high),
                    "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double")
    return top_k_per_group(below, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
