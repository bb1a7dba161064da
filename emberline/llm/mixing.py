"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.prefix import running_totals
from emberline.llm.similar import map_batches
from emberline.llm.storage import saved
from emberline.llm.textarrays import find_words, text_pieces
from emberline.operators.relational import bounded_broadcast
from emberline.sources import load_table

# Weights of the sources in code point order, repeated.
WEIGHTS = (5.0, 2.0, 1.0)
# No source is read more often than this.
MOST_REPEATS = 3
# How a source's weight changes over equal phases of the training run, in the
# same order: the heaviest sources fade out, the lightest come in late.
PHASES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))


def _count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, offsets, data in text_pieces(batch.column("text")):
        part = batch.slice(row, len(offsets) - 1)
        size = np.diff(find_words(offsets, data)[2])
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), part.column("row_hash"), pa.array(size)],
                                         ["doc_id", "source", "row_hash", "size"])


def _row_hash() -> Column:
    """Tells apart documents that lack an id or share one."""
    return F.xxhash64(F.col("text").cast("string"), F.col("source").cast("string"))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source, source_size``) with ``number`` (code point order,
    NULL last) and ``target``: the total size shared by weight, where a source
    stops at ``most_repeats`` times its size and the others share its excess.

    With sources ordered by the share at which they stop, the common share per
    unit of weight is found where the next source no longer stops. This looks
    at one row per source, in one task.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_source = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most_repeats)
    weighed = (sources.withColumn("number", F.row_number().over(by_source) - 1).withColumn("weight", weight)
               .withColumn("stops_at", limit / F.col("weight")))
    by_stop = Window.orderBy("stops_at", "number")
    earlier = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    later = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    return (weighed.withColumn("share", share)
            .withColumn("common", F.min(F.when(
                F.col("share") <= F.col("stops_at"), F.struct("stops_at", "number", "share"))).over(everything)["share"])
            .withColumn("target", F.least(limit, F.col("common") * F.col("weight")))
            .select("source", "source_size", "number", "target"))


def _time_of(demand: Column, number: Column, phases: Sequence[Sequence[float]]) -> Column:
    """The training time (0 to 1) by which a source has delivered the share
    ``demand`` of its words: the inverse of its integrated weight schedule."""
    out = F.lit(None).cast("double")
    for k, weights in enumerate(phases):
        knots = np.concatenate([[0.0], np.cumsum(weights) / np.sum(weights)])
        time = F.lit(1.0)
        for p in reversed(range(len(weights))):
            inside = (p + (demand - float(knots[p])) / float(knots[p + 1] - knots[p])) / len(weights)
            time = F.when(demand < float(knots[p + 1]), inside).otherwise(time)
        out = F.when(number % len(phases) == k, time).otherwise(out)
    return out


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                phases: Sequence[Sequence[float]] = PHASES) -> DataFrame:
    """Plan how often, and when, each document is read so that every source
    delivers its target share of words.

    Returns, in training order, ``doc_id, size, source_size, target, taken,
    source, copies, row_hash``. Sizes are in words. Documents of a source follow each other
    in a fixed pseudo-random order, pass after pass, until its target is met.
    Documents are read whole: the one at which the target is met only if that
    comes nearer than leaving it out, and a long one left out makes room for those
    behind it. ``copies`` lists each reading
    with its ``words`` and its ``position`` in the run (0 to 1), at which the
    source's weight schedule, integrated over time, demands its words. ``phases``
    holds the positive weights of equal phases for the first source, the second
    and so on, repeated. Rows are range-sorted by their first position; documents
    that the mix doesn't take have no copies and come last.

    NULL is a source of its own and the last. A text without words takes part
    with size 0. Repeated rows count as documents of their own.
    """
    sized = saved(map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                    F.col("text").cast("string").alias("text"), _row_hash().alias("row_hash")),
        "doc_id long, source string, row_hash long, size long", _count_words))
    sources = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
                    .withColumn("source_start", F.coalesce(F.sum("source_size").over(
                        Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    numbered = sized.join(sources.select(F.col("source").alias("name"), "number"),
                          F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = running_totals(saved(numbered.withColumn("shuffled", F.xxhash64("doc_id"))),
                            ["number", "shuffled", "doc_id", "row_hash"], ["size"])
    known = placed.join(bounded_broadcast(sources.drop("source")), "number").withColumn(
        "before", F.col("before_size") - F.col("source_start"))
    # Reading a document whole brings its source nearer to the target if at least
    # half of it is still wanted.
    start = lambda p: F.col("before") + F.col("source_size") * p
    wanted = lambda at: 2 * (F.round("target").cast("long") - at)
    left_out = F.coalesce(*[F.when((wanted(start(p)) > 0) & (wanted(start(p)) < F.col("size")), F.struct(
        start(p).alias("at"), F.col("size").alias("size"))) for p in range(most_repeats)])
    # One row per source, as in ``sources``.
    gaps = known.groupBy("number").agg(F.min(left_out).alias("gap"))
    known = known.join(bounded_broadcast(gaps), "number")
    shifted = lambda p: start(p) - F.when(start(p) > F.col("gap.at"), F.col("gap.size")).otherwise(0)
    copies = [F.struct(F.lit(p).alias("copy"), F.when(F.col("size") <= wanted(shifted(p)), F.col("size")).otherwise(0).alias("words"))
              for p in range(most_repeats)]
    demand = lambda c: (F.col("before") + F.col("source_size") * c["copy"] + c["words"] / 2) / F.col("target")
    planned = known.withColumn("copies", F.transform(
        F.filter(F.array(*copies), lambda c: c["words"] > 0),
        lambda c: F.struct(c["copy"], c["words"], _time_of(demand(c), F.col("number"), phases).alias("position"))))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return planned.orderBy(F.asc_nulls_last(F.get("copies", F.lit(0))["position"]), "doc_id").select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies", "row_hash")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents by source weights 5, 2, 1."""
    return mix_sources(load_table(spark, tables_dir, "documents"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix reads them, in training order: one whole
    document per reading. Rows may lack a ``doc_id`` or repeat one; each is read as
    often as the mix says for it."""
    number = F.row_number().over(Window.partitionBy("mix_id", "row_hash").orderBy("mix_id"))
    plan = mix_sources(docs).withColumn("mix_id", F.col("doc_id")).withColumn("mix_row", number).select(
        "mix_id", "row_hash", "mix_row", F.explode("copies").alias("reading"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.col("doc_id").cast("long").alias("mix_id"),
                       _row_hash().alias("row_hash")).withColumn("mix_row", number)
    joined = rows.join(plan, rows["mix_id"].eqNullSafe(plan["mix_id"]) & (rows["row_hash"] == plan["row_hash"]) & (rows["mix_row"] == plan["mix_row"]))
    return joined.orderBy(plan["reading.position"], rows["mix_id"]).select("doc.*")
