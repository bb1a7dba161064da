"""Counting, grouping and ordering helpers with explicit NULL semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.session import shared_dir

# Largest table (rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of rows of ``df`` (BIGINT)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, cols: Sequence[str | Column], name: str) -> DataFrame:
    """One row: the number of distinct values of ``cols``, NULL counting as a
    value of its own (``count(DISTINCT)`` would skip it).

    Planned as a grouping: partial distinct per task, one shuffle of the
    surviving values, then a global count.
    """
    return count_rows(df.select(*cols).distinct(), name)


def group_count(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per key; NULL is a group. Map-side partial counts keep the
    shuffle to one row per key and task, even for a very hot key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_size_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: minimum, mean and maximum group size over ``keys``; all NULL
    when ``df`` is empty."""
    sizes = group_count(df, keys, "n")
    return sizes.agg(F.min("n").alias("min_count"),
                     F.avg("n").alias("avg_count"),
                     F.max("n").alias("max_count"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``. Planned as a per-task top-k and a
    merge of k rows per task, never a full sort. ``order`` must be total
    (end with a key) for the result to be deterministic."""
    return df.orderBy(*order).limit(k)


def sort_spread(df: DataFrame, order: Sequence[Column], spread: Sequence[Column]) -> DataFrame:
    """Global sort by ``order``; ``spread`` columns only break ties.

    A range-partitioned sort cuts partitions at sampled key boundaries, so a
    key holding a third of all rows would land in one task. The other
    columns, and last a per-row id, act as tie-breaks that let the sampler
    cut inside that key -- even through a group of identical copies. Rows
    equal in ``order`` come out in no particular order.
    """
    return df.orderBy(*order, *spread, F.monotonically_increasing_id())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows of ``df`` with repeats removed, NULLs comparing equal.

    Planned as a hash aggregation keyed by every column, so it runs as a
    map-side partial distinct plus one shuffle. When rows are known to be
    copies whenever they agree on a key, select the needed columns plus
    that key first: the result is the same as de-duplicating whole rows and
    the shuffle carries only the projection.
    """
    return df.distinct()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder (shared
    storage), so several branches of a plan read it instead of recomputing
    it, and its lineage is cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``table`` marked for broadcast only when it has at most ``max_rows`` rows.

    The table is checkpointed first (to the shared checkpoint folder), so
    counting it and joining it read the same stored rows and its lineage is
    cut. Above the bound it is returned unmarked and joins
    by shuffle.
    """
    kept = stored(table)
    return F.broadcast(kept) if kept.count() <= max_rows else kept
