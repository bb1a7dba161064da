"""Approximate aggregates with bounded memory per task.

All three are mergeable sketches run as ordinary Spark aggregates: each task
folds its rows into a fixed-size sketch, and only sketches cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, rsd: float = 0.005) -> Column:
    """HyperLogLog++ estimate of distinct non-null values (BIGINT).

    ``rsd`` is the relative standard deviation; 0.005 keeps the error under
    2% with wide margin for about 64 KB of registers per group.
    """
    return F.approx_count_distinct(col, rsd=rsd)


def approx_quantiles(col: Column | str, quantiles: Sequence[float],
                     accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantiles as an array; each value is one of the inputs
    and its rank is within ``n / accuracy`` of the exact rank."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def approx_top_items(col: str, k: int, max_items_tracked: int = 10000) -> Column:
    """Frequent-items sketch: ``array<struct<item, count>>`` of the ``k`` most
    frequent values with estimated counts.

    The sketch keeps at most ``max_items_tracked`` counters; its count error
    is at most about ``3.5 / max_items_tracked`` of the number of rows.
    """
    return F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(max_items_tracked)})")
