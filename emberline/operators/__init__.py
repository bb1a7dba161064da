"""Reusable relational building blocks."""

from emberline.operators.relational import (
    bounded_broadcast,
    count_rows,
    distinct_count,
    distinct_rows,
    group_count,
    group_size_stats,
    sort_spread,
    stored,
    top_k,
)
from emberline.operators.ranking import top_k_per_group
from emberline.operators.sketches import (
    approx_distinct,
    approx_quantiles,
    approx_top_items,
)

__all__ = [
    "approx_distinct",
    "approx_quantiles",
    "approx_top_items",
    "bounded_broadcast",
    "count_rows",
    "distinct_count",
    "distinct_rows",
    "group_count",
    "group_size_stats",
    "sort_spread",
    "stored",
    "top_k",
    "top_k_per_group",
]
