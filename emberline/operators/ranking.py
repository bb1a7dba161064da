"""Top-k within groups that stays balanced when one group is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spark applies its partial per-group limit up to this k by default.
GROUP_LIMIT_THRESHOLD_DEFAULT = 1000


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", buckets: int = 16,
                    bucket_by: Sequence[str] | None = None) -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order``, with their 1-based
    ``rank_col``. ``order`` must be total so ranks are deterministic.

    A ``row_number`` window filtered to ``<= k`` is planned with a partial
    group limit before the shuffle, so each task sends at most k rows per
    group and a group holding a third of all rows is no burden. Above
    Spark's limit threshold that optimisation is off; rows are then first
    ranked inside ``buckets`` hash sub-groups (hashing ``bucket_by``), so the
    final window sees at most ``k * buckets`` rows per group. Both forms give
    the same result.
    """
    final = Window.partitionBy(*groups).orderBy(*order)
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold",
                                             str(GROUP_LIMIT_THRESHOLD_DEFAULT)))
    if k <= threshold:
        return df.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
    bucket_cols = list(bucket_by) if bucket_by else [c for c in df.columns if c not in groups]
    bucket = F.pmod(F.xxhash64(*bucket_cols), F.lit(buckets))
    local = Window.partitionBy(*groups, bucket).orderBy(*order)
    return (df.withColumn("_bucket", bucket)
            .withColumn("_local", F.row_number().over(local))
            .filter(F.col("_local") <= k)
            .drop("_bucket", "_local")
            .withColumn(rank_col, F.row_number().over(final))
            .filter(F.col(rank_col) <= k))
