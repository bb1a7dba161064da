"""A stored table that follows a source which only gives full exports.

The store keeps its rows in parts by a hash of their key. An update compares the
stored rows with the export, lists every difference, and writes anew only the parts
that have one. As in the sales ledger, a table of commits, written last, says which
version of a part counts, so readers see an update whole or not at all, and an
update that was cut short is simply run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.plans.ledger import commit_parts, current_parts, next_version
from emberline.sources.tables import read_written

# Parts of a store. A part is the least that an update writes.
PARTS = 64


def read_table(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The rows of the stored table, whose columns are those of ``schema``, and their ``part``."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    folders = [f"part={p}/version={v}" for p, v in current_parts(spark, store).items()]
    return read_written(spark, os.path.join(store, "records"), f"{fields}, part bigint, version string", folders).drop("version")


def update_table(export: DataFrame, store: str, key: str, parts: int = PARTS) -> DataFrame:
    """Make the table at ``store`` equal to ``export`` and return what differed: a row
    per record with ``key``, ``change`` (added, removed or changed) and
    ``changed_columns`` (names in column order, joined by commas; NULL unless changed).

    The first export creates the table. ``key`` is unique in each export, whose columns
    stay the same; NULL equals only NULL. The export is read twice, so it must be a
    table or files that don't change meanwhile. ``part`` and ``version`` are names that
    the store needs for itself. One update runs at a time; ``parts`` never changes.
    """
    spark, columns = export.sparkSession, export.columns
    version = next_version(spark, store)
    arrived = export.withColumn("part", F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(parts)).cast("bigint"))
    sides = {"old": read_table(spark, store, export.schema), "new": arrived}
    old, new = (df.select(F.col(f"`{key}`").alias(f"{side}_key"), F.col("part").alias(f"{side}_part"),
                          F.struct(*(F.col(f"`{c}`") for c in columns)).alias(side)) for side, df in sides.items())
    differing = F.concat_ws(",", *(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns))
    change = (F.when(F.col("old_part").isNull(), "added").when(F.col("new_part").isNull(), "removed")
              .when(differing != "", "changed"))
    path = os.path.join(store, "changes", f"version={version}")
    if current_parts(spark, store):
        found = old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full").select(
            F.coalesce("new_key", "old_key").alias(key), change.alias("change"),
            F.when(change == "changed", differing).alias("changed_columns"), F.coalesce("new_part", "old_part").alias("part"))
    else:  # nothing to compare with
        found = arrived.select(F.col(f"`{key}`"), F.lit("added").alias("change"), F.lit(None).cast("string").alias("changed_columns"), "part")
    found.where("change IS NOT NULL").write.parquet(path)
    changes = spark.read.parquet(path)
    touched = [r.part for r in changes.select("part").distinct().collect()]
    # Each task writes a file per part: moving all records to join these files would cost more than the comparison.
    (arrived.where(F.col("part").isin(touched)).withColumn("version", F.lit(version))
     .write.mode("append").partitionBy("part", "version").parquet(os.path.join(store, "records")))
    commit_parts(spark, store, version, touched)
    return changes.drop("part")
