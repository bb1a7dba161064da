"""A stored sales ledger that grows lot by lot.

The store keeps each distinct record, in parts of neighbouring transaction numbers.
A lot of further lines replaces only the parts that its transactions belong to, by
new versions. A small table of commits, written last, says which version of a part
counts: readers see a lot whole or not at all, and a run that was cut short is
simply run again. Nothing is deleted; versions that no commit names any longer may
be removed when no reader needs them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.json import PURCHASE_SCHEMA, sales_records
from emberline.sources.tables import read_written

# Transaction numbers in a part.
PART_TRANSACTIONS = 1_000_000

FIELDS = PURCHASE_SCHEMA.fieldNames()
_COLUMNS = "transactionId bigint, customerId bigint, itemId bigint, itemName string, amountPaid double"
_RECORDS = f"{_COLUMNS}, agrees boolean, part bigint, version string"
_COMMITS = "version string, part bigint"


def current_parts(spark: SparkSession, store: str) -> dict[int, str]:
    """The version that counts of every part. There is one part per
    ``PART_TRANSACTIONS`` numbers, so this stays small."""
    commits = read_written(spark, os.path.join(store, "commits"), _COMMITS)
    return {r.part: r.version for r in commits.filter("part IS NOT NULL").groupBy("part").agg(F.max("version").alias("version")).collect()}


def next_version(spark: SparkSession, store: str) -> str:
    """A name for the next version, which sorts behind all that are committed."""
    last = read_written(spark, os.path.join(store, "commits"), _COMMITS).agg(F.max("version")).first()[0]
    return f"{int((last or '0').split('-')[0]) + 1:09d}-{uuid.uuid4().hex[:8]}"


def commit_parts(spark: SparkSession, store: str, version: str, parts: list[int]) -> None:
    """Make ``version`` count for ``parts``."""
    (spark.createDataFrame([(version, p) for p in [*parts, None]], _COMMITS).coalesce(1)
     .write.mode("append").parquet(os.path.join(store, "commits")))


def _read_parts(spark: SparkSession, store: str, parts: dict[int, str]) -> DataFrame:
    return read_written(spark, os.path.join(store, "records"), _RECORDS, [f"part={p}/version={v}" for p, v in parts.items()])


def _read_committed(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """What committed lots have put into the side table ``name``."""
    versions = read_written(spark, os.path.join(store, "commits"), _COMMITS).select("version").distinct()
    return read_written(spark, os.path.join(store, name), f"{schema}, version string").join(versions, "version", "left_semi").drop("version")


def add_sales(lines: DataFrame, store: str, part_transactions: int = PART_TRANSACTIONS) -> list[int]:
    """Add a lot of JSON lines (column ``value``) to the ledger at ``store``, which the
    first lot creates. Returns the parts that were written anew.

    A transaction whose records disagree in any field leaves the ledger for good.
    Records without a transaction and lines that aren't one JSON object are set
    aside. One lot is added at a time; ``part_transactions`` never changes.
    """
    spark = lines.sparkSession
    records, unreadable = sales_records(lines)
    version = next_version(spark, store)
    side = lambda df, name: df.write.mode("errorifexists").parquet(os.path.join(store, name, f"version={version}"))
    side(unreadable, "quarantine")
    side(records.filter("transactionId IS NULL"), "unassigned")
    # Read the text once; the lot's distinct records then serve all further steps.
    arrived = os.path.join(store, "arrived", f"version={version}")
    (records.filter("transactionId IS NOT NULL").distinct()
     .withColumn("part", F.floor(F.col("transactionId") / part_transactions).cast("bigint")).write.parquet(arrived))
    lot = spark.read.schema(f"{_COLUMNS}, part bigint").parquet(arrived)
    touched = [r.part for r in lot.select("part").distinct().collect()]

    current = current_parts(spark, store)
    before = _read_parts(spark, store, {p: current[p] for p in touched if p in current})
    merged = before.select(*FIELDS, "part").unionByName(lot).distinct()
    counts = merged.groupBy("transactionId").agg((F.count(F.lit(1)) == 1).alias("agrees"))
    (merged.join(counts, "transactionId").withColumn("version", F.lit(version)).select(*FIELDS, "agrees", "part", "version")
     .repartition("part").write.mode("append").partitionBy("part", "version").parquet(os.path.join(store, "records")))
    commit_parts(spark, store, version, touched)
    return touched


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """Each transaction once whose records, over all lots, agree in every field."""
    return _read_parts(spark, store, current_parts(spark, store)).filter("agrees").select(*FIELDS)


def read_review(spark: SparkSession, store: str) -> DataFrame:
    """The distinct records of contradicted transactions, and every record without one."""
    contradicted = _read_parts(spark, store, current_parts(spark, store)).filter("NOT agrees").select(*FIELDS)
    return contradicted.unionByName(_read_committed(spark, store, "unassigned", _COLUMNS))


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The text of every line that isn't exactly one JSON object."""
    return _read_committed(spark, store, "quarantine", "value string")
