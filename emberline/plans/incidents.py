"""Distinct incidents of any period, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.timeparse import parse_date
from emberline.operators.relational import stored
from emberline.sources.tables import read_written

# 2^16 registers: a standard error of 0.4%, in at most 64 KB a summary.
SKETCH_BITS = 16

_SUMMARIES = "day date, incidents binary"


def write_daily_incidents(calls: DataFrame, output: str) -> None:
    """Write ``day, incidents`` to the new folder ``output``: per day of the call date a
    HyperLogLog summary of its incidents. Summaries of further days may be added to
    the folder. Records without a readable date are left out."""
    day = parse_date("CallDate").cast("date")
    (calls.select(day.alias("day"), "IncidentNumber").filter("day IS NOT NULL").groupBy("day")
     .agg(F.hll_sketch_agg("IncidentNumber", F.lit(SKETCH_BITS)).alias("incidents"))
     .coalesce(1).write.mode("errorifexists").parquet(output))


def incidents_in_periods(spark: SparkSession, summaries: str) -> DataFrame:
    """``first_month, last_month, incidents`` (an estimate) for every period of whole
    months whose first and last month have records. Only summaries are read."""
    months = stored(read_written(spark, summaries, _SUMMARIES).groupBy(F.trunc("day", "month").alias("last_month")).agg(
        F.hll_union_agg("incidents").alias("incidents")))
    first = months.agg(F.min("last_month")).first()[0]
    # Each month belongs to the periods that begin with it or an earlier month.
    begun = months.withColumn("first_month", F.explode(F.sequence(F.lit(first).cast("date"), "last_month", F.expr("INTERVAL 1 MONTH"))))
    begun = begun.join(months.select(F.col("last_month").alias("first_month")), "first_month", "left_semi")
    ends = begun.select("first_month", F.col("last_month").alias("end"))
    # A period is the union of the months up to its end: one row per month and period.
    return (ends.join(begun, "first_month").filter("last_month <= end").groupBy("first_month", "end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("incidents")).cast("double").alias("incidents"))
            .select("first_month", F.col("end").alias("last_month"), "incidents"))


# DuckDB statement over the ``fire_calls`` table: the exact numbers.
INCIDENTS_IN_PERIODS_SQL = r"""
WITH days AS (SELECT CAST(date_trunc('month', try_strptime(CallDate, '%m/%d/%Y')) AS DATE) AS month, IncidentNumber FROM fire_calls
              WHERE regexp_full_match(CallDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
kept AS (SELECT DISTINCT month, IncidentNumber FROM days WHERE month IS NOT NULL), months AS (SELECT DISTINCT month FROM kept)
SELECT a.month AS first_month, b.month AS last_month, CAST(count(DISTINCT IncidentNumber) AS DOUBLE) AS incidents
FROM months a JOIN months b ON a.month <= b.month JOIN kept k ON k.month BETWEEN a.month AND b.month GROUP BY 1, 2
"""
