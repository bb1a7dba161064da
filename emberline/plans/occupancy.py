"""When units are out on calls.

A call record makes its unit busy from ``DispatchDtTm`` up to, but not
including, ``AvailableDtTm``. Records where either time is missing or
unreadable, or the second isn't later, don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.timeparse import parse_datetime

DAY = 86_400


def busy_spans(calls: DataFrame) -> DataFrame:
    """``UnitID, day, start, end``: when each unit was busy, in spans that never
    overlap for a unit. ``day`` counts from 1970-01-01; ``start`` and ``end`` are
    seconds of that day.

    Spans are cut at midnight first. Of those that start in the same second the
    longest is enough, so a unit and day have at most 86,400 rows, however many
    records repeat.
    """
    spans = calls.select("UnitID", F.unix_timestamp(parse_datetime("DispatchDtTm")).alias("start"),
                         F.unix_timestamp(parse_datetime("AvailableDtTm")).alias("end")).filter("end > start")
    by_day = spans.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))))
    midnight = F.col("day") * DAY
    longest = (by_day.select("UnitID", "day", F.greatest(F.col("start") - midnight, F.lit(0)).alias("start"),
                             F.least(F.col("end") - midnight, F.lit(DAY)).alias("end"))
               .groupBy("UnitID", "day", "start").agg(F.max("end").alias("end")))
    earlier = Window.partitionBy("UnitID", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (longest.withColumn("covered", F.max("end").over(earlier))
            .select("UnitID", "day", F.greatest("start", "covered").alias("start"), "end").filter("start < end"))


def unit_busy_time(calls: DataFrame) -> DataFrame:
    """Per unit and calendar month with any busy time: ``busy_seconds``, each
    second counted once, and ``busy_share`` of the month's seconds."""
    date = F.date_from_unix_date(F.col("day").cast("int"))
    per_day = busy_spans(calls).groupBy("UnitID", "day").agg(F.sum(F.col("end") - F.col("start")).alias("seconds"))
    return (per_day.groupBy("UnitID", F.year(date).alias("year"), F.month(date).alias("month"))
            .agg(F.sum("seconds").alias("busy_seconds"))
            .withColumn("busy_share", F.col("busy_seconds") / (
                F.day(F.last_day(F.make_date("year", "month", F.lit(1)))) * DAY)))


def peak_units_busy(calls: DataFrame) -> DataFrame:
    """Per day with a busy unit: ``peak_units``, the most units busy in the same
    second, and ``peak_at``, the first such second.

    Changes are added up per second before they are accumulated, so a day has
    at most 86,400 rows in its window.
    """
    changes = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    per_second = (busy_spans(calls).select("day", changes.alias("c")).filter(F.col("c.at") < DAY)
                  .groupBy("day", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change")))
    busy = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    peak = (per_second.withColumn("busy", busy)
            .groupBy("day").agg(F.max(F.struct("busy", (-F.col("at")).alias("before"))).alias("peak")))
    return peak.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.busy").alias("peak_units"),
                       F.timestamp_seconds(F.col("day") * DAY - F.col("peak.before")).alias("peak_at"))
