"""Models learned from the service-call records.

Both are trained and applied with DataFrame aggregations and joins: the
fitted tables hold one row per category or calendar key, far smaller than
the records, and adaptive execution broadcasts them once their measured
size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.timeparse import parse_date, parse_datetime
from emberline.operators.relational import bounded_broadcast, stored

# The four call type groups a call can belong to.
CALL_TYPE_GROUPS = ("Life Threat", "Non Life Threat", "Alarm", "Fire")

# Feature sets tried from the most specific to the least; a call type is
# compared after trimming spaces and folding case, since the same type is
# written several ways.
DEFAULT_LEVELS: tuple[tuple[str, ...], ...] = (
    ("type_key", "OriginalPriority", "UnitType"),
    ("type_key", "OriginalPriority"),
    ("type_key",),
)


def _type_key(col: str = "CallType") -> F.Column:
    return F.lower(F.trim(F.col(col)))


def fit_group_model(train: DataFrame, levels: Sequence[Sequence[str]] = DEFAULT_LEVELS,
                    min_support: int = 30) -> tuple[list[DataFrame], str]:
    """Majority-label tables with back-off.

    For each feature set, the label most often seen with each combination of
    values that has at least ``min_support`` labelled rows (ties to the label
    last in byte order). Returns the tables, most specific first, and the
    overall majority label used when no table matches.
    """
    labelled = train.filter(F.col("CallTypeGroup").isin(*CALL_TYPE_GROUPS))
    tables = []
    for i, keys in enumerate(levels):
        counts = labelled.groupBy(*keys, "CallTypeGroup").agg(F.count(F.lit(1)).alias("n"))
        best = (counts.groupBy(*keys)
                .agg(F.sum("n").alias("support"),
                     F.max(F.struct(F.col("n"), F.col("CallTypeGroup"))).alias("b"))
                .filter(F.col("support") >= min_support)
                .select(*keys, F.col("b.CallTypeGroup").alias(f"label_{i}")))
        tables.append(best)
    overall = (labelled.groupBy("CallTypeGroup").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), "CallTypeGroup").limit(1).collect())
    fallback = overall[0]["CallTypeGroup"] if overall else CALL_TYPE_GROUPS[0]
    return tables, fallback


def apply_group_model(records: DataFrame, tables: list[DataFrame], fallback: str,
                      levels: Sequence[Sequence[str]] = DEFAULT_LEVELS) -> DataFrame:
    """Add ``predicted``: the label of the most specific matching table.

    Model tables have one row per feature combination with enough support,
    so they are normally tiny and broadcast after a row-count check; the
    records are then labelled without any shuffle.
    """
    out = records
    for keys, table in zip(levels, tables):
        out = out.join(bounded_broadcast(table), on=list(keys), how="left")
    labels = [F.col(f"label_{i}") for i in range(len(tables))]
    return out.withColumn("predicted", F.coalesce(*labels, F.lit(fallback))).drop(
        *[f"label_{i}" for i in range(len(tables))])


def call_type_group_classifier(calls: DataFrame, holdout_year: int = 2017,
                               min_support: int = 30) -> DataFrame:
    """Predict the call type group of every record from its other fields.

    Trains only on records whose received time parses to a year other than
    ``holdout_year`` (their labels are never read for the others), then
    predicts one of the four groups for every distinct ``RowID``.

    Training is a grouped count over the raw rows (map-side partial counts,
    no de-duplication: a repeated row only repeats a vote). Scoring
    de-duplicates a narrow projection -- rows equal in ``RowID`` are copies --
    and labels it through the broadcast model tables, so the records are
    shuffled once.
    """
    feats = calls.select("RowID", "OriginalPriority", "UnitType", _type_key().alias("type_key"))
    year = F.year(parse_datetime("ReceivedDtTm"))
    train = (calls.filter(F.coalesce(year != holdout_year, F.lit(False)))
             .select("CallTypeGroup", "OriginalPriority", "UnitType", _type_key().alias("type_key")))
    tables, fallback = fit_group_model(train, min_support=min_support)
    scored = apply_group_model(feats.distinct(), tables, fallback)
    return scored.select("RowID", "predicted")


# Groups calls without a type. Real keys are trimmed, so none equals it.
NO_TYPE = " "


def call_volume_forecast(calls: DataFrame, horizon: int = 28, until: str | None = None,
                         level_days: int = 56, calendar_smoothing: int = 0, prior_days: int = 7) -> DataFrame:
    """Forecast distinct calls per day and call type for ``horizon`` days after
    the data ends (or after ``until``, ignoring later records, to back-test).

    forecast = level x weekday factor x calendar factor, where the level is
    the type's mean daily calls over the last ``level_days`` days (for a rare
    type mostly over all years), each day counted by its calendar factor, the
    weekday factor is that weekday's share of all calls over the last 52
    weeks, and the calendar factor is how busy that month and day was in
    earlier years relative to their mean (it catches the holiday peak).
    Both factors are pooled over all types. Means divide by calendar days, so days
    without calls count as zeros without materialising them.
    """
    by_day = (calls
              .select(F.to_date(parse_date("CallDate")).alias("day"), _type_key().alias("type_key"),
                      "CallType", "CallNumber")
              .filter(F.col("day").isNotNull())
              .withColumn("type_key", F.coalesce("type_key", F.lit(NO_TYPE))))
    if until is not None:
        by_day = by_day.filter(F.col("day") <= F.to_date(F.lit(until)))
    # One row per type and day: small, and read by every branch below, so it
    # is computed once and stored.
    daily = stored(by_day.groupBy("type_key", "day").agg(F.countDistinct("CallNumber").alias("calls")))
    spelling = (by_day.groupBy("type_key", "CallType").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("type_key").agg(F.max(F.struct("n", "CallType")).alias("s"))
                .select("type_key", F.col("s.CallType").alias("CallType")))
    first_day, last_day = daily.agg(F.min("day"), F.max("day")).first()
    if last_day is None:
        return calls.sparkSession.createDataFrame([], "CallType string, day date, forecast double")
    end = F.lit(last_day)
    recent = daily.withColumn("end", end).withColumn("age", F.datediff("end", "day"))
    # Weekday factors are pooled over all types (one row per weekday): per
    # type they would rest on a few calls per weekday and add noise.
    by_dow = (recent.filter(F.col("age") < 364)
              .groupBy(F.dayofweek("day").alias("dow")).agg(F.sum("calls").alias("dow_calls")))
    weekday = by_dow.select("dow", (F.col("dow_calls") * 7.0 / F.sum("dow_calls").over(Window.partitionBy()))
                            .alias("dow_factor"))

    totals = daily.groupBy("day").agg(F.sum("calls").alias("total"))
    yearly = totals.groupBy(F.year("day").alias("y")).agg(
        (F.sum("total") / F.count(F.lit(1))).alias("year_mean"))
    # Each day's ratio to its year's mean also counts for its neighbours
    # within ``calendar_smoothing`` days, which steadies the factor without
    # flattening a peak that lasts several days.
    ratios = (totals.join(yearly, F.year("day") == F.col("y"))
              .select("day", (F.col("total") / F.col("year_mean")).alias("ratio")))
    shifts = F.explode(F.sequence(F.lit(-calendar_smoothing), F.lit(calendar_smoothing))).alias("shift")
    calendar = (ratios.select("day", "ratio", shifts)
                .select(F.date_add("day", F.col("shift")).alias("target"), "ratio")
                .groupBy(F.month("target").alias("m"), F.dayofmonth("target").alias("dm"))
                .agg(F.avg("ratio").alias("cal_factor")))

    # Days of the level's window count by how busy their date usually is, so a
    # window that holds the holiday peak doesn't raise the level after it.
    window_days = daily.sparkSession.range(level_days).select(
        F.date_sub(end, F.col("id").cast("int")).alias("d"))
    usual = (window_days.join(calendar, (F.month("d") == F.col("m")) & (F.dayofmonth("d") == F.col("dm")), "left")
             .agg(F.sum(F.coalesce("cal_factor", F.lit(1.0)))).first()[0])
    history_days = (last_day - first_day).days + 1
    # The whole history weighs as much as ``prior_days`` recent days, which gives
    # rare types a level too.
    level = (recent.groupBy("type_key", "end")
             .agg(F.sum(F.when(F.col("age") < level_days, F.col("calls")).otherwise(0)).alias("lately"),
                  F.sum("calls").alias("ever"))
             .withColumn("level", (F.col("lately") + F.col("ever") / history_days * prior_days)
                         / (usual + prior_days)))

    days = level.select("type_key", "level",
                        F.explode(F.sequence(F.date_add("end", 1), F.date_add("end", horizon))).alias("day"))
    return (days
            .join(weekday, F.dayofweek(days.day) == weekday.dow, "left")
            .join(calendar, (F.month("day") == F.col("m")) & (F.dayofmonth("day") == F.col("dm")), "left")
            .join(spelling, "type_key")
            .select("CallType", "day",
                    (F.col("level") * F.coalesce("dow_factor", F.lit(1.0)) * F.coalesce("cal_factor", F.lit(1.0)))
                    .alias("forecast")))
