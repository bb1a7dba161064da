"""Profiling and date analysis of emergency service calls.

Input: the 34-column call records (``emberline.sources.FIRE_CALLS_SCHEMA``),
one row per unit dispatched to a call, date fields still strings. Group keys
are compared exactly as written and NULL is a group of its own. Repeated
rows count as they are unless an analysis says "distinct rows": then rows
equal in ``RowID`` -- which identifies a dispatch -- are copies, so the
analysis projects the columns it needs plus ``RowID`` and de-duplicates that
narrow projection instead of whole rows.

Each analysis parses only the date columns it uses; Catalyst drops the
rest, and the Parquet scan reads only the referenced columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.timeparse import DATE_COLUMNS, DATETIME_COLUMNS, parse_date, parse_datetime, seconds_between
from emberline.operators.relational import count_rows, distinct_count, distinct_rows, group_count, top_k
from emberline.operators.sketches import approx_distinct, approx_quantiles


def calls_preview(calls: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` records, unchanged: reads only as many rows as it needs."""
    return calls.limit(n)


def calls_total(calls: DataFrame) -> DataFrame:
    """One row: the number of records."""
    return count_rows(calls, "records")


def call_types(calls: DataFrame) -> DataFrame:
    """The distinct call types as written (NULL once if present)."""
    return calls.select("CallType").distinct()


def calls_by_type(calls: DataFrame, k: int = 35) -> DataFrame:
    """Records per call type, the ``k`` largest; ties by type, NULL first."""
    return top_k(group_count(calls, ["CallType"]),
                 [F.desc("count"), F.asc_nulls_first("CallType")], k)


def calls_with_timestamps(calls: DataFrame) -> DataFrame:
    """The records with the 2 date and 8 date-time strings replaced by
    ``<name>TS`` timestamps, appended after the 24 other columns in source
    order. Unparseable values give NULL."""
    parsed = [parse_date(c).alias(f"{c}TS") for c in DATE_COLUMNS]
    parsed += [parse_datetime(c).alias(f"{c}TS") for c in DATETIME_COLUMNS]
    kept = [c for c in calls.columns if c not in DATE_COLUMNS and c not in DATETIME_COLUMNS]
    return calls.select(*kept, *parsed)


def call_year_count(calls: DataFrame) -> DataFrame:
    """One row: distinct calendar years of the call date; unparseable dates
    add one more. Years present, not the span."""
    return distinct_count(calls, [F.year(parse_date("CallDate"))], "years")


def calls_per_day(calls: DataFrame, year: int = 2016, from_day: int = 359) -> DataFrame:
    """Records per day of year from ``from_day`` to the end of ``year``.

    The predicate is a half-open timestamp range rather than ``year(ts) = y
    AND dayofyear(ts) >= d``, so it can prune wherever the timestamp is
    stored typed; on the raw strings a suffix test on the year goes first.
    """
    ts = parse_date("CallDate")
    start = F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), max(from_day, 1) - 1)
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    in_range = (ts >= start.cast("timestamp")) & (ts < end.cast("timestamp"))
    # Every valid date of the year ends in "/<year>": a cheap string test
    # that drops other years before the shape check and parse run.
    same_year = F.col("CallDate").endswith(f"/{year:04d}")
    return (calls.filter(same_year).select(ts.alias("ts")).filter(in_range)
            .groupBy(F.dayofyear("ts").alias("day_of_year"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("day_of_year"))


def call_timestamp_failures(calls: DataFrame) -> DataFrame:
    """Per date and date-time column: values present (non-NULL, empty strings
    included) and values that fail to parse. One scan and one global
    aggregation produce all 20 figures, then ``stack`` turns them into rows."""
    rules = [(c, parse_date) for c in DATE_COLUMNS] + [(c, parse_datetime) for c in DATETIME_COLUMNS]
    aggs = []
    for c, rule in rules:
        aggs.append(F.count(c).alias(f"{c}_present"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & rule(c).isNull(), 1)).alias(f"{c}_failed"))
    stack_args = ", ".join(f"'{c}', `{c}_present`, `{c}_failed`" for c, _ in rules)
    return (calls.agg(*aggs)
            .selectExpr(f"stack({len(rules)}, {stack_args}) AS (source, present, failed)"))


def calls_per_year(calls: DataFrame) -> DataFrame:
    """Per year of the call date (NULL one group): records and distinct calls."""
    return (calls.groupBy(F.year(parse_date("CallDate")).alias("year"))
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("CallNumber").alias("calls")))


def calls_per_month(calls: DataFrame) -> DataFrame:
    """Records per (year, month) of the call date."""
    ts = parse_date("CallDate")
    return calls.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("records"))


def calls_by_type_and_year(calls: DataFrame) -> DataFrame:
    """Records per (call type, year of the call date)."""
    return calls.groupBy("CallType", F.year(parse_date("CallDate")).alias("year")).agg(
        F.count(F.lit(1)).alias("records"))


def incidents_by_type(calls: DataFrame) -> DataFrame:
    """Per call type: distinct non-NULL incidents and records."""
    return calls.groupBy("CallType").agg(F.countDistinct("IncidentNumber").alias("incidents"),
                                         F.count(F.lit(1)).alias("records"))


def unit_dispatch_counts(calls: DataFrame) -> DataFrame:
    """Per unit: distinct dispatches (RowID), so a repeated row counts once.

    Spark plans the distinct count as a grouping on (UnitID, RowID) first,
    so a unit on a tenth of all rows is still spread over many tasks."""
    return calls.groupBy("UnitID").agg(F.countDistinct("RowID").alias("dispatches"))


def _interval_stats(calls: DataFrame, group: str, start_col: str, end_col: str) -> DataFrame:
    start, end = parse_datetime(start_col), parse_datetime(end_col)
    valid = (calls.select(group, "RowID", seconds_between(start, end).alias("seconds"))
             .filter(F.col("seconds") >= 0))
    return (distinct_rows(valid)
            .groupBy(group)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("seconds").alias("avg_seconds"),
                 F.min("seconds").alias("min_seconds"), F.max("seconds").alias("max_seconds")))


def response_time_by_type(calls: DataFrame) -> DataFrame:
    """Per call type over distinct rows where received and on-scene times
    both parse and on-scene is not earlier: count, mean, min and max
    seconds from received to on scene."""
    return _interval_stats(calls, "CallType", "ReceivedDtTm", "OnSceneDtTm")


def unit_turnout_time(calls: DataFrame) -> DataFrame:
    """Per unit type, the same statistics from dispatch to response."""
    return _interval_stats(calls, "UnitType", "DispatchDtTm", "ResponseDtTm")


def response_time_percentiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per call type: approximate median and 90th percentile of seconds from
    received to on scene, over the rows ``response_time_by_type`` uses."""
    seconds = seconds_between(parse_datetime("ReceivedDtTm"), parse_datetime("OnSceneDtTm"))
    valid = calls.select("CallType", "RowID", seconds.alias("seconds")).filter(F.col("seconds") >= 0)
    q = approx_quantiles("seconds", [0.5, 0.9], accuracy)
    return (distinct_rows(valid).groupBy("CallType").agg(q.alias("q"))
            .select("CallType", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def transport_times(calls: DataFrame) -> DataFrame:
    """Per unit type over distinct rows whose transport time parses:
    transports, mean seconds on scene before transport and mean seconds from
    transport to hospital (each over rows where both times parse)."""
    on_scene, transport, hospital = (parse_datetime(c) for c in ("OnSceneDtTm", "TransportDtTm", "HospitalDtTm"))
    rows = (calls.select("UnitType", "RowID",
                         transport.alias("t"),
                         seconds_between(on_scene, transport).alias("scene"),
                         seconds_between(transport, hospital).alias("hospital"))
            .filter(F.col("t").isNotNull()))
    return (distinct_rows(rows).groupBy("UnitType")
            .agg(F.count(F.lit(1)).alias("transports"),
                 F.avg("scene").alias("avg_scene_seconds"),
                 F.avg("hospital").alias("avg_hospital_seconds")))


def calls_by_hour(calls: DataFrame) -> DataFrame:
    """Records per hour of day of the received time (NULL for unparseable)."""
    return group_count(calls, [F.hour(parse_datetime("ReceivedDtTm")).alias("hour")], "records")


def calls_by_battalion(calls: DataFrame) -> DataFrame:
    """Per battalion: records and distinct calls."""
    return calls.groupBy("Battalion").agg(F.count(F.lit(1)).alias("records"),
                                          F.countDistinct("CallNumber").alias("calls"))


def daily_call_volume(calls: DataFrame) -> DataFrame:
    """Per calendar day of the call date: distinct calls and records."""
    return (calls.groupBy(F.to_date(parse_date("CallDate")).alias("day"))
            .agg(F.countDistinct("CallNumber").alias("calls"), F.count(F.lit(1)).alias("records")))


def calls_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Per neighbourhood: records, distinct calls and the share of rows whose
    call type group is exactly ``Life Threat`` (NULL groups count in the
    denominator)."""
    life = F.when(F.col("CallTypeGroup") == "Life Threat", 1.0).otherwise(0.0)
    return calls.groupBy("NeighborhoodDistrict").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("CallNumber").alias("calls"),
        F.avg(life).alias("life_threat_share"))


def units_per_call(calls: DataFrame) -> DataFrame:
    """Number of calls by how many distinct units were dispatched to them."""
    per_call = calls.groupBy("CallNumber").agg(F.countDistinct("UnitID").alias("units"))
    return group_count(per_call, ["units"], "calls")


def folded(text: Column | str) -> Column:
    """``text`` in upper case, without outer spaces and with single inner ones."""
    return F.regexp_replace(F.trim(F.upper(text)), " +", " ")


def calls_by_city(calls: DataFrame, city_names: DataFrame) -> DataFrame:
    """``city, records``: records per city after folding its spellings into one
    name. ``city_names`` maps a ``spelling`` to its ``city``; a spelling it lacks
    stands for itself. Records are counted per spelling before names are looked up."""
    names = city_names.groupBy(folded("spelling").alias("spelling")).agg(F.min(folded("city")).alias("name"))
    counts = calls.groupBy(folded("City").alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(names, "spelling", "left").groupBy(F.coalesce("name", "spelling").alias("city"))
            .agg(F.sum("n").alias("records")))


def dedup_calls(calls: DataFrame) -> DataFrame:
    """Each distinct record once, all columns unchanged; NULLs compare equal.
    Whole rows are hashed, so rows differing in any column are all kept."""
    return distinct_rows(calls)


def approx_distinct_incidents(calls: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: estimated distinct non-NULL incident numbers."""
    return calls.agg(approx_distinct("IncidentNumber", rsd).alias("incidents"))


def call_type_variants(calls: DataFrame) -> DataFrame:
    """Call types written more than one way. Per call type with case and
    surrounding spaces folded: the number of distinct spellings, the
    records, and the most common spelling (ties to the later one in byte
    order)."""
    folded = F.lower(F.trim(F.col("CallType")))
    spellings = (calls.filter(F.col("CallType").isNotNull())
                 .groupBy(folded.alias("call_type_key"), "CallType")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (spellings.groupBy("call_type_key")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.sum("n").alias("records"),
                 F.max(F.struct("n", "CallType")).CallType.alias("usual_spelling"))
            .filter(F.col("spellings") > 1))


# DuckDB statements over the ``fire_calls`` table, used as oracles. The
# date rules are restated with DuckDB's own parser.
DUCKDB_DATE = (r"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
               r"THEN try_strptime({c}, '%m/%d/%Y') END")
DUCKDB_DATETIME = (r"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} "
                   r"[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M') "
                   r"THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END")


def _d(c: str) -> str:
    return DUCKDB_DATE.format(c=c)


def _dt(c: str) -> str:
    return DUCKDB_DATETIME.format(c=c)


CALLS_TOTAL_SQL = "SELECT count(*) AS records FROM fire_calls"
CALL_TYPES_SQL = "SELECT DISTINCT CallType FROM fire_calls"
CALLS_BY_TYPE_SQL = """
SELECT CallType, count(*) AS count FROM fire_calls GROUP BY CallType
ORDER BY count DESC, CallType NULLS FIRST LIMIT 35
"""
CALL_YEAR_COUNT_SQL = f"SELECT count(*) AS years FROM (SELECT DISTINCT year({_d('CallDate')}) FROM fire_calls)"
CALLS_PER_DAY_SQL = f"""
SELECT CAST(dayofyear(ts) AS INTEGER) AS day_of_year, count(*) AS count
FROM (SELECT {_d('CallDate')} AS ts FROM fire_calls)
WHERE year(ts) = 2016 AND dayofyear(ts) >= 359 GROUP BY 1 ORDER BY 1
"""
CALLS_WITH_TIMESTAMPS_SQL = (
    "SELECT CallNumber, UnitID, IncidentNumber, CallType, CallFinalDisposition, Address, City, "
    "ZipcodeofIncident, Battalion, StationArea, Box, OriginalPriority, Priority, FinalPriority, ALSUnit, "
    "CallTypeGroup, NumberofAlarms, UnitType, Unitsequenceincalldispatch, FirePreventionDistrict, "
    "SupervisorDistrict, NeighborhoodDistrict, Location, RowID, "
    + ", ".join([f"{_d(c)} AS {c}TS" for c in DATE_COLUMNS] + [f"{_dt(c)} AS {c}TS" for c in DATETIME_COLUMNS])
    + " FROM fire_calls"
)
_FAILURES_ROW = ("SELECT '{c}' AS source, count({c}) AS present, "
                 "count(*) FILTER (WHERE {c} IS NOT NULL AND ({parsed}) IS NULL) AS failed FROM fire_calls")
CALL_TIMESTAMP_FAILURES_SQL = " UNION ALL ".join(
    [_FAILURES_ROW.format(c=c, parsed=_d(c)) for c in DATE_COLUMNS]
    + [_FAILURES_ROW.format(c=c, parsed=_dt(c)) for c in DATETIME_COLUMNS])
CALLS_PER_YEAR_SQL = f"""
SELECT CAST(year({_d('CallDate')}) AS INTEGER) AS year, count(*) AS records, count(DISTINCT CallNumber) AS calls
FROM fire_calls GROUP BY 1
"""
CALLS_PER_MONTH_SQL = f"""
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS records
FROM (SELECT {_d('CallDate')} AS ts FROM fire_calls) GROUP BY 1, 2
"""
CALLS_BY_TYPE_AND_YEAR_SQL = f"""
SELECT CallType, CAST(year({_d('CallDate')}) AS INTEGER) AS year, count(*) AS records
FROM fire_calls GROUP BY 1, 2
"""
INCIDENTS_BY_TYPE_SQL = """
SELECT CallType, count(DISTINCT IncidentNumber) AS incidents, count(*) AS records FROM fire_calls GROUP BY CallType
"""
UNIT_DISPATCH_COUNTS_SQL = "SELECT UnitID, count(DISTINCT RowID) AS dispatches FROM fire_calls GROUP BY UnitID"
RESPONSE_TIME_BY_TYPE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM fire_calls),
s AS (SELECT CallType, CAST(epoch({_dt('OnSceneDtTm')}) - epoch({_dt('ReceivedDtTm')}) AS BIGINT) AS seconds FROM d)
SELECT CallType, count(*) AS n, avg(seconds) AS avg_seconds, min(seconds) AS min_seconds, max(seconds) AS max_seconds
FROM s WHERE seconds >= 0 GROUP BY CallType
"""
UNIT_TURNOUT_TIME_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM fire_calls),
s AS (SELECT UnitType, CAST(epoch({_dt('ResponseDtTm')}) - epoch({_dt('DispatchDtTm')}) AS BIGINT) AS seconds FROM d)
SELECT UnitType, count(*) AS n, avg(seconds) AS avg_seconds, min(seconds) AS min_seconds, max(seconds) AS max_seconds
FROM s WHERE seconds >= 0 GROUP BY UnitType
"""
TRANSPORT_TIMES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM fire_calls),
s AS (SELECT UnitType, {_dt('OnSceneDtTm')} AS o, {_dt('TransportDtTm')} AS t, {_dt('HospitalDtTm')} AS h FROM d)
SELECT UnitType, count(*) AS transports,
       avg(epoch(t) - epoch(o)) AS avg_scene_seconds, avg(epoch(h) - epoch(t)) AS avg_hospital_seconds
FROM s WHERE t IS NOT NULL GROUP BY UnitType
"""
CALLS_BY_HOUR_SQL = f"""
SELECT CAST(hour({_dt('ReceivedDtTm')}) AS INTEGER) AS hour, count(*) AS records FROM fire_calls GROUP BY 1
"""
CALLS_BY_BATTALION_SQL = """
SELECT Battalion, count(*) AS records, count(DISTINCT CallNumber) AS calls FROM fire_calls GROUP BY Battalion
"""
DAILY_CALL_VOLUME_SQL = f"""
SELECT CAST({_d('CallDate')} AS DATE) AS day, count(DISTINCT CallNumber) AS calls, count(*) AS records
FROM fire_calls GROUP BY 1
"""
CALLS_BY_NEIGHBORHOOD_SQL = """
SELECT NeighborhoodDistrict, count(*) AS records, count(DISTINCT CallNumber) AS calls,
       avg(CASE WHEN CallTypeGroup = 'Life Threat' THEN 1.0 ELSE 0.0 END) AS life_threat_share
FROM fire_calls GROUP BY NeighborhoodDistrict
"""
UNITS_PER_CALL_SQL = """
SELECT units, count(*) AS calls FROM (
  SELECT CallNumber, count(DISTINCT UnitID) AS units FROM fire_calls GROUP BY CallNumber)
GROUP BY units
"""
FIRE_CALLS_DEDUP_SQL = "SELECT DISTINCT * FROM fire_calls"


def _csv_round_trip_sql() -> str:
    """fire_calls as a CSV round trip returns it: empty strings read as NULL."""
    from emberline.sources.csv import FIRE_CALLS_SCHEMA
    cols = [f"NULLIF({f.name}, '') AS {f.name}" if f.dataType.typeName() == "string" else f.name
            for f in FIRE_CALLS_SCHEMA.fields]
    return "SELECT " + ", ".join(cols) + " FROM fire_calls"


READ_CSV_WITH_SCHEMA_SQL = _csv_round_trip_sql()
CALL_TYPE_VARIANTS_SQL = """
SELECT call_type_key, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS records,
       arg_max(CallType, (n, CallType)) AS usual_spelling
FROM (SELECT lower(trim(CallType)) AS call_type_key, CallType, count(*) AS n
      FROM fire_calls WHERE CallType IS NOT NULL GROUP BY 1, 2)
GROUP BY call_type_key HAVING count(*) > 1
"""
CALLS_BY_CITY_SQL = """
WITH names AS (
  SELECT regexp_replace(trim(upper(spelling), ' '), ' +', ' ', 'g') AS spelling,
         min(regexp_replace(trim(upper(city), ' '), ' +', ' ', 'g')) AS name
  FROM city_names GROUP BY 1
), calls AS (SELECT regexp_replace(trim(upper(City), ' '), ' +', ' ', 'g') AS spelling FROM fire_calls)
SELECT coalesce(name, calls.spelling) AS city, count(*) AS records
FROM calls LEFT JOIN names USING (spelling) GROUP BY 1
"""
