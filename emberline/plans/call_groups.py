"""Service calls as wholes: the course of each call, and calls that report the
same event. The records hold one row per dispatched unit, copies included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.timeparse import parse_datetime, seconds_between
from emberline.operators.components import connected_components
from emberline.operators.relational import stored

# Calls from one address this many seconds apart, or less, are one event.
EVENT_GAP = 1800


def call_timelines(calls: DataFrame) -> DataFrame:
    """One row per call: ``units`` sent, ``received`` (earliest), the first unit on
    scene at or after that with its time and ``response_seconds``, and when the
    last unit was ``cleared``. Unreadable times are skipped; what no time
    settles is NULL. Units on scene at the same time rank by name."""
    rows = calls.select("CallNumber", "UnitID", parse_datetime("ReceivedDtTm").alias("received"),
                        parse_datetime("OnSceneDtTm").alias("on_scene"), parse_datetime("AvailableDtTm").alias("available"))
    whole = rows.groupBy("CallNumber").agg(F.countDistinct("UnitID").alias("units"), F.min("received").alias("received"),
                                           F.max("available").alias("cleared"))
    arrivals = rows.filter("on_scene IS NOT NULL").select("CallNumber", "on_scene", "UnitID").distinct()
    first = (arrivals.join(whole.select("CallNumber", "received"), "CallNumber").filter("on_scene >= received")
             .groupBy("CallNumber").agg(F.min(F.struct("on_scene", "UnitID")).alias("first")))
    return whole.join(first, "CallNumber", "left").select(
        "CallNumber", "units", "received", F.col("first.on_scene").alias("first_on_scene"),
        F.col("first.UnitID").alias("first_unit"),
        seconds_between(F.col("received"), F.col("first.on_scene")).alias("response_seconds"), "cleared")


def call_events(calls: DataFrame, gap: int = EVENT_GAP) -> DataFrame:
    """``CallNumber, event_id, calls``: calls joined into events, each named by its
    smallest call. Calls are linked by a common incident, or by a common address
    with records received at most ``gap`` seconds apart, directly or through
    other calls.

    Time is cut into slots of ``gap`` seconds. All calls of an address and slot
    belong together, and only neighbouring slots can touch, so linking takes
    groupings and equality joins instead of comparing pairs of calls.
    """
    received = F.unix_timestamp(parse_datetime("ReceivedDtTm"))
    rows = calls.select("CallNumber", "IncidentNumber", "Address", received.alias("at"))
    incidents = rows.filter("IncidentNumber IS NOT NULL").select("CallNumber", "IncidentNumber").distinct()
    leads = incidents.groupBy("IncidentNumber").agg(F.min("CallNumber").alias("lead"))
    by_incident = incidents.join(leads, "IncidentNumber").select("CallNumber", "lead")

    slotted = rows.filter("Address IS NOT NULL AND at IS NOT NULL").withColumn("slot", F.floor(F.col("at") / gap))
    slots = stored(slotted.groupBy("Address", "slot").agg(
        F.min("CallNumber").alias("lead"), F.min("at").alias("first"), F.max("at").alias("last")))
    by_address = (slotted.select("CallNumber", "Address", "slot").distinct()
                  .join(slots, ["Address", "slot"]).select("CallNumber", "lead"))
    later = slots.select("Address", (F.col("slot") - 1).alias("slot"), F.col("lead").alias("CallNumber"),
                         F.col("first").alias("next"))
    touching = slots.join(later, ["Address", "slot"]).filter(F.col("next") - F.col("last") <= gap).select("CallNumber", "lead")

    events = connected_components(by_incident.unionByName(by_address).unionByName(touching))
    named = stored(calls.select("CallNumber").distinct()
                   .join(events.withColumnRenamed("node", "CallNumber"), "CallNumber", "left")
                   .select("CallNumber", F.coalesce("component", "CallNumber").alias("event_id")))
    return named.join(named.groupBy("event_id").agg(F.count(F.lit(1)).alias("calls")), "event_id").select(
        "CallNumber", "event_id", "calls")
