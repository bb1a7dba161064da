"""Days on which the number of calls moved to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.timeparse import parse_date


def best_periods(calls: np.ndarray) -> np.ndarray:
    """The first day of each period of the cheapest division of ``calls`` per day.

    A period of d days with S calls costs 2 ln D - S ln(S/d), where D is the number
    of all days: levels that fit better against a price for each further period.
    """
    days = len(calls)
    total = np.concatenate([[0], np.cumsum(calls)]).astype(float)
    least, begin = np.zeros(days + 1), np.zeros(days + 1, int)
    for end in range(1, days + 1):
        sums, lengths = total[end] - total[:end], np.arange(end, 0, -1)
        costs = least[:end] + 2 * np.log(days) - sums * np.log(np.where(sums > 0, sums, 1) / lengths) * (sums > 0)
        begin[end] = np.argmin(costs)
        least[end] = costs[begin[end]]
    out, end = [], days
    while end:
        end = begin[end]
        out.append(end)
    return np.array(out[::-1], int)


def call_volume_breaks(calls: DataFrame) -> DataFrame:
    """``CallType, from_day, to_day, calls_per_day``: the periods in which each type of
    call had one level. Types are folded (upper case, no spaces at the ends).

    Days are those with any readable record. Counting is distributed; a type's
    counts, one a day, are divided in one task.
    """
    rows = calls.select(F.upper(F.btrim("CallType")).alias("CallType"), parse_date("CallDate").cast("date").alias("day"), "CallNumber").filter(
        "CallType IS NOT NULL AND day IS NOT NULL")
    daily = rows.distinct().groupBy("CallType", "day").agg(F.count(F.lit(1)).alias("calls"))
    days = np.array(sorted(r.day for r in rows.select("day").distinct().collect()), "datetime64[D]")  # as many as the calendar has

    def divide(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(days), np.int64)
        counts[np.searchsorted(days, part["day"].to_numpy().astype("datetime64[D]"))] = part["calls"]
        first = best_periods(counts)
        after = np.append(first[1:], len(days))
        return pd.DataFrame({"CallType": part["CallType"].iloc[0], "from_day": days[first].astype(object), "to_day": days[after - 1].astype(object),
                             "calls_per_day": np.add.reduceat(counts, first) / (after - first)})

    return daily.groupBy("CallType").applyInPandas(divide, "CallType string, from_day date, to_day date, calls_per_day double")
