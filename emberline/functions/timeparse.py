"""Strict parsing of the service-call date strings.

Dates are ``month/day/4-digit year`` with 1- or 2-digit month and day.
Date-times add a space, an hour 1-12 (1 or 2 digits), two-digit minutes and
seconds, a space and ``AM`` or ``PM``; 12 AM is midnight. Anything else --
null, empty, ``n/a``, ISO dates, impossible dates such as 02/30, a 24-hour
hour with a marker, lower-case markers, surrounding spaces -- gives null.

Spark's parser is lenient about marker case and year width, so a regular
expression first checks the shape, then ``try_to_timestamp`` checks the
calendar. Values are wall-clock times read in the session time zone, which
``emberline.session`` pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source columns holding a date, and those holding a date and a 12-hour time.
DATE_COLUMNS = ("CallDate", "WatchDate")
DATETIME_COLUMNS = (
    "ReceivedDtTm",
    "EntryDtTm",
    "DispatchDtTm",
    "ResponseDtTm",
    "OnSceneDtTm",
    "TransportDtTm",
    "HospitalDtTm",
    "AvailableDtTm",
)

DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATETIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M\z"
DATE_FORMAT = "M/d/yyyy"
DATETIME_FORMAT = "M/d/yyyy h:mm:ss a"


def parse_date(value: Column | str) -> Column:
    """TIMESTAMP at midnight of the date, or null."""
    c = _col(value)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_timestamp(c, F.lit(DATE_FORMAT)))


def parse_datetime(value: Column | str) -> Column:
    """TIMESTAMP of the date and 12-hour time, or null."""
    c = _col(value)
    return F.when(c.rlike(DATETIME_SHAPE), F.try_to_timestamp(c, F.lit(DATETIME_FORMAT)))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (BIGINT), null if either is."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
