"""Clock arguments and calendar arithmetic.

Jobs never read the clock: the moment a report is taken (``as_of``) is a parameter, a timestamp without time
zone like the tables' own timestamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Moment = str | dt.datetime | dt.date


def moment(value: Moment) -> Column:
    """A ``timestamp_ntz`` literal from text ``yyyy-MM-dd[ HH:mm:ss]``, a datetime or a date."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.to_timestamp_ntz(F.lit(text))


def day(value: Moment) -> Column:
    """A date literal: the calendar date of ``value``."""
    return F.to_date(moment(value))


def midnight(date_col: Column) -> Column:
    """A date read as the first instant of that day, comparable with ``moment``."""
    return F.to_timestamp_ntz(date_col.cast("string"))


def add_months(ts: Column, months: int) -> Column:
    """Calendar-month shift that keeps the time of day (end-of-month days clamp)."""
    return F.timestamp_add("MONTH", F.lit(months), ts)
