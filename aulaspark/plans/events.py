"""School events, over the event table the '/eventos' changes build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark.functions.dates import Moment, add_months, midnight, moment

DEFAULT_EVENTS_AS_OF = "2026-10-01 10:00:00"


def event_list(events: DataFrame, audience: str | None = None) -> DataFrame:
    """All events, or those for ``audience`` or everyone ('T'), with date and time as text."""
    if audience is not None:
        events = events.where(F.col("audience").isin(audience, "T"))
    return events.select(
        "name", "description",
        F.date_format("event_date", "yyyy-MM-dd").alias("event_date_text"),
        F.col("event_time").alias("event_time_text"),
        "classes_suspended", "audience",
    )


def upcoming_events(events: DataFrame, as_of: Moment = DEFAULT_EVENTS_AS_OF) -> DataFrame:
    """Events whose date (read as midnight) is after ``as_of`` and before ``as_of`` plus one calendar month."""
    start = moment(as_of)
    day_start = midnight(F.col("event_date"))
    return events.where((day_start > start) & (day_start < add_months(start, 1))).select(
        "name", "description", "event_date", "event_time", "classes_suspended", "audience"
    )
