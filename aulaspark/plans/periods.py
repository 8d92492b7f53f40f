"""School years and their terms. ``periods`` is a small, fixed-size dimension (one row per school year)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.functions.dates import Moment, day
from aulaspark.functions.text import contains_text
from aulaspark.operators.filters import where_equal
from aulaspark.operators.ordering import number_small
from aulaspark.sources.tables import School

DEFAULT_AS_OF = "2026-06-15 10:00:00"


def _newest_first():
    return [F.col("start_date").desc(), F.col("period_id").desc()]


def started_periods(school: School, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """School years whose first day (read as midnight) is not after ``as_of``, newest first."""
    rows = school.periods.where(F.col("start_date") <= day(as_of))
    return number_small(rows, _newest_first()).select(
        "position", "period_id", "code", "description", "start_date", "end_date", "status"
    )


def periods_with_terms(school: School, code: str | None = None) -> DataFrame:
    """Every school year (or the one with ``code``), newest first, with its terms sorted by number (an empty
    array when it has none)."""
    terms = F.array_sort(
        F.transform(F.coalesce(F.col("terms"), F.array()), lambda t: F.struct(t["term_no"].alias("k"), t.alias("t")))
    )
    rows = where_equal(school.periods, code=code).withColumn("terms", F.transform(terms, lambda e: e["t"]))
    return number_small(rows, _newest_first()).select(
        "position", "period_id", "code", "description", "start_date", "end_date", "terms"
    )


def period_search(school: School, term: str = "ciclo") -> DataFrame:
    """School years whose description contains ``term`` (literal, case ignored), newest first."""
    rows = school.periods.where(contains_text("description", term))
    return number_small(rows, _newest_first()).select("position", "code", "description", "start_date", "end_date",
                                                   "status")


def started_terms(school: School, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """Terms of every school year that have begun by ``as_of``, numbered per year from the newest."""
    rows = school.terms.where(F.col("start_date") <= day(as_of))
    w = Window.partitionBy("period_id").orderBy(F.col("start_date").desc(), F.col("term_id").desc())
    return rows.select(
        "period_id", "term_id", "term_no", "name", "start_date", "end_date",
        F.row_number().over(w).alias("position"),
    )


def previous_period(school: School) -> DataFrame:
    """For each school year with an earlier one: the year that starts last before it (ties: highest id)."""
    p = school.periods.select("period_id", "start_date")
    q = p.select(F.col("period_id").alias("prev_id"), F.col("start_date").alias("prev_start"))
    # Both sides are the handful of school years; the inequality join stays tiny.
    return (
        p.join(F.broadcast(q), F.col("prev_start") < F.col("start_date"))
        .groupBy("period_id")
        .agg(F.max_by("prev_id", F.struct("prev_start", "prev_id")).alias("previous_period_id"))
    )
