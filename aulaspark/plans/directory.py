"""People, sign-ins and the dashboard.

``logins`` is the largest table and about a tenth of it belongs to one shared front-office account, so the jobs
over it aggregate map-side before any shuffle and number rows with the range-partitioned ``number_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark.functions.dates import Moment, moment
from aulaspark.functions.text import contains_text, full_name
from aulaspark.operators.changes import named_by
from aulaspark.operators.filters import where_equal
from aulaspark.operators.ordering import number_rows, page
from aulaspark.operators.skew import join_split
from aulaspark.plans.tuition import DEFAULT_AS_OF, current_class, solvency_summary
from aulaspark.session import run_folder
from aulaspark.sources.stored_lists import search_list, store_list
from aulaspark.sources.tables import School

TEACHER_ROLES = ("M", "P")
ADMIN_ROLES = ("G", "P")
STUDENT_ROLE = "A"
ACTIVE = "A"


def _by_name():
    return [F.col("full_name"), F.col("person_id")]


# Sketch size for distinct people per day: 2^14 registers, a relative standard error of about 0.8%.
HLL_LG_K = 14


def people_list(school: School, username: str | None = None) -> DataFrame:
    """Directory of all people (or the one with ``username``) with teacher and student fields and entry year,
    numbered by full name."""
    periods = F.broadcast(school.periods.select(  # the handful of school years
        F.col("period_id").alias("entry_period_id"), F.col("code").alias("entry_period_code")
    ))
    people = where_equal(school.people, username=username)
    columns = ["person_id", "username", "full_name", "email", "role", "phone", "teacher_id", "teacher_status",
               "specialty", "student_id", "student_status", "entry_period_code", "entry_month"]
    rows = people.withColumn("full_name", full_name()).join(periods, "entry_period_id", "left").select(*columns)
    return number_rows(rows, _by_name()).select("position", *columns)


def people_page(school: School, page_no: int = 1, limit: int = 10) -> DataFrame:
    """One page of the directory with the total count and number of pages."""
    rows = school.people.select("person_id", full_name().alias("full_name"))
    return page(rows, _by_name(), page_no, limit).select("position", "person_id", "full_name", "total", "pages")


def people_search(school: School, term: str = "ar") -> DataFrame:
    """People whose full name contains ``term`` (literal, case ignored)."""
    return school.people.withColumn("full_name", full_name()).where(contains_text("full_name", term)).select(
        "person_id", "username", "full_name", "email", "role"
    )


def store_people(school: School, path: str) -> None:
    """Stores the directory by full name in the new folder ``path``, to be paged with ``list_page`` and searched."""
    rows = school.people.select("person_id", "username", full_name().alias("full_name"), "email", "role")
    store_list(rows, _by_name(), path, searched=["full_name"])


def people_lookup(school: School, term: str = "gar", stored: str | None = None) -> DataFrame:
    """People whose full name contains ``term``, with their position in the directory, read through its letter index.

    ``stored`` is a folder that ``store_people`` wrote; without it the directory is stored anew.
    """
    spark = school.people.sparkSession
    if stored is None:
        stored = run_folder(spark, "people")
        store_people(school, stored)
    return search_list(spark, stored, "full_name", term).select("position", "person_id", "username", "full_name", "email", "role")


def _numbered_with_total(rows: DataFrame) -> DataFrame:
    numbered = number_rows(rows, _by_name())
    total = rows.agg(F.count(F.lit(1)).alias("total"))  # one row
    return numbered.crossJoin(F.broadcast(total))


def teacher_list(school: School) -> DataFrame:
    """Active teachers (roles M and P) by name, with their count."""
    rows = school.people.where(F.col("role").isin(*TEACHER_ROLES) & (F.col("teacher_status") == ACTIVE))
    rows = rows.select("person_id", "teacher_id", full_name().alias("full_name"), "email", "specialty", "degree")
    return _numbered_with_total(rows).select(
        "position", "person_id", "teacher_id", "full_name", "email", "specialty", "degree", "total"
    )


def administrator_list(school: School) -> DataFrame:
    """Administrators (roles G and P) by name, with their count."""
    rows = school.people.where(F.col("role").isin(*ADMIN_ROLES))
    rows = rows.select("person_id", full_name().alias("full_name"), "email", "role")
    return _numbered_with_total(rows).select("position", "person_id", "full_name", "email", "role", "total")


def headcount_by_role(school: School) -> DataFrame:
    """Number of people per role code."""
    return school.people.groupBy("role").agg(F.count(F.lit(1)).alias("people"))


def person_context(school: School, lookup: str | None = None) -> DataFrame:
    """Sign-in context of every person (or of the one whose e-mail or user name is ``lookup``).

    Students get the school year of their latest enrollment and their current class; everyone else gets the
    school year that starts last.
    """
    people = school.people
    if lookup is not None:
        people = people.where((F.col("email") == lookup) | (F.col("username") == lookup))
    periods = school.periods.select("period_id", "code", "description", "start_date")
    latest = periods.agg(
        F.year(F.max("start_date")).alias("latest_year"),
        F.max_by("period_id", F.struct("start_date", "period_id")).alias("staff_period_id"),
    )
    current = current_class(school).select("student_id", F.col("period_id").alias("student_period_id"),
                                           F.col("class_id").alias("current_class_id"))
    is_student = F.col("role") == STUDENT_ROLE
    rows = (
        people.crossJoin(F.broadcast(latest))  # one row
        .join(current, "student_id", "left")
        .withColumn("period_id", F.when(is_student, F.col("student_period_id")).otherwise(F.col("staff_period_id")))
        .withColumn("current_class_id", F.when(is_student, F.col("current_class_id")))
    )
    names = F.broadcast(periods.select("period_id", F.col("code").alias("period_code"),  # school years
                                       F.col("description").alias("period_description")))
    return rows.join(names, "period_id", "left").select(
        "person_id", "username", "email", "role", "student_id", F.col("latest_year").cast("int"), "period_id",
        "period_code", "period_description", "current_class_id", "must_change_password", "has_password",
    )


def login_history(school: School, start: Moment | None = None, end: Moment | None = None,
                  term: str | None = None) -> DataFrame:
    """Distinct sign-ins in [start, end] with the person's name, numbered from the newest.

    With ``term``, only sign-ins of people whose full name contains it; sign-ins of unknown people show only
    without a term.
    """
    logins = school.logins
    if start is not None:
        logins = logins.where(F.col("logged_at") >= moment(start))
    if end is not None:
        logins = logins.where(F.col("logged_at") <= moment(end))
    names = school.people.select("person_id", full_name().alias("full_name"))
    if term is not None:
        names = names.where(contains_text("full_name", term))
        rows = logins.dropDuplicates(["login_id"]).join(names, "person_id")
    else:
        # One account may hold a large part of all sign-ins.
        rows = join_split(logins.dropDuplicates(["login_id"]), names, "person_id", "login_id", counted=logins)
    numbered = number_rows(rows, [F.col("logged_at").desc(), F.col("login_id").desc()])
    return numbered.select(
        "position", "login_id", "person_id", "full_name", "device", "ip", "place", "latitude", "longitude",
        "logged_at",
    )


def daily_active_people_approx(school: School, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct logins (exact) and an estimate of distinct people (HLL sketch) per calendar day.

    The sketch merges map-side, so the one account holding a tenth of all sign-ins costs no more than any other
    person, and the per-day state stays a few kilobytes however many people sign in. Below a few thousand
    distinct people the sketch keeps exact coupons, so small days come out exact.
    """
    logins = school.distinct_logins.select("person_id", F.to_date("logged_at").alias("day"))
    return logins.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_k)).alias("people_estimate"),
        F.count(F.lit(1)).alias("logins"),
    )


def dashboard(school: School, upcoming: DataFrame, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """One row: headcount per role, the school's tuition position and the number of ``upcoming`` events."""
    roles = headcount_by_role(school).agg(
        F.map_from_entries(F.collect_list(F.struct("role", "people"))).alias("role_counts")
    )
    money = solvency_summary(school, as_of)
    events = upcoming.agg(F.count(F.lit(1)).alias("upcoming_events"))
    return roles.crossJoin(money).crossJoin(events).select(
        "role_counts", "net", "debt", "credit", "students_in_debt", "students_in_credit", "upcoming_events"
    )


def institution_profile(school: School) -> DataFrame:
    """Every school's settings with the full names of its director and deputy; null when the post names nobody known."""
    institution = school.table("institution")
    posts = institution.select(F.explode(F.array("director_id", "deputy_id")).alias("person_id"))
    names = named_by(school.people, posts, ["person_id"]).select("person_id", full_name().alias("full_name"))
    director = names.select(F.col("person_id").alias("director_id"), F.col("full_name").alias("director_name"))
    deputy = names.select(F.col("person_id").alias("deputy_id"), F.col("full_name").alias("deputy_name"))
    return institution.join(director, "director_id", "left").join(deputy, "deputy_id", "left").select(
        "school_id", "name", "address", "department", "municipality", "zone", "phone", "email", "tax_id", "ministry_code",
        "director_id", "director_name", "deputy_id", "deputy_name",
    )
