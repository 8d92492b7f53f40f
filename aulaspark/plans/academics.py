"""Marks and results: grading plans, score sheets, report cards, final marks and year-end results.

Every function answers for all enrollments at once. Report-card grids are driven from enrollments so a student
without scores still gets rows (with 0.00), and scores are summed before they meet the grid, so the large
scores table is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.functions.numbers import round_half_up_ratio
from aulaspark.functions.text import full_name
from aulaspark.operators.changes import materialize
from aulaspark.operators.filters import given, where_equal, where_text
from aulaspark.operators.ordering import number_rows
from aulaspark.sources.tables import School

DEFAULT_PASS_MARK = 60
DEFAULT_MAX_RETAKES = 1
PASSED, FAILED, RETAKE = "G", "P", "D"


def assessment_plan(school: School, period_id: int | None = None, class_id: int | None = None,
                    subject_id: int | None = None, term_no: int | None = None) -> DataFrame:
    """Every assessment of every grading plan (or of the given year, class, subject and term), with the points its
    class subject's term adds up to."""
    a = where_equal(school.assessments, period_id=period_id, class_id=class_id, subject_id=subject_id,
                    term_no=term_no)
    term = Window.partitionBy("class_subject_id", "term_no")
    return a.select(
        "assessment_id", "class_subject_id", "period_id", "class_id", "subject_id", "term_no", "order_no",
        "description", "max_points",
        F.sum(F.col("max_points").cast("long")).over(term).alias("term_points"),
    )


def subject_numbers(school: School) -> DataFrame:
    """Class subjects with ``subject_no``: 1, 2, ... per period and class by subject code, then subject_id.

    Numbering the (small) class-subject dimension once replaces a window over every enrollment's rows.
    """
    # The subject catalogue is a fixed, small dimension.
    codes = F.broadcast(school.subjects.select("subject_id", F.col("code").alias("subject_code")))
    cs = school.class_subjects.select("class_subject_id", "period_id", "class_id", "subject_id")
    w = Window.partitionBy("period_id", "class_id").orderBy("subject_code", "subject_id")
    return cs.join(codes, "subject_id", "left").withColumn("subject_no", F.row_number().over(w)).drop("subject_code")


def _in_scope(df: DataFrame, period_id: int | None, periods: DataFrame | None) -> DataFrame:
    if period_id is not None:
        df = df.where(F.col("period_id") == F.lit(period_id))
    if periods is not None:
        # A list of school years in scope is a handful of ids.
        df = df.join(F.broadcast(periods.select("period_id")), "period_id", "left_semi")
    return df


def _only(df: DataFrame, chosen: DataFrame | None) -> DataFrame:
    """The rows of the ``chosen`` enrollments (a DataFrame with their enrollment_id), or all without one."""
    return df if chosen is None else df.join(chosen.select("enrollment_id"), "enrollment_id", "left_semi")


def _score_totals(school: School, by_term: bool, period_id: int | None = None, periods: DataFrame | None = None,
                  chosen: DataFrame | None = None) -> DataFrame:
    """Sum of non-null scores per enrollment and class subject (and term number when ``by_term``).

    Scores meet the ``chosen`` enrollments and the grading plans (a dimension) first, so others' and other years' scores
    are dropped before the aggregation's shuffle.
    """
    keys = ["enrollment_id", "class_subject_id"] + (["term_no"] if by_term else [])
    scores = _only(school.scores, chosen).where(F.col("score").isNotNull())
    if "class_subject_id" in scores.columns:  # as ``buckets.store_by_enrollment`` keeps them
        placed = _in_scope(scores.where("class_subject_id is not null"), period_id, periods)
    else:
        plan = _in_scope(school.assessments, period_id, periods).select("assessment_id", "class_subject_id", "term_no")
        placed = scores.select("enrollment_id", "assessment_id", "score").join(plan, "assessment_id")
    return placed.groupBy(*keys).agg(F.sum("score").alias("points"))


def report_card(school: School, enrollment_terms: DataFrame | None = None, student_id: int | None = None,
                period_id: int | None = None) -> DataFrame:
    """One row per enrollment, subject of its class that year and term of the year, with the term's total.

    ``enrollment_terms`` (one row per enrollment and term of its year, with enrollment_id, student_id, period_id,
    class_id, term_id, term_no and any extra columns) replaces the enrollments times terms, so per-term facts
    such as balances ride along into the grid before it is expanded by subject and shuffled. ``student_id`` and
    ``period_id`` limit the cards to one student or school year.
    """
    chosen = None
    if given(student_id):
        chosen = where_equal(school.enrollments, student_id=student_id, period_id=period_id)
    totals = _score_totals(school, True, period_id, chosen=chosen)
    enrollments = where_equal(school.enrollments, student_id=student_id, period_id=period_id).select(
        "enrollment_id", "student_id", "period_id", "class_id")
    terms = F.broadcast(school.terms.select("period_id", "term_id", "term_no"))  # 4 per school year
    subjects = subject_numbers(school)
    if enrollment_terms is None and "class_subject_id" in school.scores.columns:
        # Scores that lie by enrollment meet theirs before it is spread over subjects and terms, and are never shuffled.
        place = F.struct("class_subject_id", F.col("term_no").cast("int").alias("term_no"))
        marks = totals.groupBy("enrollment_id").agg(F.map_from_entries(F.collect_list(F.struct(place, "points"))).alias("marks"))
        grid = enrollments.join(marks, "enrollment_id", "left").join(subjects, ["period_id", "class_id"]).join(
            terms, "period_id").withColumn("points", F.col("marks")[place]).drop("marks")
    else:
        per_term = enrollments.join(terms, "period_id") if enrollment_terms is None else where_equal(
            enrollment_terms, student_id=student_id, period_id=period_id)
        grid = per_term.join(subjects, ["period_id", "class_id"]).join(
            totals, ["enrollment_id", "class_subject_id", "term_no"], "left")
    known = ("enrollment_id", "student_id", "period_id", "class_id", "subject_id", "subject_no", "term_id", "term_no",
             "class_subject_id", "points")
    return grid.select(
        "enrollment_id", "student_id", "period_id", "class_id", "subject_id",
        F.col("subject_no").cast("int"), "term_id", F.col("term_no").cast("int"),
        F.coalesce(F.col("points"), F.lit(0)).cast("decimal(15,2)").alias("total"),
        *[c for c in grid.columns if c not in known],
    )


def final_marks(school: School, pass_mark: float = DEFAULT_PASS_MARK, period_id: int | None = None,
                periods: DataFrame | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Per enrollment and subject of its class: points over the year, terms, final mark and whether failed.

    ``period_id`` or ``periods`` (a DataFrame of period_id) limit the work to those school years, and ``chosen`` (of
    enrollment_id) to those enrollments.
    """
    enrollments = _only(_in_scope(school.enrollments, period_id, periods), chosen)
    grid = enrollments.select("enrollment_id", "period_id", "class_id").join(
        school.class_subjects.select("class_subject_id", "period_id", "class_id", "subject_id"),
        ["period_id", "class_id"],
    ).join(F.broadcast(school.term_counts), "period_id")  # one row per school year
    totals = _score_totals(school, False, period_id, periods, chosen)
    points = F.coalesce(F.col("points"), F.lit(0)).cast("decimal(15,2)")
    return grid.join(totals, ["enrollment_id", "class_subject_id"], "left").select(
        "enrollment_id", "period_id", "subject_id",
        points.alias("points"),
        F.col("terms"),
        round_half_up_ratio(points, F.col("terms")).cast("decimal(15,2)").alias("final_mark"),
        (points < F.lit(pass_mark) * F.col("terms")).alias("failed"),
    )


def compute_results(school: School, pass_mark: float = DEFAULT_PASS_MARK, max_retakes: int = DEFAULT_MAX_RETAKES,
                    period_id: int | None = None, periods: DataFrame | None = None,
                    chosen: DataFrame | None = None) -> DataFrame:
    """Year-end result per enrollment: G with no failed subject, D with 1 to ``max_retakes``, P above.

    ``average`` is the mean of the final marks, taken exactly (total points over subjects times terms) and then
    rounded half up to two decimals. ``period_id``, ``periods`` and ``chosen`` limit the scope as in ``final_marks``.
    """
    marks = final_marks(school, pass_mark, period_id, periods, chosen)
    enrollments = _only(_in_scope(school.enrollments, period_id, periods), chosen)
    per_enrollment = marks.groupBy("enrollment_id").agg(
        F.sum(F.col("failed").cast("int")).alias("failed_subjects"),
        F.sum("points").alias("points"),
        F.count(F.lit(1)).alias("subjects"),
        F.first("terms").alias("terms"),
    )
    failed = F.coalesce(F.col("failed_subjects"), F.lit(0)).cast("int")
    result = (
        F.when(failed == 0, F.lit(PASSED)).when(failed <= max_retakes, F.lit(RETAKE)).otherwise(F.lit(FAILED))
    )
    average = round_half_up_ratio(F.col("points"), F.col("subjects") * F.col("terms"))
    return enrollments.select("enrollment_id", "period_id", "class_id", "student_id").join(
        per_enrollment, "enrollment_id", "left"
    ).select(
        "enrollment_id", "period_id", "class_id", "student_id",
        average.try_cast("decimal(5,2)").alias("average"),
        failed.alias("failed_subjects"),
        result.alias("result"),
    )


RESULTS_SCHEMA = (
    "enrollment_id bigint, period_id bigint, class_id bigint, student_id bigint, average decimal(5,2), "
    "failed_subjects int, result string"
)


def renewed_results(school: School, new_scores: DataFrame) -> DataFrame:
    """Old and new result of every enrollment that ``new_scores`` (rows of the scores table) concern.

    Only their own scores are read and summed: once as stored, and once with the new ones in their place. Returns
    enrollment_id, period_id, class_id, student_id, both averages, results and ``failed_subjects`` (new), and whether
    average or result changed.
    """
    chosen = materialize(new_scores.select("enrollment_id").distinct())
    stored = materialize(_only(school.scores, chosen))
    keys = ["enrollment_id", "assessment_id"]
    after = stored.join(new_scores.select(*keys), keys, "left_anti").unionByName(new_scores)
    old = compute_results(school.with_tables(scores=stored), chosen=chosen).select(
        "enrollment_id", F.col("average").alias("old_average"), F.col("result").alias("old_result"))
    new = compute_results(school.with_tables(scores=after), chosen=chosen)
    same = F.col("old_average").eqNullSafe(F.col("average")) & F.col("old_result").eqNullSafe(F.col("result"))
    return new.join(old, "enrollment_id").select(
        "enrollment_id", "period_id", "class_id", "student_id", "old_average", F.col("average").alias("new_average"),
        "old_result", F.col("result").alias("new_result"), "failed_subjects", (~same).alias("changed"))


def with_renewed(results: DataFrame, renewed: DataFrame) -> DataFrame:
    """The results of the school years that ``renewed_results`` concern, with the new ones in their place."""
    years = renewed.select("period_id").distinct()
    kept = results.join(F.broadcast(years), "period_id", "left_semi").join(
        renewed.select("enrollment_id"), "enrollment_id", "left_anti")
    new = renewed.withColumnsRenamed({"new_average": "average", "new_result": "result"})
    return kept.select(*results.columns).unionByName(new.select(*results.columns))


def results_summary(school: School, results: DataFrame | None = None) -> DataFrame:
    """Passed, failed and retake counts per school year and class that has results."""
    results = results if results is not None else compute_results(school)
    counts = results.groupBy("period_id", "class_id").agg(
        F.count(F.when(F.col("result") == PASSED, 1)).alias("passed"),
        F.count(F.when(F.col("result") == FAILED, 1)).alias("failed"),
        F.count(F.when(F.col("result") == RETAKE, 1)).alias("retake"),
    )
    classes = school.classes.select("class_id", "code", "name", "section")
    return counts.join(classes, "class_id", "left").select(
        "period_id", "class_id", "code", "name", "section", "passed", "failed", "retake"
    )


def results_list(school: School, results: DataFrame | None = None, period_id: int | None = None,
                 class_id: int | None = None, name: str | None = None, result: str | None = None) -> DataFrame:
    """Every result (or those of a year, class, outcome, or students whose name contains ``name``) with its student
    and class, numbered by level, class name, full name and enrollment."""
    results = results if results is not None else compute_results(school)
    classes = school.classes.select(
        "class_id", "level", F.col("code").alias("class_code"), F.col("name").alias("class_name")
    )
    students = school.students.select("student_id", "person_id", "username", full_name().alias("full_name"))
    rows = results.join(classes, "class_id", "left").join(students, "student_id", "left")
    rows = where_text(where_equal(rows, period_id=period_id, class_id=class_id, result=result), name, "full_name")
    numbered = number_rows(
        rows, [F.col("level"), F.col("class_name"), F.col("full_name"), F.col("enrollment_id")]
    )
    return numbered.select(
        "position", "enrollment_id", "period_id", "level", "class_code", "class_name", "person_id", "username",
        "full_name", "average", "result",
    )


def score_sheet(school: School, period_id: int | None = None, class_id: int | None = None,
                subject_id: int | None = None, term_no: int | None = None, order_no: int | None = None) -> DataFrame:
    """Every assessment's roster: the enrollments of its class and year, numbered by name, with score or 0.

    A roster's numbering is the same for every assessment of the class, so it is computed once per class and
    year on the enrollments and only then expanded by the assessments; the expanded sheet is shuffled once, to
    meet the scores.
    """
    plan = where_equal(school.assessments, period_id=period_id, class_id=class_id, subject_id=subject_id,
                       term_no=term_no, order_no=order_no).select("assessment_id", "class_subject_id", "period_id",
                                                                  "class_id")
    names = school.students.select("student_id", full_name().alias("full_name"))
    w = Window.partitionBy("period_id", "class_id").orderBy("full_name", "enrollment_id")
    roster = (
        school.enrollments.select("enrollment_id", "student_id", "period_id", "class_id")
        .join(names, "student_id", "left")
        .withColumn("row_no", F.row_number().over(w))
    )
    scores = school.scores.select("enrollment_id", "assessment_id", "score")
    rows = plan.join(roster, ["period_id", "class_id"]).join(scores, ["enrollment_id", "assessment_id"], "left")
    return rows.select(
        "assessment_id", "class_subject_id", "enrollment_id", "student_id", "full_name", "row_no",
        F.coalesce(F.col("score"), F.lit(0)).cast("decimal(5,2)").alias("score"),
    )


def subject_averages(school: School, pass_mark: float = DEFAULT_PASS_MARK) -> DataFrame:
    """Per school year, class and subject: how many students it has, their average final mark (exact, half up)
    and how many failed it; for teachers reviewing a class's year."""
    marks = final_marks(school, pass_mark)
    classes = school.enrollments.select("enrollment_id", "class_id")
    return (
        marks.join(classes, "enrollment_id")
        .groupBy("period_id", "class_id", "subject_id")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.sum("points").alias("__points"),
            F.first("terms").alias("__terms"),
            F.count(F.when(F.col("failed"), 1)).alias("failed"),
        )
        .select(
            "period_id", "class_id", "subject_id", "students",
            round_half_up_ratio(F.col("__points"), F.col("students") * F.col("__terms")).cast("decimal(15,2)")
            .alias("average_mark"),
            "failed",
        )
    )
