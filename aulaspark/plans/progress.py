"""Marks while the year runs: missing scores, places in class and forecasts of the final marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.functions.text import full_name
from aulaspark.plans.academics import DEFAULT_PASS_MARK
from aulaspark.sources.tables import School

#: The terms whose scores are known at mid-year.
KNOWN_TERMS = 2
#: A subject's fitted line counts against the plain average of the known terms as its earlier marks do against so many.
PRIOR_MARKS = 100
POINTS = "decimal(15,2)"


def _graded(school: School) -> DataFrame:
    """Non-null scores with the class subject, its year and class, and the term they count in."""
    plan = school.assessments.select("assessment_id", "class_subject_id", "period_id", "class_id", "term_no")
    return school.scores.where(F.col("score").isNotNull()).select("enrollment_id", "assessment_id", "score").join(
        plan, "assessment_id")


def grading_progress(school: School) -> DataFrame:
    """Per class subject and term: how many scores its plan expects, how many are entered and how many are missing,
    with the teacher to remind. Class subjects with nothing missing stay in."""
    terms = F.broadcast(school.terms.select("period_id", "term_no"))  # 4 per school year
    students = school.enrollments.groupBy("period_id", "class_id").agg(F.count(F.lit(1)).alias("students"))
    teachers = school.people.where(F.col("teacher_id").isNotNull()).select(
        "teacher_id", full_name().alias("teacher_name")).dropDuplicates(["teacher_id"])
    enrolled = school.enrollments.select("enrollment_id", "period_id", "class_id")
    # Counted per enrollment first, so that far fewer rows than there are scores meet the enrollments.
    entered = (
        _graded(school).groupBy("enrollment_id", "period_id", "class_id", "class_subject_id", "term_no")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(enrolled, ["enrollment_id", "period_id", "class_id"], "left_semi")
        .groupBy("class_subject_id", "term_no").agg(F.sum("n").alias("entered"))
    )
    none = F.lit(0).cast("bigint")
    planned = F.size(F.filter("assessments", lambda a: a["term_no"] == F.col("term_no"))).cast("bigint")
    expected = F.col("students") * F.col("assessments")
    return (
        school.class_subjects.join(terms, "period_id")
        .select("class_subject_id", "term_no", "period_id", "class_id", "subject_id", "teacher_id",
                planned.alias("assessments"))
        .join(students, ["period_id", "class_id"], "left")
        .join(teachers, "teacher_id", "left")
        .join(entered, ["class_subject_id", "term_no"], "left")
        .withColumn("students", F.coalesce("students", none))
        .withColumn("entered", F.coalesce("entered", none))
        .select("class_subject_id", F.col("term_no").cast("int"), "period_id", "class_id", "subject_id", "teacher_id",
                "teacher_name", "students", "assessments", expected.alias("expected"), "entered",
                (expected - F.col("entered")).alias("missing"))
    )


def term_ranking(school: School) -> DataFrame:
    """Each student's total per term and place in class; equal totals share a place and the next ones are skipped.

    Students without scores are ranked with 0.00. Scores in subjects of another class or year never count.
    """
    terms = F.broadcast(school.terms.select("period_id", "term_id", "term_no"))  # 4 per school year
    keys = ["enrollment_id", "period_id", "class_id", "term_no"]
    totals = _graded(school).groupBy(*keys).agg(F.sum("score").alias("points"))
    by_total = Window.partitionBy("period_id", "class_id", "term_id").orderBy(F.col("total").desc())
    return (
        school.enrollments.select("enrollment_id", "student_id", "period_id", "class_id").join(terms, "period_id")
        .join(totals, keys, "left")
        .withColumn("total", F.coalesce("points", F.lit(0)).cast(POINTS))
        .select("enrollment_id", "student_id", "period_id", "class_id", "term_id", F.col("term_no").cast("int"),
                "total", F.rank().over(by_total).alias("place"))
    )


def final_mark_forecast(school: School, period_id: int | None = None,
                        pass_mark: float = DEFAULT_PASS_MARK) -> DataFrame:
    """Final marks expected from the scores of the first two terms, and who is at risk of failing.

    A line per subject is fitted to the points and final marks of all earlier school years, and pulled towards the average
    of the known terms while there are few of them, since it then follows chance; without any, that average stands. ``period_id`` defaults to the latest school year with enrollments.
    """
    years = school.periods.select("period_id", "start_date", F.size("terms").alias("terms"))  # a handful of rows
    if period_id is None:
        chosen = years.join(school.enrollments.select("period_id").distinct(), "period_id", "left_semi")
    else:
        chosen = years.where(F.col("period_id") == period_id)
    chosen = chosen.agg(F.max(F.struct("start_date", "period_id")).alias("chosen"))
    current = F.col("period_id") == F.col("chosen.period_id")
    scope = F.broadcast(years.crossJoin(F.broadcast(chosen)).where(
        current | (F.col("start_date") < F.col("chosen.start_date"))).select(
        "period_id", "terms", current.alias("current")))

    points = _graded(school).join(scope.select("period_id"), "period_id", "left_semi").groupBy(
        "enrollment_id", "class_subject_id").agg(
        F.sum(F.when(F.col("term_no") <= KNOWN_TERMS, F.col("score"))).alias("known"), F.sum("score").alias("points"))
    rows = (
        school.enrollments.select("enrollment_id", "student_id", "period_id", "class_id").join(scope, "period_id")
        .join(school.class_subjects.select("class_subject_id", "period_id", "class_id", "subject_id"),
              ["period_id", "class_id"])
        .join(points, ["enrollment_id", "class_subject_id"], "left")
        .withColumn("known_points", F.coalesce("known", F.lit(0)).cast(POINTS))
    )
    known = F.col("known_points").cast("double")
    final_mark = F.coalesce("points", F.lit(0)).cast("double") / F.col("terms")
    lines = rows.where(~F.col("current") & (F.col("terms") > 0)).groupBy("subject_id").agg(
        F.regr_slope(final_mark, known).alias("slope"), F.regr_intercept(final_mark, known).alias("intercept"),
        F.count(F.lit(1)).alias("marks"))
    plain, weight = known / KNOWN_TERMS, F.col("marks") / (F.col("marks") + PRIOR_MARKS)
    forecast = F.coalesce(plain + (F.col("intercept") + F.col("slope") * known - plain) * weight, plain)
    # One line per subject of the small, fixed catalogue.
    return rows.where("current").join(F.broadcast(lines), "subject_id", "left").withColumn("forecast", forecast).select(
        "enrollment_id", "subject_id", "student_id", "class_id", "known_points", "forecast",
        (F.col("forecast") < pass_mark).alias("at_risk"))
