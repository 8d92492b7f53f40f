"""Enrollment: the enrollment register, each student's history and the candidates for next year's classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.functions.labels import NO_PREVIOUS_CLASS_LABEL
from aulaspark.functions.text import full_name
from aulaspark.operators.filters import given, where_equal, where_text
from aulaspark.operators.ordering import number_rows
from aulaspark.plans.academics import DEFAULT_MAX_RETAKES, DEFAULT_PASS_MARK, FAILED, PASSED, compute_results
from aulaspark.plans.periods import previous_period
from aulaspark.plans.views import enrollments_view
from aulaspark.sources.tables import School

NEVER_ENROLLED = "N"
ACTIVE = "A"


def enrollment_list(school: School, class_id: int | None = None, student_id: int | None = None,
                    period_id: int | None = None, name: str | None = None) -> DataFrame:
    """Every enrollment (or those of a class, student, year, or students whose name contains ``name``) with
    student, class and school year, newest record first."""
    rows = where_equal(enrollments_view(school), class_id=class_id, student_id=student_id, period_id=period_id)
    rows = where_text(rows, name, "full_name")
    numbered = number_rows(rows, [F.col("created_at").desc(), F.col("enrollment_id").desc()])
    return numbered.select(
        "position", "enrollment_id", "period_id", "period_code", "class_id", "class_code", "class_name", "level",
        "student_id", "person_id", "username", "full_name",
    )


def student_history(school: School, student_id: int | None = None) -> DataFrame:
    """Each student's (or one student's) school years labelled '<year code> <class name>', numbered from the
    newest."""
    periods = F.broadcast(school.periods.select("period_id", "code", "start_date"))  # the handful of school years
    classes = school.classes.select("class_id", F.col("name").alias("class_name"))
    rows = where_equal(school.enrollments, student_id=student_id).join(periods, "period_id", "left").join(classes, "class_id", "left")
    w = Window.partitionBy("student_id").orderBy(F.col("start_date").desc(), F.col("enrollment_id").desc())
    return rows.select(
        "student_id", F.row_number().over(w).alias("position"), "enrollment_id", "period_id",
        F.concat(F.col("code"), F.lit(" "), F.col("class_name")).alias("label"),
    )


def enrollment_candidates(school: School, target_period_id: int = 9, level: int | None = None,
                          program_id: int | None = None, name: str | None = None,
                          pass_mark: float = DEFAULT_PASS_MARK, max_retakes: int = DEFAULT_MAX_RETAKES) -> DataFrame:
    """Active students to enroll in ``target_period_id``.

    Promoted (passed last year: one level up), repeating (failed last year: same level) and never enrolled
    (no level, class 'Sin grado anterior', result 'N'). Students who must retake are not candidates, and
    students already enrolled in the target year are left out. ``level`` and ``program_id`` keep promoted and
    repeating students going to that level and program (the program compared null-safely); never-enrolled
    students match any level and program. ``name`` keeps full names containing it.
    """
    prev = previous_period(school).where(F.col("period_id") == target_period_id).select(
        F.col("previous_period_id").alias("period_id")
    )
    results = compute_results(school, pass_mark, max_retakes, periods=prev)
    active = school.students.where(F.col("student_status") == ACTIVE).select(
        "student_id", "person_id", full_name().alias("full_name")
    )
    classes = school.classes.select("class_id", "level", "program_id", F.col("name").alias("class_name"))
    already = school.enrollments.where(F.col("period_id") == target_period_id).select("student_id")
    moving = (
        results.where(F.col("result").isin(PASSED, FAILED))
        .join(already, "student_id", "left_anti")
        .join(classes, "class_id", "left")
        .join(active, "student_id")
        .select(
            "student_id", "person_id", "full_name", "class_name", "result",
            F.when(F.col("result") == PASSED, F.col("level") + 1).otherwise(F.col("level")).cast("int")
            .alias("target_level"),
            "program_id",
        )
    )
    new = active.join(school.enrollments.select("student_id"), "student_id", "left_anti").select(
        "student_id", "person_id", "full_name",
        F.lit(NO_PREVIOUS_CLASS_LABEL).alias("class_name"),
        F.lit(NEVER_ENROLLED).alias("result"),
        F.lit(None).cast("int").alias("target_level"),
        F.lit(None).cast("bigint").alias("program_id"),
    )
    if given(level):
        moving = moving.where(F.col("target_level") == F.lit(level))
    if level is not None or program_id is not None:
        moving = moving.where(F.col("program_id").eqNullSafe(F.lit(program_id).cast("bigint")))
    return where_text(moving.unionByName(new), name, "full_name")
