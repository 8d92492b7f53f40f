"""Denormalised views of the base tables that several reports share.

Each view is a function of the base tables with no parameters; reports filter and number them. Joins to large
tables are left to the planner (broadcast when measured small, sort-merge otherwise); the school years and the
subject catalogue are small fixed dimensions and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark.functions.text import full_name
from aulaspark.operators.changes import named_by
from aulaspark.plans.academics import compute_results
from aulaspark.sources.tables import School

RESULT_LABELS = {"G": "Aprobado", "P": "Reprobado", "D": "Recuperación"}
PERIOD_STATUS_LABELS = {"A": "Activo", "I": "Inactivo"}


def _label(column: str, labels: dict[str, str]):
    out = F.lit(None).cast("string")
    for code, text in labels.items():
        out = F.when(F.col(column) == code, F.lit(text)).otherwise(out)
    return out


def _with_creator(school: School, records: DataFrame) -> DataFrame:
    """Records with the user name and full name of whoever entered them; few people do, so few are looked up."""
    people = school.people.select(F.col("person_id").alias("created_by"), F.col("username").alias("creator_username"),
                                  full_name().alias("creator_name"))
    return records.join(named_by(people, records, ["created_by"]), "created_by", "left")


def people_view(school: School) -> DataFrame:
    """People with their full name and the code of their entry school year."""
    periods = F.broadcast(school.periods.select(  # the handful of school years
        F.col("period_id").alias("entry_period_id"), F.col("code").alias("entry_period_code")
    ))
    return school.people.withColumn("full_name", full_name()).join(periods, "entry_period_id", "left")


def periods_view(school: School) -> DataFrame:
    """School years with a status label and their creator."""
    return _with_creator(school, school.periods).withColumn("status_label", _label("status", PERIOD_STATUS_LABELS))


def programs_view(school: School) -> DataFrame:
    """Study programs with their creator."""
    return _with_creator(school, school.programs)


def classes_view(school: School) -> DataFrame:
    """Classes with their program."""
    return school.classes


def subjects_view(school: School) -> DataFrame:
    """The subject catalogue with each subject's creator."""
    return _with_creator(school, school.subjects)


def enrollments_view(school: School) -> DataFrame:
    """Enrollments with the school year's code, the class and the student's person and full name."""
    periods = F.broadcast(school.periods.select(  # the handful of school years
        "period_id", F.col("code").alias("period_code")))
    classes = school.classes.select(
        "class_id", F.col("code").alias("class_code"), F.col("name").alias("class_name"), "level", "section"
    )
    students = school.students.select("student_id", "person_id", "username", full_name().alias("full_name"))
    return (
        school.enrollments.join(periods, "period_id", "left")
        .join(classes, "class_id", "left")
        .join(students, "student_id", "left")
    )


def class_subjects_view(school: School) -> DataFrame:
    """Subject assignments with class and subject codes and names."""
    classes = school.classes.select(
        "class_id", F.col("code").alias("class_code"), F.col("name").alias("class_name"), "section", "level"
    )
    subjects = F.broadcast(school.subjects.select(  # fixed, small catalogue
        "subject_id", F.col("code").alias("subject_code"), F.col("name").alias("subject_name")
    ))
    return school.class_subjects.join(classes, "class_id", "left").join(subjects, "subject_id", "left")


def teacher_subjects_view(school: School) -> DataFrame:
    """Subject assignments with the teacher's person and full name."""
    teachers = (
        school.people.where(F.col("teacher_id").isNotNull())
        .select("teacher_id", F.col("person_id").alias("teacher_person_id"), full_name().alias("teacher_name"))
        .dropDuplicates(["teacher_id"])
    )
    return class_subjects_view(school).join(teachers, "teacher_id", "left")


def assessments_view(school: School) -> DataFrame:
    """Assessments of every grading plan with their class subject's year, class and subject."""
    return school.assessments


def timetable_view(school: School) -> DataFrame:
    """Timetable cells with the subject's name; a break shows no subject even when the row carries one."""
    subjects = F.broadcast(school.subjects.select(  # fixed, small catalogue
        "subject_id", F.col("name").alias("subject_name")
    ))
    rows = school.timetable.dropDuplicates(["period_id", "class_id", "weekday", "slot"])
    is_break = F.col("is_break") == "Y"
    return rows.join(subjects, "subject_id", "left").select(
        "period_id", "class_id", "weekday", "slot", "start_time", "end_time", "is_break",
        F.when(is_break, F.lit(None)).otherwise(F.col("subject_id")).cast("bigint").alias("subject_id"),
        F.when(is_break, F.lit(None)).otherwise(F.col("subject_name")).cast("string").alias("subject_name"),
    )


def results_view(school: School, results: DataFrame | None = None) -> DataFrame:
    """Year-end results with the enrollment's student and class and a result label."""
    results = results if results is not None else compute_results(school)
    enrolled = enrollments_view(school).select(
        "enrollment_id", "period_code", "class_code", "class_name", "level", "section", "person_id", "username",
        "full_name",
    )
    return results.join(enrolled, "enrollment_id", "left").withColumn("result_label", _label("result", RESULT_LABELS))
