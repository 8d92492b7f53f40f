"""Catalogues: classes, study programs and subjects, with their searches and pick lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark.functions.text import any_contains, contains_text
from aulaspark.operators.filters import where_equal, where_key
from aulaspark.operators.ordering import number_rows, number_small
from aulaspark.sources.tables import School


def class_list(school: School, key: str | int | None = None, by_id: bool = False) -> DataFrame:
    """All classes (or the one with code ``key``, or id ``key`` when ``by_id``) with their program, numbered by
    level, then code."""
    rows = number_rows(where_key(school.classes, key, "code", "class_id", by_id), [F.col("level"), F.col("code"), F.col("class_id")])
    return rows.select("position", "class_id", "code", "name", "section", "level", "program_id", "program_code",
                       "program_name")


def class_search(school: School, term: str = "bach") -> DataFrame:
    """Classes whose name, or program name, contains ``term`` (literal, case ignored)."""
    return school.classes.where(any_contains(["name", "program_name"], term)).select(
        "class_id", "code", "name", "section", "level", "program_name"
    )


def program_list(school: School, code: str | None = None) -> DataFrame:
    """Study programs found on classes (or the one with ``code``), named as on their lowest-numbered class, with
    the number of classes."""
    return where_equal((
        school.classes.where(F.col("program_id").isNotNull())
        .groupBy("program_id")
        .agg(
            F.min_by(F.struct("program_code", "program_name"), F.col("class_id")).alias("p"),
            F.count(F.lit(1)).alias("classes"),
        )
        .select("program_id", "p.program_code", "p.program_name", "classes")
    ), program_code=code)


def program_search(school: School, term: str = "bachillerato") -> DataFrame:
    """Programs whose name contains ``term`` (literal, case ignored)."""
    return program_list(school).where(contains_text("program_name", term)).select(
        "program_id", "program_code", "program_name"
    )


def subject_list(school: School, key: str | int | None = None, by_id: bool = False) -> DataFrame:
    """The subject catalogue (or the subject with code ``key``, or id ``key`` when ``by_id``), newest first."""
    rows = number_small(where_key(school.subjects, key, "code", "subject_id", by_id), [F.col("created_at").desc(), F.col("subject_id").desc()])
    return rows.select("position", "subject_id", "code", "name", "color", "white_text", "status")


def subject_search(school: School, term: str = "ica") -> DataFrame:
    """Subjects whose name contains ``term`` (literal, case ignored; accents count)."""
    return school.subjects.where(contains_text("name", term)).select("subject_id", "code", "name", "status")


def subject_options(school: School, class_id: int | None = None) -> DataFrame:
    """Every subject a class (or each class) has been assigned in any year, with the latest such year."""
    subjects = F.broadcast(school.subjects.select(  # fixed, small catalogue
        "subject_id", F.col("code").alias("subject_code"), F.col("name").alias("subject_name")
    ))
    return (
        where_equal(school.class_subjects, class_id=class_id).groupBy("class_id", "subject_id")
        .agg(F.max("period_id").alias("latest_period_id"))
        .join(subjects, "subject_id", "left")
        .select("class_id", "subject_id", "subject_code", "subject_name", "latest_period_id")
    )
