"""Tables stored by enrollment, for reports that are made over and over from the same scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aulaspark.sources.tables import School


def store_by_enrollment(school: School, database: str, buckets: int) -> School:
    """Writes scores and enrollments into bucketed tables of ``database``; returns the school that reads them.

    Both are cut by enrollment_id into the same ``buckets``, and each score carries its assessment's class subject, term and
    school year. Reports of marks then sum the scores and join them to their enrollments where they lie, without a shuffle.
    Aim at buckets of 128 to 512 MB. The tables must not exist yet; later runs read them with ``stored_by_enrollment``.
    """
    places = school.assessments.select("assessment_id", "class_subject_id", "term_no", "period_id")

    def write(table: DataFrame, name: str) -> None:
        # One task for each bucket, so each bucket is one file.
        table.repartition(buckets, "enrollment_id").write.bucketBy(buckets, "enrollment_id").sortBy(
            "enrollment_id").saveAsTable(f"{database}.{name}", format="parquet", mode="errorifexists")

    write(school.scores.join(places, "assessment_id", "left"), "scores")
    write(school.enrollments, "enrollments")
    return stored_by_enrollment(school, database)


def stored_by_enrollment(school: School, database: str) -> School:
    """The school with the scores and enrollments that ``store_by_enrollment`` wrote."""
    return school.with_tables(**{name: school.spark.table(f"{database}.{name}") for name in ("scores", "enrollments")})
