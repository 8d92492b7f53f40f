"""From one school year to the next: opening the planned year, and how students move between levels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark.plans.periods import previous_period
from aulaspark.sources.tables import School

DEFAULT_TARGET_PERIOD = 9


@dataclass
class OpenedYear:
    """The rows that the new year gets; each table has the columns of the stored one."""

    class_subjects: DataFrame
    timetable: DataFrame
    prices: DataFrame


def open_school_year(school: School, target_period_id: int = DEFAULT_TARGET_PERIOD) -> OpenedYear:
    """What the year before ``target_period_id`` hands over: class subjects with their grading plans, timetable and fees.

    Whatever the new year has already stays as it is, so a second run adds nothing. Class subjects and assessments get ids
    above all earlier ones; teachers who have left are not taken over.
    """
    years = previous_period(school).where(F.col("period_id") == target_period_id)
    years = F.broadcast(years.select(F.col("previous_period_id").alias("period_id")))  # one row

    def carried(table: DataFrame, keys: list[str]) -> DataFrame:
        last = table.join(years, "period_id", "left_semi")
        there = table.where(F.col("period_id") == target_period_id).select(*keys)
        return last.join(there, keys, "left_anti").withColumn("period_id", F.lit(target_period_id).cast("bigint")).select(
            *table.columns)

    taught = school.class_subjects
    top = taught.agg(
        F.coalesce(F.max("class_subject_id"), F.lit(0)).alias("top"),
        F.coalesce(F.max(F.array_max(F.transform("assessments", lambda a: a["assessment_id"]))), F.lit(0)).alias("top_a"))
    active = school.people.where("teacher_status = 'A'").select("teacher_id", F.lit(True).alias("active")).distinct()
    plan = F.array_sort(F.transform(F.coalesce("assessments", F.array()), lambda a: F.struct(
        a["term_no"].alias("term_no"), a["order_no"].alias("order_no"), a.alias("a"))))
    plan = F.transform(plan, lambda s: s["a"].withField("assessment_id", s["a"]["assessment_id"] + F.col("top_a")))
    subjects = carried(taught, ["class_id", "subject_id"]).crossJoin(F.broadcast(top)).join(active, "teacher_id", "left").select(
        *taught.drop("teacher_id", "class_subject_id", "assessments").columns,
        (F.col("class_subject_id") + F.col("top")).alias("class_subject_id"),
        F.when(F.col("active"), F.col("teacher_id")).alias("teacher_id"), plan.alias("assessments"))
    return OpenedYear(
        subjects.select(*taught.columns),
        carried(school.timetable.dropDuplicates(["period_id", "class_id", "weekday", "slot"]), ["class_id", "weekday", "slot"]),
        carried(school.prices.dropDuplicates(["period_id", "class_id"]), ["class_id"]))


def student_flow(school: School) -> DataFrame:
    """Per school year and level: students, and how many are new, promoted, repeating, moved down or returning.

    ``left_after`` counts those who are in no year that follows directly; null while nobody is enrolled in one. All years of
    a student meet once, in one shuffle.
    """
    order = school.periods.select("period_id", "start_date").join(
        previous_period(school).withColumnRenamed("previous_period_id", "before"), "period_id", "left")
    attended = (
        school.enrollments.join(school.classes.select("class_id", "level"), "class_id")
        .join(F.broadcast(order), "period_id")  # school years
        .groupBy("student_id", "period_id")
        .agg(F.max_by(F.struct("level", "start_date", "before"), "enrollment_id").alias("y"))
        .select("student_id", F.struct("period_id", "y.*").alias("y"))
    )
    years = attended.groupBy("student_id").agg(F.collect_list("y").alias("years"))
    rows = years.select("years", F.explode("years").alias("y")).select(
        "y.period_id", "y.level",
        F.exists("years", lambda o: o["start_date"] < F.col("y.start_date")).alias("earlier"),
        F.get(F.filter("years", lambda o: o["period_id"] == F.col("y.before")), 0)["level"].alias("last_level"),
        F.exists("years", lambda o: F.coalesce(o["before"] == F.col("y.period_id"), F.lit(False))).alias("stays"))
    followed = attended.select(F.col("y.before").alias("period_id")).where("period_id is not null").distinct()
    last, level = F.col("last_level"), F.col("level")
    counts = rows.groupBy("period_id", "level").agg(
        F.count(F.lit(1)).alias("students"), F.count_if(~F.col("earlier")).alias("first_time"),
        F.count_if(F.col("earlier") & last.isNull()).alias("returning"), F.count_if(level > last).alias("promoted"),
        F.count_if(level == last).alias("repeating"), F.count_if(level < last).alias("moved_down"),
        F.count_if(~F.col("stays")).alias("gone"))
    return counts.join(F.broadcast(followed.withColumn("followed", F.lit(True))), "period_id", "left").select(
        *counts.drop("gone").columns, F.when(F.col("followed"), F.col("gone")).alias("left_after"))
