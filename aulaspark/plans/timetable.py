"""Timetables and teaching assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark.operators.nesting import nest_sorted
from aulaspark.operators.filters import where_equal
from aulaspark.operators.ordering import number_rows
from aulaspark.plans.views import teacher_subjects_view, timetable_view
from aulaspark.sources.tables import School

SCHOOL_DAYS = 5
WEEK_DAYS = 7
LESSON = "struct<slot:int,slot_label:string,subject_id:bigint,subject_name:string,is_break:string>"


def weekly_timetable(school: School, class_id: int | None = None, subject_id: int | None = None,
                     period_id: int | None = None) -> DataFrame:
    """Per school year and class: weekdays 1 to 5 mapped to that day's lessons and breaks in slot order.

    Optional filters keep one class, one year, or only the lessons of one subject.
    """
    cells = where_equal(timetable_view(school), class_id=class_id, subject_id=subject_id, period_id=period_id)
    lesson = F.struct(
        F.col("weekday"), F.col("slot"),
        F.concat(F.col("start_time"), F.lit(" - "), F.col("end_time")).alias("slot_label"),
        "subject_id", "subject_name", "is_break",
    )
    week = cells.groupBy("period_id", "class_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("weekday").between(1, SCHOOL_DAYS), lesson))).alias("all")
    )

    def day_of(d):
        chosen = F.filter("all", lambda e: e["weekday"] == d)
        items = F.transform(chosen, lambda e: F.struct(*[e[f].alias(f) for f in
                                                          ("slot", "slot_label", "subject_id", "subject_name",
                                                           "is_break")]))
        return F.struct(d.alias("key"), items.cast(f"array<{LESSON}>").alias("value"))

    days = F.transform(F.sequence(F.lit(1), F.lit(SCHOOL_DAYS)), day_of)
    return week.select("period_id", "class_id", F.map_from_entries(days).alias("lessons"))


def timetable_slot(school: School, class_id: int | None = None, period_id: int | None = None,
                   weekday: int | None = None, slot: int | None = None) -> DataFrame:
    """Every cell (weekday 1 to 7, every slot in use) of every class's week (or the cells asked for): lesson,
    break or nothing."""
    cells = timetable_view(school)
    owners = cells.select("period_id", "class_id").distinct()
    # The slots of a school day: a handful of values, so the grid is built with a broadcast product.
    slots = cells.select("slot").distinct()
    grid = owners.crossJoin(F.broadcast(slots)).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(WEEK_DAYS))).alias("weekday")
    )
    grid = where_equal(grid, class_id=class_id, period_id=period_id, weekday=weekday, slot=slot)
    return grid.join(cells, ["period_id", "class_id", "weekday", "slot"], "left").select(
        "period_id", "class_id", "weekday", "slot", "subject_id", "subject_name", "is_break"
    )


def class_subject_list(school: School, class_id: int | None = None, subject_id: int | None = None,
                       period_id: int | None = None) -> DataFrame:
    """Every subject assignment (or those of a class, subject or year) with class, subject and teacher names,
    newest record first."""
    rows = where_equal(teacher_subjects_view(school), class_id=class_id, subject_id=subject_id, period_id=period_id)
    columns = ["class_subject_id", "period_id", "class_id", "class_code", "class_name", "section", "level",
               "subject_id", "subject_code", "subject_name", "teacher_id", "teacher_name"]
    numbered = number_rows(rows.select(*columns, "created_at"),
                           [F.col("created_at").desc(), F.col("class_subject_id").desc()])
    return numbered.select("position", *columns)


def teacher_load(school: School, teacher_id: int | None = None, period_id: int | None = None,
                 class_id: int | None = None, subject_id: int | None = None) -> DataFrame:
    """Per teacher and school year: their classes by level and code, each with the subjects they teach there.

    Optional filters keep one teacher, year, class or subject.
    """
    classes = school.classes.select(
        "class_id", F.col("code").alias("class_code"), F.col("name").alias("class_name"), "level"
    )
    subjects = F.broadcast(school.subjects.select(  # fixed, small catalogue
        "subject_id", F.col("name").alias("subject_name")))
    per_class = (
        where_equal(school.class_subjects, teacher_id=teacher_id, period_id=period_id, class_id=class_id,
                    subject_id=subject_id).where(F.col("teacher_id").isNotNull())
        .join(subjects, "subject_id", "left")
        .groupBy("teacher_id", "period_id", "class_id")
        .agg(F.array_sort(F.collect_list("subject_name")).alias("subjects"))
        .join(classes, "class_id", "left")
    )
    return nest_sorted(
        per_class, ["teacher_id", "period_id"], ["level", "class_code", "class_id"],
        ["class_id", "class_code", "class_name", "level", "subjects"], "classes",
    )


def lessons(school: School) -> DataFrame:
    """Timetable cells that hold a lesson; a break is none, even when its row carries a subject."""
    return school.timetable.where(F.col("is_break") == "N").dropDuplicates(
        ["period_id", "class_id", "weekday", "slot"])


def teacher_timetable(school: School, teacher_id: int | None = None, period_id: int | None = None) -> DataFrame:
    """Each teacher's week (or that of one teacher or year): the class and subject of every weekday and slot.

    A teacher with several classes at the same time has a row for each. Lessons without a teacher are left out.
    """
    assigned = where_equal(school.class_subjects, teacher_id=teacher_id, period_id=period_id).where(
        F.col("teacher_id").isNotNull()).select("period_id", "class_id", "subject_id", "teacher_id").distinct()
    classes = school.classes.select("class_id", F.col("code").alias("class_code"), F.col("name").alias("class_name"))
    subjects = F.broadcast(school.subjects.select(  # fixed, small catalogue
        "subject_id", F.col("name").alias("subject_name")))
    return (
        lessons(school).join(assigned, ["period_id", "class_id", "subject_id"])
        .join(classes, "class_id", "left")
        .join(subjects, "subject_id", "left")
        .select("teacher_id", "period_id", "weekday", "slot", "start_time", "end_time", "class_id", "class_code",
                "class_name", "subject_id", "subject_name")
    )


def timetable_check(school: School) -> DataFrame:
    """Problems to solve before timetables are published, one per row.

    ``double_booked``: a lesson whose teacher has another class at the same time. ``not_assigned``: a lesson without a
    subject, or whose subject the class does not have that year. ``no_teacher``: a lesson whose subject has no teacher
    yet. ``no_lesson``: a subject of a class that has a timetable, but no lesson in it.
    """
    subject, cell = ["period_id", "class_id", "subject_id"], ["teacher_id", "period_id", "weekday", "slot"]
    assigned = school.class_subjects.select(*subject, "teacher_id").distinct().withColumn("assigned", F.lit(True))
    taught = lessons(school).select(*subject, "weekday", "slot").join(assigned, subject, "left")
    clashes = taught.where(F.col("teacher_id").isNotNull()).groupBy(*cell).agg(
        (F.min("class_id") < F.max("class_id")).alias("clash")).where("clash")
    problem = (
        F.when(F.col("assigned").isNull(), F.lit("not_assigned"))
        .when(F.col("teacher_id").isNull(), F.lit("no_teacher"))
        .when(F.col("clash"), F.lit("double_booked"))
    )
    columns = ["problem", *subject, "teacher_id", "weekday", "slot"]
    in_lessons = taught.join(clashes, cell, "left").withColumn("problem", problem).where(
        F.col("problem").isNotNull()).select(*columns)
    idle = (
        school.class_subjects.select(*subject, "teacher_id")
        .join(school.timetable.select("period_id", "class_id").distinct(), ["period_id", "class_id"], "left_semi")
        .join(lessons(school).select(*subject), subject, "left_anti")
    )
    nowhere = F.lit(None).cast("int")
    return in_lessons.unionByName(idle.select(
        F.lit("no_lesson").alias("problem"), *subject, "teacher_id", nowhere.alias("weekday"), nowhere.alias("slot")))
