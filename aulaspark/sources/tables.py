"""Declared schemas of the school tables and the ``School`` handle that reads them.

Every table is read with an explicit schema (no inference) so a malformed file fails at the scan instead of
silently changing a column type. Derived building blocks that many jobs share (the terms of each period, the
assessments of each grading plan, de-duplicated payments and logins) are defined here once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AUDIT = [
    T.StructField("created_by", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
]

TERM = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term_no", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

ASSESSMENT = T.StructType(
    [
        T.StructField("assessment_id", T.LongType()),
        T.StructField("term_no", T.IntegerType()),
        T.StructField("order_no", T.ShortType()),
        T.StructField("description", T.StringType()),
        T.StructField("max_points", T.ShortType()),
    ]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


LONG, INT, SHORT, STR = T.LongType(), T.IntegerType(), T.ShortType(), T.StringType()
DATE, TS = T.DateType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "periods": _struct(
        ("period_id", LONG), ("code", STR), ("description", STR), ("start_date", DATE), ("end_date", DATE),
        ("status", STR), ("terms", T.ArrayType(TERM)), ("created_by", LONG), ("created_at", TS), ("updated_at", TS),
    ),
    "subjects": _struct(
        ("subject_id", LONG), ("code", STR), ("name", STR), ("color", STR), ("white_text", STR), ("status", STR),
        ("created_by", LONG), ("created_at", TS), ("updated_at", TS),
    ),
    "classes": _struct(
        ("class_id", LONG), ("code", STR), ("name", STR), ("section", STR), ("level", INT), ("program_id", LONG),
        ("program_code", STR), ("program_name", STR), ("created_by", LONG), ("created_at", TS),
    ),
    "people": _struct(
        ("person_id", LONG), ("username", STR), ("given_names", STR), ("surnames", STR), ("email", STR), ("sex", STR),
        ("role", STR), ("phone", STR), ("must_change_password", STR), ("has_password", STR), ("teacher_id", LONG),
        ("specialty", STR), ("degree", STR), ("salary", T.DecimalType(11, 2)), ("national_id", STR),
        ("teacher_status", STR), ("hired_at", TS), ("student_id", LONG), ("contact1_name", STR),
        ("contact1_phone", STR), ("contact2_name", STR), ("contact2_phone", STR), ("student_status", STR),
        ("entry_period_id", LONG), ("entry_month", INT), ("created_by", LONG), ("created_at", TS),
        ("updated_at", TS),
    ),
    "enrollments": T.StructType(
        [T.StructField(n, t) for n, t in (("enrollment_id", LONG), ("period_id", LONG), ("class_id", LONG),
                                          ("student_id", LONG))] + _AUDIT
    ),
    "class_subjects": T.StructType(
        [T.StructField(n, t) for n, t in (("class_subject_id", LONG), ("period_id", LONG), ("class_id", LONG),
                                          ("subject_id", LONG), ("teacher_id", LONG),
                                          ("assessments", T.ArrayType(ASSESSMENT)))] + _AUDIT
    ),
    "scores": _struct(
        ("enrollment_id", LONG), ("assessment_id", LONG), ("score", T.DecimalType(5, 2)), ("updated_by", LONG),
        ("updated_at", TS),
    ),
    "prices": _struct(
        ("period_id", LONG), ("class_id", LONG), ("monthly_fee", T.DecimalType(15, 2)),
        ("enrollment_fee", T.DecimalType(15, 2)), ("late_fee", T.DecimalType(15, 2)), ("saved_by", LONG),
        ("saved_at", TS),
    ),
    "payments": _struct(
        ("receipt_no", LONG), ("period_id", LONG), ("student_id", LONG), ("kind", STR), ("month", SHORT),
        ("amount", T.DecimalType(10, 2)), ("method", STR), ("notes", STR), ("paid_on", DATE), ("recorded_by", LONG),
        ("recorded_at", TS),
    ),
    "timetable": _struct(
        ("period_id", LONG), ("class_id", LONG), ("weekday", INT), ("slot", INT), ("start_time", STR),
        ("end_time", STR), ("subject_id", LONG), ("is_break", STR), ("created_by", LONG), ("created_at", TS),
    ),
    "logins": _struct(
        ("login_id", LONG), ("person_id", LONG), ("device", STR), ("ip", STR), ("place", STR),
        ("latitude", T.DecimalType(9, 6)), ("longitude", T.DecimalType(9, 6)), ("logged_at", TS),
    ),
    "subject_changes": _struct(
        ("seq", LONG), ("action", STR), ("code", STR), ("name", STR), ("color", STR), ("white_text", STR),
        ("status", STR), ("changed_by", LONG), ("changed_at", TS),
    ),
    "cash_receipts": _struct(
        ("line_id", LONG), ("period_id", LONG), ("receipt_no", LONG), ("student_id", LONG),
        ("amount", T.DecimalType(10, 2)), ("paid_on", DATE),
    ),
    "institution": _struct(
        ("school_id", LONG), ("name", STR), ("address", STR), ("department", STR), ("municipality", STR), ("zone", STR),
        ("phone", STR), ("email", STR), ("director_id", LONG), ("deputy_id", LONG), ("tax_id", STR), ("ministry_code", STR),
    ),
    "record_changes": _struct(
        ("seq", LONG), ("kind", STR), ("action", STR), ("code", STR), ("description", STR), ("name", STR), ("section", STR),
        ("level", INT), ("program_id", LONG), ("start_date", DATE), ("end_date", DATE), ("status", STR),
        *((f"term{n}_{end}", DATE) for n in range(1, 5) for end in ("start", "end")),
        ("username", STR), ("given_names", STR), ("surnames", STR), ("email", STR), ("sex", STR), ("role", STR), ("phone", STR),
        ("specialty", STR), ("degree", STR), ("salary", T.DecimalType(11, 2)), ("national_id", STR), ("contact1_name", STR),
        ("contact1_phone", STR), ("contact2_name", STR), ("contact2_phone", STR), ("entry_period_id", LONG), ("entry_month", INT),
        ("period_id", LONG), ("class_id", LONG), ("subject_id", LONG), ("teacher_id", LONG), ("class_subject_id", LONG),
        ("term_no", INT), ("order_no", SHORT), ("max_points", SHORT), ("changed_by", LONG), ("changed_at", TS),
    ),
    "api_requests": _struct(
        ("request_id", LONG), ("received_at", TS), ("route", STR), ("user_id", LONG), ("body", STR),
    ),
}


def table_path(folder: str, name: str) -> str:
    """A table is one Parquet file or folder named ``<name>.parquet`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scans one school table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class School:
    """The base tables of one school database, read lazily from a folder of Parquet files.

    ``overrides`` replaces a base table with a DataFrame (for example a freshly merged snapshot), so every job
    can run against the tables as they stand after a batch of changes.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._overrides = dict(overrides or {})

    def with_tables(self, **tables: DataFrame) -> School:
        """A copy of this handle in which the named tables are replaced."""
        return School(self.spark, self.folder, {**self._overrides, **tables})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.folder, name)

    # Base tables -------------------------------------------------------------------------------------------
    @property
    def periods(self) -> DataFrame:
        return self.table("periods")

    @property
    def subjects(self) -> DataFrame:
        return self.table("subjects")

    @property
    def classes(self) -> DataFrame:
        return self.table("classes")

    @property
    def people(self) -> DataFrame:
        return self.table("people")

    @property
    def enrollments(self) -> DataFrame:
        return self.table("enrollments")

    @property
    def class_subjects(self) -> DataFrame:
        return self.table("class_subjects")

    @property
    def scores(self) -> DataFrame:
        return self.table("scores")

    @property
    def prices(self) -> DataFrame:
        return self.table("prices")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def timetable(self) -> DataFrame:
        return self.table("timetable")

    @property
    def logins(self) -> DataFrame:
        return self.table("logins")

    @property
    def cash_receipts(self) -> DataFrame:
        return self.table("cash_receipts")

    @property
    def api_requests(self) -> DataFrame:
        return self.table("api_requests")

    @property
    def programs(self) -> DataFrame:
        """Study programs: program_id, code, description and who entered them when.

        Until a table of their own is given (``with_tables(programs=...)``), each is as its lowest-numbered class has it.
        """
        if "programs" in self._overrides:
            return self._overrides["programs"]
        named = F.struct("program_code", "program_name", "created_by", "created_at")
        found = self.classes.where("program_id is not null").groupBy("program_id").agg(F.min_by(named, "class_id").alias("p"))
        return found.select("program_id", F.col("p.program_code").alias("code"), F.col("p.program_name").alias("description"),
                            "p.created_by", "p.created_at")

    # Shared derived tables ---------------------------------------------------------------------------------
    @property
    def terms(self) -> DataFrame:
        """One row per term: period_id, term_id, term_no, name, start_date, end_date (a small dimension)."""
        return self.periods.select("period_id", F.explode("terms").alias("t")).select("period_id", "t.*")

    @property
    def term_counts(self) -> DataFrame:
        """Number of terms of every period, 0 for a period without terms."""
        return self.periods.select("period_id", F.size("terms").cast("int").alias("terms"))

    @property
    def assessments(self) -> DataFrame:
        """One row per assessment of every grading plan, with its class subject's keys."""
        return self.class_subjects.select(
            "class_subject_id", "period_id", "class_id", "subject_id", F.explode("assessments").alias("a")
        ).select("class_subject_id", "period_id", "class_id", "subject_id", "a.*")

    @property
    def students(self) -> DataFrame:
        """People that carry a student record."""
        return self.people.where(F.col("student_id").isNotNull())

    @property
    def distinct_payments(self) -> DataFrame:
        """Payments with redelivered copies removed; copies share (period_id, receipt_no) and every other field."""
        return self.payments.dropDuplicates(["period_id", "receipt_no"])

    @property
    def distinct_logins(self) -> DataFrame:
        """Logins with redelivered copies removed; copies share login_id and every other field."""
        return self.logins.dropDuplicates(["login_id"])


def stream_path(source: str) -> str:
    """The path to stream a Parquet table from, whether ``source`` is one file or a folder that files arrive in.

    Spark takes a plain path for a folder of partitions, which a single file is not, but reads whatever a pattern
    matches. This pattern matches ``source`` alone.
    """
    source = source.rstrip("/")
    return f"{source[:-1]}[{source[-1]}]"
