"""Sign-ins as a stream.

Sign-ins arrive in login_id order, some redelivered (identical copies) and some hours or days late. Each
micro-batch is appended with ``foreachBatch``: copies inside the batch are dropped, and so is any login_id the
table already holds. That lookup reads only the day partitions the batch touches (a copy has the same logged_at,
so it lands in the same day), which keeps it cheap however large the table grows, and needs no streaming state
that would grow with every login ever seen. A watermark would drop the late rows the table must keep.

Progress lives in the query's checkpoint; if a batch is replayed after a failure, the lookup makes the replay
add nothing, so a rerun or restart never appends a login twice.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.functions.text import empty_to_null
from aulaspark.sources.tables import SCHEMAS, stream_path

LOGIN_TABLE_SCHEMA = (
    "login_id bigint, person_id bigint, device string, ip string, place string, latitude decimal(9,6), "
    "longitude decimal(9,6), logged_at timestamp_ntz, day date"
)
LOGIN_COLUMNS = ["login_id", "person_id", "device", "ip", "place", "latitude", "longitude", "logged_at"]


def clean_logins(batch: DataFrame) -> DataFrame:
    """Copies removed; empty device, ip and place become null; ``day`` added for partitioning."""
    return batch.dropDuplicates(["login_id"]).select(
        "login_id", "person_id",
        empty_to_null("device").alias("device"), empty_to_null("ip").alias("ip"),
        empty_to_null("place").alias("place"),
        "latitude", "longitude", "logged_at",
        F.to_date("logged_at").alias("day"),
    )


def _ensure_table(spark: SparkSession, path: str, schema: str, partition: str) -> None:
    """Creates an empty table at ``path`` if there is none, so lookups always have something to read."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition).parquet(path)


def of_days(table: DataFrame, days: list[date]) -> DataFrame:
    """The rows of ``days``, which are literals in the plan so that only their partitions are read."""
    return table.where(F.col("day").isin(days)) if days else table.limit(0)


def append_new_logins(batch: DataFrame, table_path: str) -> list[date]:
    """Appends the batch's logins that the table does not hold yet; returns the batch's distinct days."""
    spark = batch.sparkSession
    rows = clean_logins(batch).persist()
    days = [r["day"] for r in rows.select("day").where("day is not null").distinct().collect()]  # calendar days
    held = of_days(spark.read.schema(LOGIN_TABLE_SCHEMA).parquet(table_path), days).select("login_id")
    # Range partitions on (day, login_id): a day gets one file, or several when it is large, so no single task
    # writes a day that holds a large share of the batch.
    fresh = rows.join(held, "login_id", "left_anti")
    fresh = fresh.repartitionByRange(_write_width(batch), "day", "login_id")
    fresh.write.mode("append").partitionBy("day").parquet(table_path)
    rows.unpersist()
    return days


def _write_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def login_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The login feed: the Parquet files of the table at ``source`` (one file, or a folder that files arrive in)."""
    reader = spark.readStream.schema(SCHEMAS["logins"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source))


def run_append_logins(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> DataFrame:
    """Appends every login arriving in ``source`` to the table at ``table_path`` exactly once; returns the table."""
    _ensure_table(spark, table_path, LOGIN_TABLE_SCHEMA, "day")

    def each(batch: DataFrame, _epoch: int) -> None:
        append_new_logins(batch, table_path)

    query = (
        login_stream(spark, source).writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(LOGIN_TABLE_SCHEMA).parquet(table_path).select(*LOGIN_COLUMNS)


COUNT_TABLE_SCHEMA = "day date, role string, logins bigint, people bigint, month date"


def day_counts(logins: DataFrame, people: DataFrame) -> DataFrame:
    """Logins (each once in ``logins``) and distinct people per day and role (null role for people not in the directory)."""
    roles = people.select("person_id", "role")
    return (
        logins.join(roles, "person_id", "left")
        .groupBy("day", "role")
        .agg(F.count("*").alias("logins"), F.count_distinct("person_id").alias("people"))
    )


def run_login_counts(spark: SparkSession, source: str, people: DataFrame, table_path: str, counts_path: str,
                     checkpoint: str) -> DataFrame:
    """Keeps per-day, per-role sign-in counts up to date as sign-ins arrive; returns the counts table.

    Each batch appends its new logins (exactly once, as ``run_append_logins``) and then recounts, from the login
    table, the whole months the batch touched, replacing those month partitions of the counts. A late row recounts
    its own month; a replayed batch recounts the same months to the same values. The counts are small, so they
    are kept per month: a stream over years rewrites tens of partitions, not a thousand.
    """
    _ensure_table(spark, table_path, LOGIN_TABLE_SCHEMA, "day")
    _ensure_table(spark, counts_path, COUNT_TABLE_SCHEMA, "month")

    def each(batch: DataFrame, _epoch: int) -> None:
        days = append_new_logins(batch, table_path)
        # Every day of each month the batch touched, to read those day partitions.
        month_days = [date(y, m, d) for y, m in sorted({(x.year, x.month) for x in days})
                      for d in range(1, monthrange(y, m)[1] + 1)]
        touched = of_days(spark.read.schema(LOGIN_TABLE_SCHEMA).parquet(table_path), month_days)
        counts = day_counts(touched, people).withColumn("month", F.trunc("day", "month")).repartition("month")
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(
            counts_path
        )

    query = (
        login_stream(spark, source).writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(COUNT_TABLE_SCHEMA).parquet(counts_path).select("day", "role", "logins", "people")
