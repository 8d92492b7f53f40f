"""Writing new table snapshots and quarantined rows.

Parquet has no MERGE, so a batch job writes a complete new snapshot of the table it changes into a new folder
and readers switch to it; the folder being read is never overwritten. The write commits atomically (nothing is
visible before the job commits), so a rerun of the same job over the same inputs yields the same table.
"""

from __future__ import annotations

import os

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_snapshot(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as table ``name`` under ``folder`` and returns the path.

    Each run writes into a new folder, so the write never replaces anything: it fails if the table exists.
    """
    path = os.path.join(folder, f"{name}.parquet")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_quarantine(rejects: DataFrame, folder: str, name: str) -> str:
    """Keeps rejected input with its reason next to the snapshot, for review."""
    return write_snapshot(rejects, os.path.join(folder, "quarantine"), name)


def write_versions(df: DataFrame, path: str, part: str) -> None:
    """Adds a new version of each partition of ``part`` that ``df`` has rows of to the table at ``path``.

    Nothing is replaced or removed: earlier versions and the files of other partitions stay as they are, so whoever reads
    them goes on undisturbed, and running the same job again gives the same table. The table is created if there is none.
    """
    spark = df.sparkSession
    df.limit(0).withColumn("version", F.lit(0)).write.mode("append").partitionBy(part, "version").parquet(path)
    last = _versions(spark, path, df.schema).agg(F.max("version")).first()[0] or 0
    df.withColumn("version", F.lit(last + 1)).write.mode("append").partitionBy(part, "version").parquet(path)


def _versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.IntegerType())])).parquet(path)


def read_versions(spark: SparkSession, path: str, schema: T.StructType, part: str) -> DataFrame:
    """The latest version of every partition of a table that ``write_versions`` keeps, with the given schema.

    ``part`` has few values, such as school years: each is a literal in the plan, so no other version is read.
    """
    table = _versions(spark, path, schema)
    latest = table.groupBy(part).agg(F.max("version").alias("version")).collect()
    wanted = reduce(lambda a, b: a | b, ((F.col(part).eqNullSafe(r[part])) & (F.col("version") == r["version"]) for r in latest),
                    F.lit(False))
    return table.where(wanted).select(*schema.names)


def write_json(df: DataFrame, path: str) -> str:
    """Writes ``df`` as JSON lines with null fields kept (written as null, never dropped); fails if ``path``
    exists."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path
