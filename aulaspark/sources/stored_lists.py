"""Long lists kept in a fixed order, so that any page and any search reads only the parts it needs.

A list is stored in blocks of consecutive rows. A page is found by its positions alone, so the last one costs no more than
the first. For searching, an index names the rows in which every group of three letters occurs: only rows that hold all
groups of the search text are candidates, only their blocks are read, and an exact test decides.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulaspark.functions.text import contains_text
from aulaspark.operators.ordering import number_rows

BLOCK_ROWS = 100_000
GROUP = 3


def store_list(rows: DataFrame, order: list, path: str, searched: list[str] | None = None,
               block_rows: int = BLOCK_ROWS) -> None:
    """Stores ``rows`` in ``order`` (a total order) in a new folder ``path``, numbered from 1 in the column ``position``.

    ``searched`` are text columns that ``search_list`` can look into. ``rows`` must not have columns named ``position`` or
    ``block``.
    """
    spark, block = rows.sparkSession, F.floor((F.col("position") - 1) / block_rows).alias("block")
    number_rows(rows, order).select("*", block).write.partitionBy("block").parquet(f"{path}/rows")
    # A list without rows has no files to take the columns from.
    schema = T.StructType([*rows.schema.fields, T.StructField("position", T.LongType()), T.StructField("block", T.LongType())])
    stored = spark.read.schema(schema).parquet(f"{path}/rows")
    stored.agg(F.count("*").alias("total")).select(
        "total", F.lit(block_rows).alias("block_rows"), F.lit(schema.json()).alias("schema")).write.parquet(f"{path}/size")
    for column in searched or []:
        text = F.lower(column)
        groups = F.transform(F.sequence(F.lit(1), F.length(text) - (GROUP - 1)), lambda at: F.substring(text, at, F.lit(GROUP)))
        # Sorted by letters, so that a search skips most of the index; positions split the most common letters.
        stored.where(F.length(text) >= GROUP).select(F.explode(F.array_distinct(groups)).alias("letters"), "position", "block"
                     ).repartitionByRange("letters", "position").sortWithinPartitions("letters", "position").write.parquet(
            f"{path}/letters_{column}")


def _open(spark: SparkSession, path: str) -> tuple[DataFrame, int, int]:
    size = spark.read.parquet(f"{path}/size").first()
    rows = spark.read.schema(T.StructType.fromJson(json.loads(size["schema"]))).parquet(f"{path}/rows")
    return rows, size["total"], size["block_rows"]


def list_page(spark: SparkSession, path: str, page_no: int = 1, limit: int = 10) -> DataFrame:
    """One page of a stored list, with the number of all rows as ``total`` and of all ``pages``; empty past the end."""
    if page_no < 1 or limit < 1:
        raise ValueError("page and limit must be positive integers")
    rows, total, block_rows = _open(spark, path)
    first, last = (page_no - 1) * limit + 1, page_no * limit
    blocks = F.col("block").between((first - 1) // block_rows, (last - 1) // block_rows)
    return rows.where(blocks & F.col("position").between(first, last)).drop("block").withColumns(
        {"total": F.lit(total).cast("long"), "pages": F.lit(-(-total // limit)).cast("long")}).orderBy("position")


def search_list(spark: SparkSession, path: str, column: str, term: str) -> DataFrame:
    """Rows of a stored list whose ``column`` contains ``term`` (literal, case ignored), with their ``position``.

    A term of fewer than three letters is looked for in all rows.
    """
    rows, _, _ = _open(spark, path)
    columns = [c for c in rows.columns if c != "block"]
    text = term.lower()
    groups = sorted({text[at : at + GROUP] for at in range(len(text) - GROUP + 1)})
    if groups:
        index = spark.read.parquet(f"{path}/letters_{column}").where(F.col("letters").isin(groups))
        candidates = index.groupBy("position", "block").count().where(F.col("count") == len(groups))
        blocks = [r["block"] for r in candidates.select("block").distinct().collect()]  # one number for each block at most
        rows = rows.where(F.col("block").isin(blocks)).join(candidates, ["block", "position"], "left_semi")
    return rows.where(contains_text(column, term)).select(*columns)
