"""Numbering rows in a total order, and paging.

A window with an ``ORDER BY`` but no ``PARTITION BY`` sorts every row in one task. ``number_rows`` instead
range-partitions the rows on the sort key, numbers them inside each partition and adds the row count of all
earlier partitions, so a directory of millions of people or a login history of hundreds of millions of rows is
numbered by all executors at once. The only data gathered in one place is one count per partition.

Range bounds are sampled each time an exchange runs, so two reads of the same range-partitioned plan may cut it
differently. The sorted, tagged rows are therefore fixed once with a reliable ``checkpoint()`` in the session's
checkpoint folder; the counts and the numbering both read that copy, and a lost executor re-reads it instead of
re-sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.session import checkpoint_root

_PART, _IDX = "__part", "__idx"


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, ... over all rows in ``order``, which must be a total order (end with a key).

    Without ``partitions`` the range exchange is sized by adaptive execution, which only merges adjacent ranges,
    so partition ids stay in sort order; the ids are read after that, inside the checkpointed stage. This runs
    one job (the checkpoint) when called; the numbered DataFrame itself stays lazy.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    tagged = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(
        _IDX, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ).checkpoint(eager=True)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per partition: bounded by the shuffle width, so broadcasting it is safe.
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("__offset") + F.col(_IDX) + F.lit(1))
        .drop(_PART, _IDX, "__offset")
    )


def number_small(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``number_rows`` for a dimension of fixed, small size (school years, the subject catalogue)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def number_within(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Numbers rows from 1 inside each group of ``keys`` (a per-group window, parallel across groups)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def page(df: DataFrame, order: list[Column], page_no: int = 1, limit: int = 10,
         name: str = "position") -> DataFrame:
    """One page of ``df`` in ``order`` with ``total`` rows and ``pages``, as the paged list endpoints return.

    The page comes from a top-k (each task keeps at most ``page_no * limit`` rows), and the count from a
    separate aggregate, so a shallow page never sorts the whole table.
    """
    if page_no < 1 or limit < 1:
        raise ValueError("page and limit must be positive integers")
    skip = (page_no - 1) * limit
    rows = df.orderBy(*order).offset(skip).limit(limit)
    rows = rows.withColumn(name, F.lit(skip) + F.row_number().over(Window.orderBy(*order)).cast("long"))
    total = df.agg(F.count(F.lit(1)).alias("total")).withColumn(
        "pages", F.ceil(F.col("total") / F.lit(limit)).cast("long")
    )
    return rows.crossJoin(total)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` for each key, as an aggregate (``max_by``), not a window.

    The aggregate combines map-side, so a key holding a large share of the rows costs one small partial result
    per task instead of one task sorting all of that key's rows.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return df.groupBy(*keys).agg(F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("__latest")).select(
        *keys, "__latest.*"
    )
