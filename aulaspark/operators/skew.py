"""Joins whose large side has keys with far more rows than others, such as an account that many people share."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A side of so many narrow rows is sent to every task anyway, so the other side isn't shuffled by the key at all.
SMALL_ROWS = 200_000
#: A hot key is cut into so many pieces for each task it fills, so that chance spreads them evenly.
PIECES_PER_TASK = 16


def join_split(rows: DataFrame, side: DataFrame, key: str, spread: str, how: str = "left", counted: DataFrame | None = None,
               small_rows: int = SMALL_ROWS) -> DataFrame:
    """``rows`` joined to ``side`` on ``key``, with hot keys split on purpose.

    A key with more than a task's fair share of the rows is cut into pieces for many tasks, dealt by a digest of
    ``spread`` (a column that differs within the key, so a repeated task deals the same), and the side's rows of that key
    are repeated for each piece. Rows without a key are dealt out likewise. ``counted`` stands in for ``rows`` when keys are
    counted, where that is cheaper. At most one key per task can be hot, so few are known by name.
    """
    if how not in ("left", "inner"):
        raise ValueError("only rows of the large side may be kept without a match")
    if side.limit(small_rows + 1).count() <= small_rows:
        return rows.join(side, key, how)
    counted = rows if counted is None else counted
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, ceil(counted.count() / tasks))
    hot = counted.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > share).collect()
    pieces: Column = F.lit(1)
    if hot:
        kind = rows.schema[key].dataType
        known = F.create_map(*(c for r in hot for c in (
            F.lit(r[key]).cast(kind), F.lit(PIECES_PER_TASK * ceil(r["count"] / share)))))
        pieces = F.coalesce(known[F.col(key)], pieces)
    dealt = F.pmod(F.xxhash64(spread), F.when(F.col(key).isNull(), PIECES_PER_TASK * tasks).otherwise(pieces))
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), (pieces - 1).cast("bigint")))
    return rows.withColumn("__piece", dealt).join(
        side.where(F.col(key).isNotNull()).withColumn("__piece", copies), [key, "__piece"], how).drop("__piece")
