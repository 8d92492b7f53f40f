"""Joins with a hot key: the same rows as a plain join, and no task with more than a fair share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aulaspark.operators.skew import join_split

from compare import rows_of


@pytest.fixture
def large_sides(spark):
    """No side is small enough to be sent to every task, and adaptive execution doesn't help."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_hot_keys_are_split(spark, large_sides):
    """Half of the rows have key 1, a fifth have none."""
    n = F.col("id")
    key = F.when(n % 10 < 5, 1).when(n % 10 < 7, None).otherwise(n % 997)
    rows = spark.range(40_000).select(n.alias("row"), key.cast("bigint").alias("k"))
    side = spark.range(900).select(n.alias("k"), (n * 2).alias("v")).union(spark.createDataFrame([(1, -1), (None, 0)], "k bigint, v bigint"))
    for how in ("left", "inner"):
        split = join_split(rows, side, "k", "row", how, small_rows=0)
        assert rows_of(split.select("row", "k", "v").collect()) == rows_of(rows.join(side, "k", how).select("row", "k", "v").collect())
        tasks = [r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect()]
        assert len(tasks) == 8 and max(tasks) < 1.7 * sum(tasks) / 8
    plain = [r["count"] for r in rows.join(side, "k", "left").groupBy(F.spark_partition_id()).count().collect()]
    assert max(plain) > 4 * sum(plain) / 8
