"""Nesting child rows under their parents as sorted arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_sorted(child: DataFrame, keys: list[str], sort: list[str], fields: list[str], name: str) -> DataFrame:
    """Groups ``child`` by ``keys`` into ``name``: an array of structs of ``fields`` sorted by ``sort``.

    The sort columns lead each struct so ``array_sort`` orders by them, then they are dropped from the elements.
    Arrays are bounded by the domain (terms of a year, lessons of a week, classes of a teacher).
    """
    packed = F.struct(*[F.col(c).alias(f"__s{i}") for i, c in enumerate(sort)], *[F.col(f) for f in fields])
    grouped = child.groupBy(*keys).agg(F.array_sort(F.collect_list(packed)).alias("__arr"))
    return grouped.select(*keys, F.transform("__arr", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
                          .alias(name))

