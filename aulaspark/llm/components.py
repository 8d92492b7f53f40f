"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aulaspark.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, from ``links`` (a long, b long): (id, component).

    Each round hangs every id's larger neighbours, then its smaller ones, on the smallest of them, which leaves one
    star per component after a number of rounds that grows with the logarithm of the longest chain. Rounds are
    checkpointed, so a lost executor costs part of one round. Ids without a link to another id do not appear.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m < a")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        seen = Observation()
        links = small.union(least).distinct().observe(
            seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).checkpoint()
        state = (seen.get["n"], seen.get["sum"])
        if state == before or not state[0]:
            break
        before = state
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("id"), F.col("b").alias("component")))
