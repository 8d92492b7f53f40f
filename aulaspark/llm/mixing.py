"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is measured in words and dealt out in blocks of equal size. Each source has a target; blocks go to sources by
highest quotients target / 1, 3, 5, ..., and a source's blocks go to its shards in the same way, so every shard knows
a whole number of blocks before any document is chosen. A shard then takes its documents in a seeded random order
until its blocks are full, going round again for sources that repeat.

A shard holds a few thousand documents however large its source is. Only per-source and per-shard totals are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.session import checkpoint_root

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
BLOCK_WORDS = 32
SHARD_ROWS = 2048
BROADCAST_ROWS = 100_000
_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Adds ``target`` words to ``sources`` (source, source_size), one row per source.

    Sources in code point order, null last, have ``weights`` over and over and divide ``share`` of all words by them.
    A target stops at ``most`` times its source's size; what is over goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sources.withColumn("w", F.array(*map(F.lit, weights))[place % len(weights)].cast("double"))
    weighed = weighed.withColumn("top", F.lit(float(most)) * F.col("source_size")).withColumn("fill", F.col("top") / F.col("w"))
    # Sources fill up in order of top / weight. The level is what the first one that does not fill up would get.
    upto = Window.orderBy("fill", F.asc_nulls_last("source"))
    every = Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(every) - (F.sum("top").over(upto.rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("top"))
    level = left / F.sum("w").over(upto.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    final = F.min(F.when(F.col("fill") >= F.col("level"), F.struct("fill", "level"))).over(every)["level"]
    levels = levels.withColumn("final", final)
    return levels.withColumn("target", F.least("top", F.coalesce(F.col("final") * F.col("w"), F.col("top")))).drop(
        "w", "top", "fill", "level", "final")


def apportion(cells: DataFrame, groups: list[str], key: list[str], votes: str, seats: Column, name: str) -> DataFrame:
    """Adds ``name``: the share of each row of ``cells`` in the ``seats`` of its group, by Sainte-Laguë.

    Seats go one by one to the highest quotient votes / (2 * seats so far + 1), ties to the smaller ``key``. A row's
    number is at most its even share, give or take its part of one half per row and one, so only those last seats are
    ranked: a few per row.
    """
    whole = Window.partitionBy(*groups)
    even = F.when(F.sum(votes).over(whole) > 0, seats * F.col(votes) / F.sum(votes).over(whole)).otherwise(F.lit(0.0))
    spare = F.when(F.sum(votes).over(whole) > 0, F.count("*").over(whole) * F.col(votes) / F.sum(votes).over(whole) / 2
                   ).otherwise(F.lit(0.0)) + 1
    sure = cells.withColumn("__seats", seats).withColumn("__even", even).withColumn("__spare", spare).withColumn(
        "__sure", F.greatest(F.lit(0), F.floor(F.col("__even") - F.col("__spare"))).cast("long"))
    sure = sure.withColumn("__open", F.col("__seats") - F.sum("__sure").over(whole))
    last = F.ceil(F.col("__even") + F.col("__spare")).cast("long")
    ranked = sure.withColumn("__seat", F.explode(F.sequence("__sure", last)))
    best = Window.partitionBy(*groups).orderBy(F.desc(F.col(votes) / (2 * F.col("__seat") + 1)), *key, "__seat")
    won = (F.row_number().over(best) <= F.col("__open")) & (F.col(votes) > 0)
    return ranked.withColumn("__won", won.cast("long")).groupBy(*cells.columns, "__sure").agg(
        F.sum("__won").alias("__won")).withColumn(name, F.col("__sure") + F.col("__won")).drop("__sure", "__won")


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST,
                seed: int = 0) -> DataFrame:
    """Adds to every row of ``documents`` what the mix takes of it.

    ``size`` is the words of its text (null: 0), ``source_size`` and ``target`` are its source's, and ``taken`` counts
    the words taken, repeats included: at most ``most`` times its size, first the whole text, then the text's first
    words. These columns replace earlier ones of their names. A null source is a source of its own. Equal inputs give
    equal results; of repeated rows each counts.
    """
    checkpoint_root(documents.sparkSession)
    added = ["size", "source_size", "target", "taken"]
    kept = [c for c in documents.columns if c not in added]
    sized = documents.withColumn("size", count_words(F.col("text")))
    shards = max(1, -(-documents.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards))
    cells = sized.groupBy("source", shard.alias("shard")).agg(F.sum("size").alias("shard_size")).checkpoint()
    targets = source_targets(cells.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    targets = apportion(targets, [], [F.asc_nulls_last("source")], "target", blocks, "blocks")
    named = cells.join(F.broadcast(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    quotas = apportion(named.drop("of"), ["source"], ["shard"], "shard_size", F.col("blocks"), "quota").select(
        F.col("source").alias("__of"), F.col("shard").alias("__at"), F.col("shard_size").alias("__shard_size"), "source_size",
        "target", (F.col("quota") * BLOCK_WORDS).alias("__quota")).checkpoint()
    if quotas.count() <= BROADCAST_ROWS:
        quotas = F.broadcast(quotas)

    order = Window.partitionBy("source", "__shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    placed = sized.select(*kept, "size", shard.alias("__shard")).withColumn(
        "__before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("__of")) & (F.col("__shard") == F.col("__at")))
    taken = sum((F.greatest(F.lit(0), F.least("size", F.col("__quota") - F.col("__shard_size") * n - F.col("__before")))
                 for n in range(most)), F.lit(0))
    return placed.select(*kept, "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of a mix: a row per whole text taken, and one with the first words of a text taken in part."""
    times = (F.col("taken") / F.col("size")).cast("int")
    rest = F.col("taken") % F.col("size")
    parts = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    texts = F.concat(F.array_repeat("text", times), F.when(
        rest > 0, F.array(F.array_join(F.slice(parts, F.lit(1), rest.cast("int")), ""))).otherwise(
        F.array().cast("array<string>")))
    out = mixed.where("taken > 0").withColumn("text", F.explode(texts))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*columns)
