"""Judging URLs by a list of hosts and paths.

A list entry is a canonical URL without its scheme: a host, which stands for its subdomains too, and the beginning of
a path (``example.com/en/``). The list is kept in a blocked Bloom filter of fixed size, in which each entry sets one
bit in each of eight neighbouring words. A page's URL is looked up under each of its parent hosts and path beginnings;
the filter lets possible hits through, and an exact join with the list removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 14
WORDS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z in lower case; '' without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; '' without a host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def build_filter(listed: DataFrame, blocks: int = BLOCKS) -> np.ndarray:
    """The Bloom filter of ``listed`` (entry string): ``blocks`` rows of eight 64-bit words.

    Tasks combine the bits; the driver receives each word at most once, whatever the length of the list.
    """
    spread = listed.select(F.xxhash64("entry").alias("h")).select(
        F.pmod("h", F.lit(blocks)).alias("block"), F.posexplode(F.array(*[
            F.shiftrightunsigned("h", 16 + 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]
        )).alias("word", "bit"))
    words = spread.groupBy("block", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).collect()
    out = np.zeros((blocks, WORDS), np.int64)
    for r in words:
        out[r["block"], r["word"]] = r["bits"]
    return out


def may_hold(bits: np.ndarray, entries: list[str]) -> np.ndarray:
    """Whether each entry may be in the filter; never false for one that is."""
    h = np.array([xxhash.xxh64_intdigest(e, 42) for e in entries], np.uint64)
    rows = bits[np.mod(h.view(np.int64), len(bits))].view(np.uint64)
    places = (h[:, None] >> (16 + 6 * np.arange(WORDS, dtype=np.uint64))) & np.uint64(63)
    return ((rows >> places) & np.uint64(1)).all(axis=1)


def lookups(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every entry that would fit a URL: its host and parent hosts, each with the path's first ``lengths`` characters."""
    labels = host.split(".")
    begins = [path[:n] for n in lengths if n <= len(path)]
    return [".".join(labels[i:]) + begin for i in range(len(labels)) for begin in begins if host]


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` by its ``url``.

    ``rules`` is (host, path, verdict); of the rules that fit, the longest wins, then the last in code point order.
    Without one, ``rule`` is null and the verdict ``otherwise``: such a URL is not on the list. A null url, and one
    without ``://``, has an empty host and path, which no rule fits. Repeated rows are each judged, and earlier columns
    of the added names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    listed = rules.groupBy(F.concat("host", "path").alias("entry")).agg(F.max("verdict").alias("judged"))
    shared = pages.sparkSession.sparkContext.broadcast(build_filter(listed))
    lengths = sorted(r["n"] for r in rules.select(F.length("path").alias("n")).distinct().collect())

    @F.pandas_udf("array<string>")
    def possible(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            tried = [lookups(h, p, lengths) for h, p in zip(hosts, paths, strict=True)]
            flat = [e for entries in tried for e in entries]
            hits = iter(may_hold(shared.value, flat).tolist() if flat else [])
            yield pd.Series([[e for e in entries if next(hits)] for entries in tried])

    parts = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    tried = parts.withColumn("__row", F.monotonically_increasing_id()).withColumn("__hits", possible("host", "path"))
    names = [*kept, "host", "path"]
    looked = tried.select("__row", F.struct(*names).alias("__page"), F.explode_outer("__hits").alias("entry"))
    fits = F.when(F.col("judged").isNotNull(), F.struct(F.length("entry").alias("n"), "entry", "judged"))
    best = looked.join(listed, "entry", "left").groupBy("__row").agg(
        F.first("__page").alias("__page"), F.max(fits).alias("__best"))
    return best.select("__page.*", F.col("__best.entry").alias("rule"),
                       F.coalesce("__best.judged", F.lit(otherwise)).alias("verdict"))
