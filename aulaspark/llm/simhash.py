"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits, found without misses.

Candidates come from covering locality-sensitive hashing. For a radius r every bit position gets a random vector of
r + 1 bits, and each non-zero vector v gives a mask of the positions whose vector has an even product with v. Any r
positions leave some v that is even with all of them, so two fingerprints that differ in at most r bits agree on all
bits of at least one of the 2^(r+1) - 1 masks.

Equal fingerprints count once, so exact copies cost nothing here. A bucket of too many different fingerprints is dealt
out again by masks over the bits that it leaves free, until no bucket is large; that keeps the guarantee.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.llm.components import components
from aulaspark.session import checkpoint_root

BITS = 64
MAX_BUCKET = 8192
SEED = 42


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the XXH64 values of its word shingles.

    Letters A to Z count as lower case and words are cut at ASCII white space. A text of fewer words is one shingle;
    a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)), strict=False)) \
        if len(words) >= words_per_shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(free: int, radius: int, seed: int = SEED) -> list[int]:
    """Masks over the set bits of ``free`` such that any ``radius`` of them are absent from at least one mask."""
    rnd = random.Random(f"{seed} {free}")
    vector = {i: rnd.randrange(1 << (radius + 1)) for i in range(BITS) if free >> i & 1}
    return [
        sum(1 << i for i, x in vector.items() if (x & v).bit_count() % 2)
        for v in range(1, 1 << (radius + 1))
    ]


def _signed(value: int) -> int:
    """The same 64 bits as a signed number, as Spark's bigint holds them."""
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def near_pairs(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Positions (i, j) of links that connect the same fingerprints as all pairs within ``radius`` would."""
    parent = np.arange(len(values))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(1, len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ values[i]) <= radius):
            if (a := root(i)) != (b := root(int(j))):
                parent[a] = b
                yield i, int(j)


def link_fingerprints(prints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (a, b) between ids of different fingerprints within ``radius`` bits, enough to connect all such.

    ``prints`` holds each fingerprint once: (id long, fingerprint long).
    """
    spark = prints.sparkSession
    open_, found = prints.select("id", "fingerprint", F.lit(0).cast("long").alias("bucket"),
                                 F.lit(-1).cast("long").alias("free")), None
    frees = {-1}

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def linked(members: pd.Series) -> pd.Series:
        out = []
        for group in members:
            ids = np.array([m["id"] for m in group], np.int64)
            values = np.array([m["fingerprint"] for m in group], np.int64).view(np.uint64)
            order = np.argsort(ids)
            ids, values = ids[order], values[order]
            out.append([{"a": int(ids[i]), "b": int(ids[j])} for i, j in near_pairs(values, radius)])
        return pd.Series(out)

    while frees:
        # Every free bit set of this depth with its masks: a few at first, and as many again for each deeper level.
        masks = spark.createDataFrame(
            [(_signed(free), _signed(m), _signed(free & ~m)) for free in frees
             for m in covering_masks(free & (1 << 64) - 1, radius)], "free long, mask long, left long")
        dealt = open_.join(F.broadcast(masks), "free").select(
            "id", "fingerprint", F.col("left").alias("free"),
            F.xxhash64("bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))
        sizes = dealt.groupBy("bucket").agg(F.count("*").alias("n"), F.first("free").alias("f")).where("n > 1")
        sizes = sizes.checkpoint()
        shared = dealt.join(sizes.select("bucket", "n"), "bucket")
        small = (
            shared.where(F.col("n") <= max_bucket).groupBy("bucket")
            .agg(F.collect_list(F.struct("id", "fingerprint")).alias("members"))
            .select(F.explode(linked("members")).alias("l")).select("l.*")
        )
        found = small if found is None else found.union(small)
        frees = {r["f"] for r in sizes.where(F.col("n") > max_bucket).select("f").distinct().collect()}
        if frees:
            open_ = shared.where(F.col("n") > max_bucket).select("id", "fingerprint", "bucket", "free").checkpoint()
    return found


def _hashed(text: Column, words_per_shingle: int) -> Column:
    """The fingerprint of a text column, as a signed number."""
    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, words_per_shingle)) for t in texts], dtype="int64")

    return hashed(text)


def _grouped(documents: DataFrame, words_per_shingle: int, radius: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """(doc_id, fingerprint, first) for every row: ``first`` is the least (id, fingerprint) that the row is linked to.

    Fingerprints are linked, not ids, so different texts that share an id do not bring their groups together.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select("doc_id", _hashed(F.col("text"), words_per_shingle).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    nodes = firsts.where("id is not null").select(F.col("fingerprint").alias("id"), "fingerprint")
    groups = components(link_fingerprints(nodes, radius, max_bucket)).withColumnRenamed("id", "fingerprint")
    linked = firsts.join(groups, "fingerprint").select("component", F.struct("id", "fingerprint").alias("own"))
    least = linked.groupBy("component").agg(F.min("own").alias("first"))
    roots = firsts.join(groups, "fingerprint", "left").join(least, "component", "left").select(
        "fingerprint", F.coalesce("first", F.struct("id", "fingerprint")).alias("first"))
    return prints.join(roots, "fingerprint").select("doc_id", "fingerprint", "first")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, radius: int = 3,
                    max_bucket: int = MAX_BUCKET) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``: the smallest id it is linked to.

    Texts link when their fingerprints differ in at most ``radius`` bits. ``fingerprint`` is 16 hex digits. A row with
    a null id has no component unless its fingerprint links it to others; repeated rows are all returned.
    """
    return _grouped(documents, words_per_shingle, radius, max_bucket).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``documents`` for each group of near duplicates: that of the smallest id, then fingerprint.

    Of rows that share both one stays, and different texts that share an id are told apart. Rows with a null id stay.
    """
    groups = _grouped(documents.where("doc_id is not null"), words_per_shingle, radius)
    stands = (F.col("doc_id") == F.col("first.id")) & (F.col("fingerprint") == F.col("first.fingerprint"))
    ids = groups.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.collect_set(F.when(stands, F.col("fingerprint"))).alias("kept")).checkpoint()
    single = documents.join(ids.where((F.col("n") > 1) | (F.size("kept") == 0)).select("doc_id"), "doc_id", "left_anti")
    single = single.select(*documents.columns)
    repeated = ids.where((F.col("n") > 1) & (F.size("kept") > 0)).select(
        F.col("doc_id").alias("__id"), F.explode("kept").alias("__kept"))
    if repeated.isEmpty():
        return single
    # Only rows of repeated ids need their fingerprint again, to tell which of them stands for its group.
    again = documents.join(repeated.select("__id").distinct(), F.col("doc_id") == F.col("__id"), "left_semi")
    again = again.withColumn("__print", _hashed(F.col("text"), words_per_shingle))
    kept = (F.col("doc_id") == F.col("__id")) & (F.col("__print") == F.col("__kept"))
    again = again.join(repeated, kept, "left_semi")
    return single.unionByName(again.dropDuplicates(["doc_id", "__print"]).select(*documents.columns))
