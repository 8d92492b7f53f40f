"""Ranked lexical search: items travel through the owners of their terms and gather scores for documents.

The items' terms are shared out among a few owners, the rarest terms first. Documents lie in shards of bounded size. For
every shard a bundle of items passes one owner after the other: a cogroup brings the scores gathered so far together with
the owner's postings, and the owner adds the integer contributions of its terms. Few documents hold the rare terms, so
the bundles stay small until the last owner, which keeps the best documents of its shard and sends no scores on. A
document is left behind as soon as the terms still to come cannot lift it among its shard's best.

Items are a stated set of queries: they go over the documents in blocks of bounded size.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.session import run_folder

OWNERS = 4
#: A block of items has about so many rows and characters; a shard has about so many documents.
BLOCK_ITEMS = 1024
BLOCK_CHARS = 4_000_000
SHARD_DOCUMENTS = 2048
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Upper-case letters become lower-case ones, and every other ASCII character but digits and letters a space.
_FOLD = bytes(c if c > 127 or c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in order: runs of digits, ASCII letters in lower case, and characters beyond ASCII."""
    return text.translate(_FOLD).split()


def _count_terms(documents: DataFrame, number: dict[bytes, int], path: str) -> DataFrame:
    """Stores for every document with a term how many it has, and which of the numbered terms how often."""
    doc_type = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, times, ends = [], [], [], [0]
            for text in batch["text"]:
                words = terms(text.as_buffer().to_pybytes()) if text.is_valid else []
                found = Counter(filter(number.__contains__, words))
                lengths.append(len(words))
                held += map(number.__getitem__, found)
                times += found.values()
                ends.append(len(held))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (held, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists],
                                             ["doc_id", "length", "terms", "times"])

    counted = documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {doc_type}, length bigint, terms array<int>, times array<int>")
    counted.where("length > 0").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


class _Items:
    """A block of items: for every term the items that hold it, how often, and the term's weight and owner."""

    def __init__(self, texts: list[bytes], owners: int):
        self.count, self.owners = len(texts), owners
        held = [Counter(terms(t)) for t in texts]
        self.number = {w: n for n, w in enumerate(dict.fromkeys(w for h in held for w in h))}
        self.holders = [[] for _ in self.number]
        for item, words in enumerate(held):
            for word, times in words.items():
                self.holders[self.number[word]].append((item, times))
        self.holders = [np.array(h, np.int64).T for h in self.holders]

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Sets weights by how many documents hold each term, and deals terms out in order of rarity, postings evenly."""
        df = np.array([holding.get(t, 0) for t in range(len(self.number))], np.int64)
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df], np.int64)
        rarest, share = np.argsort(df, kind="stable"), max(1, -(-int(df.sum()) // self.owners))
        self.owner = np.zeros(len(df), np.int64)
        self.owner[rarest] = np.minimum((np.cumsum(df[rarest]) - df[rarest]) // share, self.owners - 1)
        # No term gives more than its weight times a million. What the owners after each one can add at most to an item:
        self.to_come = np.zeros((self.owners, self.count), np.int64)
        for term, (items, times) in enumerate(self.holders):
            self.to_come[: self.owner[term], items] += times * self.weight[term] * 1_000_000


def _gather(items: _Items, owner: int, k: int, bundle: pa.Table, postings: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Scores of a shard's documents (columns, by doc_id) for every item (rows) after ``owner`` added its terms."""
    postings = postings.sort_by([("doc_id", "ascending"), ("row", "ascending")])
    scores = np.zeros((items.count, len(postings)), np.int64)
    for item, at, sums in zip(*(bundle[c] for c in ("item", "at", "score"))):
        scores[item.as_py(), at.values.to_numpy()] = sums.values.to_numpy()
    lists = postings["terms"].combine_chunks()
    held, times = lists.flatten().to_numpy(), postings["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    at = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    spread = postings["spread"].to_numpy()[at]
    worth = items.weight[held] * (1_000_000_000 * times // (1000 * times + 8 * spread))
    order = np.argsort(held, kind="stable")
    starts = np.flatnonzero(np.diff(held[order], prepend=-1))
    for part in np.split(order, starts[1:]) if len(order) else []:
        who, how_often = items.holders[held[part[0]]]
        scores[np.ix_(who, at[part])] += how_often[:, None] * worth[part]
    if len(postings) > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        scores[scores + items.to_come[owner][:, None] < least[:, None]] = 0
    return scores, postings


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, owners: int = OWNERS) -> DataFrame:
    """The ``k`` documents of highest score for every item: (item_id, rank, doc_id, score), rank from 1.

    Only scores above 0 count, and equal ones go by ascending doc_id, null last. Documents that share an id are ranked one
    by one. Items without an id or without terms have no rows; of an item's repeated rows the greatest text counts. Other
    columns are ignored.
    """
    items = items.where("item_id is not null").groupBy("item_id").agg(F.max("text").alias("text"))
    size = items.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    blocks = max(1, -(-size["rows"] // BLOCK_ITEMS), -(-size["chars"] // BLOCK_CHARS))
    found = [_rank_block(documents, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k, owners)
             for b in range(blocks)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def _rank_block(documents: DataFrame, items: DataFrame, k: int, owners: int) -> DataFrame:
    """The ``k`` best documents of every shard for each of the given items."""
    spark = documents.sparkSession
    asked = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toArrow()
    ids, block = asked["item_id"], _Items([t.as_buffer().to_pybytes() for t in asked["text"]], owners)
    counted = _count_terms(documents, block.number, f"{run_folder(spark, 'search')}/documents")
    totals = counted.agg(F.count("*").alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    block.weigh(totals["n"], {r["term"]: r["count"] for r in holding})

    spread = F.expr(f"25 + (cast(75 * length as decimal(38, 0)) * {totals['n']}) div {max(1, totals['words'])}")
    shards = max(1, -(-totals["n"] // SHARD_DOCUMENTS))
    known = counted.select(F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), "row", "doc_id",
                           spread.cast("long").alias("spread"), "terms", "times")
    owned_by = F.from_json(F.lit(json.dumps(block.owner.tolist())), "array<int>")

    def postings(owner: int) -> DataFrame:
        """Every document with the terms of this owner that it holds."""
        both = F.filter(F.arrays_zip("terms", "times"), lambda t: F.get(owned_by, t["terms"]) == owner)
        return known.withColumn("own", both).withColumn("terms", F.col("own.terms")).withColumn(
            "times", F.col("own.times")).drop("own").groupBy("shard")

    def pass_on(owner: int):
        def add(key: tuple, bundle: pa.Table, postings: pa.Table) -> pa.Table:
            scores, _ = _gather(block, owner, k, bundle, postings)
            item, at = np.nonzero(scores)
            whose, starts = np.unique(item, return_index=True)
            ends = pa.array([*starts, len(item)], pa.int32())
            return pa.table({
                "shard": pa.array([key[0].as_py()] * len(whose), pa.int64()), "item": pa.array(whose, pa.int32()),
                "at": pa.ListArray.from_arrays(ends, pa.array(at, pa.int32())),
                "score": pa.ListArray.from_arrays(ends, pa.array(scores[item, at]))})
        return add

    def select(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        scores, documents = _gather(block, owners - 1, k, bundle, postings)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        item, place = np.nonzero(np.take_along_axis(scores, best, axis=1))
        at = best[item, place]
        return pa.table({"item_id": ids.take(pa.array(item)), "doc_id": documents["doc_id"].take(pa.array(at)),
                         "row": documents["row"].take(pa.array(at)), "score": pa.array(scores[item, at])})

    scored = "shard bigint, item int, at array<int>, score array<bigint>"
    bundles = spark.createDataFrame([], scored)
    for owner in range(owners - 1):
        bundles = bundles.groupBy("shard").cogroup(postings(owner)).applyInArrow(pass_on(owner), scored)
    types = [df.schema[c].dataType.simpleString() for df, c in ((items, "item_id"), (documents, "doc_id"))]
    return bundles.groupBy("shard").cogroup(postings(owners - 1)).applyInArrow(
        select, f"item_id {types[0]}, doc_id {types[1]}, row bigint, score bigint")
