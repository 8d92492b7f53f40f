"""Hard negatives: vectors of another label that score close below an anchor's positives, but not too close.

The candidates are written along a Hilbert curve as Parquet blocks, one file each, so that a block holds neighbours. A
zone map keeps the least and greatest value of every dimension of a block. For an anchor, interval arithmetic on a zone
map bounds the scores in the block from below and above, and tells whether the block can hold one of its positives, or
anything in the windows below them. An anchor only meets the blocks that can, and no others are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from aulaspark.session import run_folder

#: Rows of a block; beyond MAX_BLOCKS the blocks grow, so the zone maps stay at a few MB.
BLOCK_ROWS = 4096
MAX_BLOCKS = 4096
#: So many anchors meet a block in one task.
TASK_ANCHORS = 8192
COORDINATES, DIGITS = 8, 7
_LONG = 1 << 63


def hilbert_places(cells: np.ndarray, digits: int) -> np.ndarray:
    """Places along the Hilbert curve of points (rows) with coordinates below 2 ** ``digits``.

    After J. Skilling, "Programming the Hilbert curve", 2004: turns and reflections are undone digit by digit, then the
    Gray code, and the digits of all coordinates are strung together.
    """
    x = cells.astype(np.int64).T.copy()
    for low in ((1 << d) - 1 for d in range(digits - 1, 0, -1)):
        for own in x:
            high = own & (low + 1) != 0
            swap = np.where(high, 0, (x[0] ^ own) & low)
            x[0] ^= np.where(high, low, swap)
            own ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for d in range(digits - 1, 0, -1):
        turn ^= np.where(x[-1] >> d & 1, (1 << d) - 1, 0)
    place = np.zeros_like(turn)
    for d in reversed(range(digits)):
        for own in x ^ turn:
            place = place << 1 | own >> d & 1
    return place


@pandas_udf(T.LongType())
def _curve(vectors: pd.Series) -> pd.Series:
    """Places by the direction of the vectors: sums of consecutive components, cut into cells."""
    out = np.zeros(len(vectors), np.int64)
    sizes = vectors.map(len).to_numpy()
    for size in set(sizes):
        x = np.stack(vectors[sizes == size].to_list()).astype(float)
        parts = np.linspace(0, size, min(size, COORDINATES), endpoint=False).astype(int)
        length = np.sqrt(size / len(parts)) * np.linalg.norm(x, axis=1, keepdims=True)
        along = np.add.reduceat(x, parts, axis=1) / np.maximum(length, 1)
        out[sizes == size] = hilbert_places(np.clip((along + 1) * (1 << DIGITS - 1), 0, (1 << DIGITS) - 1), DIGITS)
    return pd.Series(out)


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with components times ``scale``, rounded down to long.

    Rows that have a null id, label or vector, an empty vector, or a component that is null or not finite are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return embeddings.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two tables of longs; beyond the range of a long they count as its ends."""
    largest = max(1, *(int(x) for y in (a, b) for x in (y.max(initial=0), -int(y.min(initial=0)))))
    if largest**2 * a.shape[1] < 1 << 52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if largest**2 * a.shape[1] < _LONG:
        return a @ b.T
    return np.clip(a.astype(object) @ b.astype(object).T, -_LONG, _LONG - 1).astype(np.int64)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, size)


def _zones(stored: DataFrame) -> pd.DataFrame:
    """For every block (and length of vectors in it) its least and greatest label, and value of every dimension."""
    schema = "block int, size int, label_low bigint, label_high bigint, low array<double>, high array<double>"

    def of(key: tuple[int, int], parts: list[tuple]) -> dict:
        label_low, label_high, low, high = zip(*parts)
        return {"block": key[0], "size": key[1], "label_low": min(label_low), "label_high": max(label_high),
                "low": np.min(np.stack(low), axis=0), "high": np.max(np.stack(high), axis=0)}

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby(["block", "size"]):
                x = np.stack(rows["vector"].to_list()).astype(float)
                yield pd.DataFrame([of(key, [(rows["label"].min(), rows["label"].max(), x.min(axis=0), x.max(axis=0))])])

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        parts = list(rows[["label_low", "label_high", "low", "high"]].itertuples(index=False, name=None))
        return pd.DataFrame([of((rows["block"].iloc[0], rows["size"].iloc[0]), parts)])

    return stored.mapInPandas(pieces, schema).groupBy("block", "size").applyInPandas(together, schema).toPandas()


def _route(anchors: DataFrame, zones: pd.DataFrame, same_label: bool) -> DataFrame:
    """Every anchor once for each ``block`` that can hold a row of the same (or of another) label with a score from
    ``least`` to ``most``."""
    sizes = {size: (rows, np.stack(rows["low"].to_list()), np.stack(rows["high"].to_list()))
             for size, rows in zones.groupby("size")}

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["size"].to_numpy()
            for size in set(lengths.tolist()) & sizes.keys():
                own = pa.Table.from_batches([batch]).filter(pa.array(lengths == size))
                x, (rows, low, high) = _matrix(own["vector"], size).astype(float), sizes[size]
                up, down = np.maximum(x, 0), np.minimum(x, 0)
                slack = 1e-12 * (np.abs(x) @ np.maximum(np.abs(low), np.abs(high)).T)
                fits = (up @ high.T + down @ low.T + slack >= own["least"].to_numpy()[:, None]) & (
                    up @ low.T + down @ high.T - slack <= own["most"].to_numpy()[:, None])
                labels = own["label"].to_numpy()[:, None]
                label_low, label_high = rows["label_low"].to_numpy(), rows["label_high"].to_numpy()
                fits &= (label_low <= labels) & (labels <= label_high) if same_label else (
                    (label_low != labels) | (label_high != labels))
                anchor, zone = np.nonzero(fits)
                for at in range(0, len(anchor), 10_000):
                    part = slice(at, at + 10_000)
                    chosen = own.take(pa.array(anchor[part])).append_column(
                        "block", pa.array(rows["block"].to_numpy()[zone[part]], pa.int32()))
                    yield from chosen.combine_chunks().to_batches()

    return anchors.mapInArrow(choose, T.StructType([*anchors.schema.fields, T.StructField("block", T.IntegerType())]))


def _meet(routed: DataFrame, stored: DataFrame, anchors: int, judge: Callable, schema: str) -> DataFrame:
    """Brings anchors and the rows of their blocks together; ``judge`` gets an anchor and the rows' ids and scores."""
    wanted = [r["block"] for r in routed.select("block").distinct().collect()]  # at most MAX_BLOCKS numbers
    parts = max(1, -(-anchors // TASK_ANCHORS))

    def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        for size in set(asked["size"].to_pylist()) & set(rows["size"].to_pylist()):
            some, own = (t.filter(pc.equal(t["size"], size)) for t in (rows, asked))
            some = some.sort_by("vec_id")
            ids, labels, x = some["vec_id"].to_numpy(), some["label"].to_numpy(), _matrix(some["vector"], size)
            for at in range(0, len(own), 256):
                part = own.slice(at, 256)
                scores = inner_products(_matrix(part["vector"], size), x)
                for n, anchor in enumerate(part.drop_columns("vector").to_pylist()):
                    out += judge(anchor, ids, labels, scores[n])
        names = [c.split()[0] for c in schema.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * len(names))], names)

    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    return routed.withColumn("part", part).groupBy("block", "part").cogroup(
        stored.where(F.col("block").isin(wanted)).withColumn("part", copies).groupBy("block", "part")).applyInArrow(
        compare, schema)


def _first(frame: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """For every anchor and each of its positives the best negatives in the window below the positive.

    ``vectors`` is (vec_id long, label, vector array<long>), ``is_anchor`` tells which rows ask. An anchor's positives are
    the ``positives`` other rows of its label with the highest inner product. Negatives are the ``negatives`` highest rows
    of other labels that score from ``low`` to ``high`` percent of the positive. Equal scores go by smaller vec_id. Rows
    with the anchor's own id take no part, others that share an id count one by one; of anchors that share an id the
    greatest asks. Vectors of different lengths are not compared.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score); nothing for a positive without
    negatives.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "negatives")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    order = ["label", "place", "vec_id"]
    blocks = min(MAX_BLOCKS, max(1, -(-vectors.count() // BLOCK_ROWS)))
    stored = kept(vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "vector", F.size("vector").alias(
        "size"), _curve("vector").alias("place")).repartitionByRange(blocks, *order).sortWithinPartitions(*order).select(
        "vec_id", "label", "size", "vector", F.spark_partition_id().alias("block")), "blocks")
    zones = _zones(stored)
    asked = kept(stored.where(is_anchor).groupBy("vec_id").agg(F.max(F.struct("label", "size", "vector", "block")).alias(
        "a")).select("vec_id", "a.*"), "anchors")
    anchors = asked.count()

    def alike(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        at = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        return [(anchor["vec_id"], int(ids[i]), int(scores[i])) for i in _best(scores, at, positives)]

    scored = "anchor_id bigint, positive_id bigint, positive_score bigint"
    # The anchor's own block already has good positives: what scores below all of them need not be looked for.
    near = _meet(asked, stored, anchors, alike, scored)
    least = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).where(F.col("rank") == positives)
    bounded = asked.drop("block").join(least.select(F.col("anchor_id").alias("vec_id"), F.col("positive_score").alias(
        "least")), "vec_id", "left").fillna({"least": -_LONG}).withColumn("most", F.lit(_LONG - 1))
    bounded = kept(bounded, "bounded")
    found = _first(_meet(_route(bounded, zones, True), stored, anchors, alike, scored), ["anchor_id"], "positive_score",
                   "positive_id", positives)
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        "positive_id", F.col("positive_score").alias("score"))).alias("positives"))

    def below(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        out, others = [], np.flatnonzero((labels != anchor["label"]) & (ids != anchor["vec_id"]) & (
            scores >= anchor["least"]) & (scores <= anchor["most"]))
        for p in anchor["positives"]:
            start, end = -(-low * p["score"] // 100), high * p["score"] // 100
            at = others[(scores[others] >= start) & (scores[others] <= end)]
            out += [(anchor["vec_id"], p["positive_id"], int(ids[i]), p["score"], int(scores[i]))
                    for i in _best(scores, at, negatives)]
        return out

    score = lambda p: p["score"].cast("decimal(38, 0)")
    edge = lambda find, percent, round_: find(F.transform("positives", lambda p: round_(score(p) * percent / 100)))
    wide = kept(asked.drop("block").join(windows, "vec_id").withColumn(
        "least", edge(F.array_min, low, F.floor).cast("bigint")).withColumn(
        "most", edge(F.array_max, high, F.ceil).cast("bigint")), "windows")
    mined = _meet(_route(wide, zones, False), stored, anchors, below,
                  "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return _first(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _best(scores: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` of the places ``at`` by falling score; equal ones in the order given."""
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.lexsort((np.arange(len(at)), ~scores[at]))][:k]
