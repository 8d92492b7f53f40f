"""Exact nearest vectors by inner product, with multi-resolution segment statistics.

Vectors are cut into segments, few at first and more at each finer level, and each segment is known by its mean and
deviation. For segments of length n with means a, b and deviations s, t, the squared distance is at least the sum of
n * ((a - b)^2 + (s - t)^2), so the inner product is at most the sum of n * (a * b + s * t). A vector whose bound
stays below a query's k-th best score at some level is out; the others get exact scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.llm.negatives import inner_products

LEVELS = (4, 16)
#: A task holds so many components of vectors, and as many of queries: 16 MB each.
TASK_COMPONENTS = 1 << 21
#: Below that size vectors are spread over all cores, but in slices of no fewer rows.
LEAST_ROWS = 4096
#: So many queries are compared at a time.
QUERIES = 2048


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that products of these rows bound inner products."""
    n = min(segments, vectors.shape[1])
    starts = np.linspace(0, vectors.shape[1], n, endpoint=False).astype(int)
    lengths = np.diff([*starts, vectors.shape[1]])
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    squares = np.add.reduceat(vectors**2, starts, axis=1) / lengths
    deviations = np.sqrt(np.maximum(squares - means**2, 0))
    return np.hstack([means * np.sqrt(lengths), deviations * np.sqrt(lengths)])


def best_in_slice(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> pd.DataFrame:
    """The ``k`` vectors of highest inner product with each query, ties to smaller ids, never the query's own id."""
    q, x = queries.astype(float), vectors.astype(float)
    small = np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * x.shape[1] < 1 << 52
    levels = [(segment_statistics(q, n), segment_statistics(x, n)) for n in LEVELS]
    slack = 1e-9 * (1 + np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1).max(initial=0))
    least = np.full(len(q), -np.inf)
    best = np.zeros((0, 3), np.int64)
    for at in range(0, len(x), 512):
        part = slice(at, at + 512)
        open_ = query_ids[:, None] != ids[None, part]
        for of_queries, of_vectors in levels:
            open_ &= of_queries @ of_vectors[part].T >= least[:, None] - slack
        rows, columns = np.nonzero(open_)
        if small and len(rows) * 8 <= open_.size:
            scores = np.einsum("ij,ij->i", q[rows], x[part][columns])
        else:
            scores = inner_products(queries, vectors[part])[rows, columns]
        found = np.column_stack([rows, scores.astype(np.int64), columns + at])
        found = np.concatenate([best, found[scores >= least[rows]]])
        found = found[np.lexsort((ids[found[:, 2]], ~found[:, 1], found[:, 0]))]
        place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        best = found[place < k]
        last = found[place == k - 1]
        least[last[:, 0]] = last[:, 1]
    return pd.DataFrame({"query_id": query_ids[best[:, 0]], "vec_id": ids[best[:, 2]], "score": best[:, 1]})


def quantized(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): components times ``scale``, rounded down to long.

    Vectors that are null or empty, or hold a null or a component that is not finite, are left out, and so are null ids.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return embeddings.where("vec_id is not null and size(embedding) > 0").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each of ``queries`` its ``k`` rows of ``embeddings`` of highest inner product: query_id, rank, vec_id, score.

    Both are (vec_id long, vector array<long>). Ties go to the smaller vec_id, rows with a query's own id take no part, and
    vectors of another length are not compared. Other rows that share an id count one by one; of queries that share an id
    the greatest vector asks. Scores beyond the range of a long count as its ends.

    Queries meet vectors in blocks of bounded size. The larger the blocks, the fewer copies of either side move.
    """
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    longest = F.coalesce(F.max(F.size("vector")), F.lit(1))
    rows, size = embeddings.agg(F.count("*"), longest).first()
    held = max(1, TASK_COMPONENTS // size)
    slices = max(1, -(-rows // held), min(embeddings.sparkSession.sparkContext.defaultParallelism, -(-rows // LEAST_ROWS)))
    blocks = max(1, -(-queries.count() // held))
    part = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.select("vec_id", "vector", F.lit(True).alias("asks"), part(blocks).alias("block"),
                           every(slices).alias("slice"))
    there = embeddings.select("vec_id", "vector", F.lit(False).alias("asks"), every(blocks).alias("block"),
                              part(slices).alias("slice"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_list())
        own, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return pd.concat([none, *(best_in_slice(ids[some], vectors[some], ids[own], vectors[own], k) for some in (
            asking[at : at + QUERIES] for at in range(0, len(asking) if len(own) else 0, QUERIES)))])

    found = asked.unionByName(there).groupBy("block", "slice", F.size("vector")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
