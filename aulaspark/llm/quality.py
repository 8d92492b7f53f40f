"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every passage is encoded, a gate learned from the
labels weighs the passages, and the document's score comes from their weighted mean, so a text of which only part is
junk is judged by that part. Passages are described by the share of kinds of characters, by how much they repeat
themselves and by their letter triples, all counted over the whole text.

The model learns from at most ``max_examples`` labelled rows, chosen by a hash of the id. Scoring reads every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 6000
PASSAGE = 1024
TRIPLES = 256
HIDDEN, GATE = 24, 12
PASSES = 40


def _kinds() -> np.ndarray:
    """Kind of each byte: lower case, upper case, digit, white space, sentence sign, other sign, not ASCII."""
    kinds = np.full(256, 5, np.int64)
    for kind, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                    " \t\r\n\f\v", ".,;:?'\"-()")):
        kinds[list(members.encode())] = kind
    kinds[128:] = 6
    return kinds


KINDS = _kinds()
FEATURES = 7 + 2 + TRIPLES


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage of about a kilobyte; a null or empty text is one empty passage."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    count = max(1, -(-len(data) // PASSAGE))
    out = np.zeros((count, FEATURES), np.float32)
    for first in range(0, count, 256):  # a quarter of a megabyte at a time
        part = data[first * PASSAGE : (first + 256) * PASSAGE].astype(np.int64)
        if not len(part):
            continue
        rows, at = min(256, count - first), np.arange(len(part)) // PASSAGE
        total = np.bincount(at, minlength=rows)[:, None]
        kinds = np.bincount(at * 7 + KINDS[part], minlength=rows * 7).reshape(rows, 7) / total
        triples = (part[:-2] * 961 + part[1:-1] * 31 + part[2:]) * 40503 % 65521
        fine = np.bincount(at[2:] * 1024 + triples % 1024, minlength=rows * 1024).reshape(rows, 1024) / total
        coarse = fine.reshape(rows, -1, TRIPLES).sum(axis=1)
        repeats = np.column_stack([np.sqrt((fine**2).sum(axis=1)), fine.max(axis=1)])
        out[first : first + rows] = np.hstack([kinds, repeats, np.sqrt(coarse)])
    return out


@dataclass
class QualityModel:
    """Weights of the encoder (``encode``), the gate (``look``, ``open``, ``weigh``) and the score (``judge``)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags whose passages are the rows of ``x`` from each of ``starts`` on, with all steps to them."""
        w, sizes = self.weights, np.diff([*starts, len(x)])
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode0"])
        look, open_ = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-h @ w["open"]))
        e = (look * open_) @ w["weigh"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(z @ w["judge"] + w["judge0"], -30, 30)))
        return {"x": x, "h": h, "look": look, "open": open_, "a": a, "z": z, "p": p, "sizes": sizes}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        w, f = self.weights, self.forward(x, starts)
        d = (f["p"] - labels) / len(labels)
        dz = np.repeat(d[:, None] * w["judge"], f["sizes"], axis=0)
        da = (dz * f["h"]).sum(axis=1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), f["sizes"]))
        dg = de[:, None] * w["weigh"]
        dlook, dopen = dg * f["open"] * (1 - f["look"] ** 2), dg * f["look"] * f["open"] * (1 - f["open"])
        dh = (f["a"][:, None] * dz + dlook @ w["look"].T + dopen @ w["open"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ dh, "encode0": dh.sum(axis=0), "look": f["h"].T @ dlook, "open": f["h"].T @ dopen,
                "weigh": (f["look"] * f["open"]).T @ de, "judge": f["z"].T @ d, "judge0": d.sum(keepdims=True)}

    def score(self, text: str | None) -> float:
        return float(self.forward(passages(text), np.zeros(1, np.int64))["p"][0])


def train(bags: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> QualityModel:
    """A model of ``bags`` (features of each document's passages); without bags it scores everything 0.5."""
    rnd = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode0": (HIDDEN,), "look": (HIDDEN, GATE), "open": (HIDDEN, GATE),
              "weigh": (GATE,), "judge": (HIDDEN,), "judge0": (1,)}
    weights = {n: rnd.normal(0, 1 / np.sqrt(s[0]), s) * (not n.endswith("0")) for n, s in shapes.items()}
    if not bags:
        weights["judge"] *= 0
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    rows = np.concatenate(bags)
    model = QualityModel(rows.mean(axis=0), rows.std(axis=0) + 1e-3, weights)
    first, second = ({n: np.zeros(s) for n, s in shapes.items()} for _ in range(2))
    step = 0
    for _ in range(PASSES):
        order = rnd.permutation(len(bags))
        for at in range(0, len(order), 128):
            chosen = order[at : at + 128]
            starts = np.cumsum([0] + [len(bags[i]) for i in chosen[:-1]])
            slopes = model.gradients(np.concatenate([bags[i] for i in chosen]), starts, labels[chosen])
            step += 1
            for name, slope in slopes.items():
                slope = slope + 1e-4 * weights[name]
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope**2 - second[name])
                weights[name] -= 0.003 * (first[name] / (1 - 0.9**step)) / (
                    np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Learns from ``documents`` (doc_id, text) whose id ``labels`` (doc_id, quality 0 or 1) marks.

    Other labels and unlabelled rows are ignored, and of an id's repeated rows one counts.
    """
    marked = (
        labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )

    @F.pandas_udf("binary")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: passages(t).tobytes(), na_action=None)

    sample = documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
    rows = sample.select("doc_id", "quality", described("text").alias("bag")).dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: r["doc_id"])
    bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, FEATURES) for r in rows]
    return train(bags, np.array([r["quality"] for r in rows], float))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``quality_score`` (0 to 1, higher is better) to every row of ``documents``.

    It replaces an earlier column of that name. Null and empty texts get the score of an empty passage.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return documents.withColumn("quality_score", score("text"))
