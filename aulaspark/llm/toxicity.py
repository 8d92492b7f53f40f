"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over terms that tell toxic examples from clean ones: whole words, and word beginnings
(``stem+``), which catch inflected and compounded words. The examples' vectors stand in an inverted index whose
postings are cut into blocks of examples; each term keeps its largest weight per block. A text visits blocks from the
highest possible cosine down and stops when no unseen block can beat its k-th neighbour, so the neighbours are exact.
Their similarity-weighted votes are calibrated on the examples themselves, each scored without itself.

Only the model is bounded: at most ``max_examples`` labelled rows are used, in the order of a hash of the id, so that the
index stays small and can go to every task. Every term that marks them counts, and scoring reads every whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 8000
NEIGHBOURS = 15
BLOCK = 512
STEMS = range(4, 9)
LEAST_ODDS = 1.5
LEAST_SURPRISE = 2.75
_WORD = re.compile(r"\w+")


def text_terms(text: str | None) -> set[str]:
    """Distinct terms of a text: its words in lower case, and every beginning of 4 to 8 letters of a longer word."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:n] + "+" for w in words for n in STEMS if len(w) > n}


def word_heads(terms: Iterable[str]) -> frozenset[str]:
    """First four letters of every term: a word that starts otherwise holds no term."""
    return frozenset(t.removesuffix("+")[:4] for t in terms)


def term_counts(text: str | None, terms: dict[str, int], heads: frozenset[str]) -> dict[int, int]:
    """How often a text holds each of ``terms`` (term to number), by number; ``heads`` are theirs."""
    found: dict[int, int] = {}
    for word, n in Counter(w for w in _WORD.findall((text or "").lower()) if w[:4] in heads).items():
        for term in (word, *(word[:k] + "+" for k in STEMS if len(word) > k)):
            if (number := terms.get(term)) is not None:
                found[number] = found.get(number, 0) + n
    return found


def unit_vector(counts: dict[int, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF vector of length one, as (term numbers, weights)."""
    at = np.array(list(counts), np.int64)
    weights = (1 + np.log(np.array(list(counts.values()), np.float64))) * idf[at]
    return at, weights / (np.sqrt((weights**2).sum()) or 1)


@dataclass
class ToxicityModel:
    """The examples' index and the calibration. ``terms`` maps a term to its row in ``idf`` and the postings."""

    terms: dict[str, int]
    heads: frozenset[str]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    block_max: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    silent: float = 0.5

    def neighbours(self, at: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS,
                   leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest positive cosine, ties to the earlier example, as (rows, cosines)."""
        bound = weights @ self.block_max[at]
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            full = len(scores) == k
            if bound[block] <= 0 or full and bound[block] < scores[-1] - 1e-9:
                break
            first = block * BLOCK
            sums = np.zeros(BLOCK)
            for term, weight in zip(at, weights, strict=True):
                if self.block_max[term, block]:
                    where, values, starts = self.postings[term]
                    part = slice(starts[block], starts[block + 1])
                    sums[where[part] - first] += weight * values[part]
            if first <= leave_out < first + BLOCK:
                sums[leave_out - first] = 0
            hits = np.flatnonzero(sums)
            rows, scores = np.concatenate([rows, hits + first]), np.concatenate([scores, sums[hits]])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
        return rows, scores

    def vote(self, at: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[float | None, np.ndarray]:
        """Similarity-weighted share of toxic neighbours, and the neighbours; None when no example shares a term."""
        if not len(at):
            return None, at
        rows, scores = self.neighbours(at, weights, leave_out=leave_out)
        if not len(rows):
            return None, rows
        return float((scores * self.labels[rows]).sum() / scores.sum()), rows

    def probability(self, vote: float | None) -> float:
        if vote is None:
            return self.silent
        return 1 / (1 + math.exp(-(self.slope * vote + self.offset)))

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Calibrated probability that a text is toxic, and the ids of its three nearest examples as evidence."""
        vote, rows = self.vote(*unit_vector(term_counts(text, self.terms, self.heads), self.idf))
        return self.probability(vote), [int(x) for x in self.ids[rows[:3]]]


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve from votes to probabilities, by Newton steps with a weak pull towards a plain reading."""
    x = np.column_stack([votes, np.ones(len(votes))])
    prior, w = np.array([6.0, -3.0]), np.array([6.0, -3.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        step = x.T @ (p - labels) + 0.1 * (w - prior)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), step)
    return float(w[0]), float(w[1])


def build_model(terms: dict[str, float], examples: Sequence[tuple[int, int, dict[int, int]]]) -> ToxicityModel:
    """The index over ``examples``, each (id, label, counts by term number); ``terms`` gives each term's idf."""
    idf = np.array(list(terms.values()), np.float64)
    vectors = [unit_vector(counts, idf) for _, _, counts in examples]
    columns: list[list[tuple[int, float]]] = [[] for _ in terms]
    for row, (at, weights) in enumerate(vectors):
        for term, weight in zip(at, weights, strict=True):
            columns[term].append((row, weight))
    blocks = len(examples) // BLOCK + 1
    postings, block_max = [], np.zeros((len(terms), blocks))
    for term, column in enumerate(columns):
        rows, weights = np.array([r for r, _ in column], np.int64), np.array([w for _, w in column])
        postings.append((rows, weights, np.searchsorted(rows, np.arange(blocks + 1) * BLOCK)))
        np.maximum.at(block_max[term], rows // BLOCK, weights)
    labels = np.array([label for _, label, _ in examples], np.float64)
    model = ToxicityModel({t: i for i, t in enumerate(terms)}, word_heads(terms), idf, np.array([e[0] for e in examples], np.int64),
                          labels, postings, block_max)
    votes = [model.vote(*v, leave_out=row)[0] for row, v in enumerate(vectors)]
    voted = np.array([v is not None for v in votes], bool)
    model.silent = float(labels[~voted].sum() / ((~voted).sum() + 1))
    if voted.any():
        model.slope, model.offset = _calibrate(np.array([v for v in votes if v is not None]), labels[voted])
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learns from ``documents`` (doc_id, text) whose id ``labels`` (doc_id, toxic 0 or 1) marks.

    Terms are kept when they are clearly commoner in toxic examples. Labels other than 0 and 1 and unlabelled rows
    are ignored, and of an id's repeated rows one counts; without any toxic example every text scores 0.
    """
    marked = (
        labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id")

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count: dict[str, list[int]] = {}
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                for term in text_terms(text):
                    count.setdefault(term, [0, 0])[label] += 1
            yield pd.DataFrame([(t, *c) for t, c in count.items()], columns=["term", "clean", "toxic"])

    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    surprise = odds / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    chosen = (
        texts.mapInPandas(count_terms, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((odds > LEAST_ODDS) & (surprise > LEAST_SURPRISE))
        .orderBy(F.desc(surprise), "term")
        .select("term", F.log((toxic + clean + 1.0) / (F.col("clean") + F.col("toxic"))).alias("idf")).collect()
    )
    terms = {r["term"]: r["idf"] for r in chosen}
    number, heads = {t: i for i, t in enumerate(terms)}, word_heads(terms)

    @F.udf("map<int,int>")
    def counted(text: str | None) -> dict[int, int]:
        return term_counts(text, number, heads)

    rows = texts.select("doc_id", "toxic", counted("text").alias("counts")).dropDuplicates(["doc_id"]).collect() \
        if terms else []
    return build_model(terms, sorted((r["doc_id"], r["toxic"], r["counts"]) for r in rows))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) and ``evidence`` (ids of the nearest examples) to every row of ``documents``.

    Any earlier columns of these names are replaced. A null or empty text, and one that shares no term with an
    example, scores as such examples do. Repeated rows are each scored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("toxicity double, evidence array<bigint>")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.score(t) for t in batch], columns=["toxicity", "evidence"])

    scored = documents.drop("toxicity", "evidence").withColumn("__toxicity", score("text"))
    return scored.select(*[c for c in scored.columns if c != "__toxicity"], "__toxicity.*")
