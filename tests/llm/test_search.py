"""Ranked search against a plain version that scores every document for every item. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from aulaspark.llm import search

DOCS, ITEMS = "doc_id bigint, text string, score string", "item_id bigint, text string, rank int"


def _terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(key, Counter(_terms(text))) for key, text in docs if _terms(text)]
    n, words = len(held), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for key, c in held:
            m = 25 + 75 * c.total() * n // words
            scores.append((sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (
                10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text)), key))
        best = sorted((-s, key is None, key) for s, key in scores if s)[:k]
        out += [(item, rank + 1, key, -s) for rank, (s, _, key) in enumerate(best)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "中文", "Über"]
    text = lambda: rnd.choice(" ,\n").join(rnd.choices(words, [1 / (i + 1) for i in range(63)], k=rnd.randint(1, 40)))
    odd = [(900, None), (901, ""), (902, " .\n"), (903, "W1 w1,W1"), (None, "w1 w2"), (904, "w5 " * 20_000), (None, "é")]
    made = [(i, text()) for i in range(400)]
    return [*odd, *made, made[3], made[3], *((1000 + i, made[5][1]) for i in range(30))]


@pytest.mark.parametrize("block, shard, owners", [(1024, 2048, 4), (2, 16, 3), (1024, 16, 1)])
def test_best_documents(spark, monkeypatch, docs, block, shard, owners):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    items = [(1, "w1 W2 w50 w50"), (2, docs[12][1]), (3, "nowhere"), (4, ""), (5, None), (6, "Über é; 中文 w0"), (7, docs[9][1])]
    out = search.rank_documents(spark.createDataFrame([(*d, "x") for d in docs], DOCS),
                                spark.createDataFrame([(*i, 0) for i in [*items, items[0], (None, "w1")]], ITEMS), 10, owners)
    assert sorted(map(tuple, out.collect()), key=str) == _ranked(docs, items, 10)


def test_no_documents_or_items(spark, docs):
    some = spark.createDataFrame([(*d, "x") for d in docs[:20]], DOCS)
    items = spark.createDataFrame([(1, "w1", 0)], ITEMS)
    assert not search.rank_documents(some.limit(0), items).count()
    assert not search.rank_documents(some, items.limit(0)).count()
