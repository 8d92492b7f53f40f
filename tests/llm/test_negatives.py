"""Hard negatives against a plain version that scores all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulaspark.llm import negatives

ROWS = "vec_id bigint, embedding array<double>, label int, size string"


@pytest.mark.parametrize("dimensions, digits", [(1, 4), (2, 3), (3, 2), (4, 2)])
def test_the_curve_goes_from_cell_to_neighbouring_cell(dimensions, digits):
    cells = np.array(list(itertools.product(range(1 << digits), repeat=dimensions)))
    places = negatives.hilbert_places(cells, digits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def _mined(rows: list[tuple], anchors: list[int]) -> list[tuple]:
    out = []
    for a in anchors:
        mine, label = next((v, l) for i, v, l in rows if i == a)
        scored = sorted((-sum(x * y for x, y in zip(mine, v)), i, l) for i, v, l in rows if i != a and len(v) == len(mine))
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fits = [(i, -t) for t, i, l in scored if l != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out += [(a, p, n + 1, i, -s, t) for n, (i, t) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("block, anchors", [(4096, 8192), (40, 7)])
def test_hard_negatives(spark, monkeypatch, block, anchors):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "TASK_ANCHORS", anchors)
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(6, 10))
    rows = [(i, [float(x) for x in (centres[i % 6] + rnd.normal(size=10)).round(1)], int(rnd.integers(4))) for i in range(400)]
    rows += [(1000 + i, rows[20][1], i % 2) for i in range(60)]  # copies: equal scores
    rows += [(2000 + i, [float(i), 1.0], i % 2) for i in range(12)] + [(50 * 60, [1.0], 1), (7, rows[9][1], 2)]
    rows += [(3050 + i, [2.0**18 * i, -3.0, 2.0**19], i % 2) for i in range(6)]
    odd = [(50 * 70, None, 1), (1, [], 1), (2, [None] * 10, 1), (3, [float("nan")] * 10, 1), (4, rows[4][1], None),
           (None, rows[4][1], 1), (5, [float("inf")] * 10, 1)]
    whole = negatives.whole_vectors(spark.createDataFrame([(*r, "x") for r in rows + odd], ROWS))
    out = negatives.hard_negatives(whole, F.col("vec_id") % 50 == 0)
    plain = [(i, [int(np.floor(256 * x)) for x in v], l) for i, v, l in rows]
    want = _mined(plain, [i for i, _, _ in rows if i % 50 == 0])
    assert sorted(map(tuple, out.collect())) == want and len(want) > 100


def test_scores_beyond_a_long():
    a = np.array([[1 << 62, 1 << 62], [3, -(1 << 62)]])
    assert negatives.inner_products(a, a).tolist() == [[(1 << 63) - 1, -(1 << 63)], [-(1 << 63), (1 << 63) - 1]]


def test_no_vectors(spark):
    whole = negatives.whole_vectors(spark.createDataFrame([], ROWS))
    assert not negatives.hard_negatives(whole, F.col("vec_id") % 50 == 0).count()
