"""Pages and searches of stored lists against plain Python. All names are made up for the tests."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.sql import functions as F

from aulaspark.sources.stored_lists import list_page, search_list, store_list

NAMES = ["Ana", "José", "MARÍA", "de la Cruz", "100%", "a_b", "Ñandú", "aaaa", "Li", ""]


@pytest.fixture(scope="module")
def people(spark, tmp_path_factory):
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choices(NAMES, k=rnd.randint(1, 4)))) for i in range(500)] + [(500, None), (501, "Zoé Quiñónez")]
    path = f"{tmp_path_factory.mktemp('lists')}/people"
    frame = spark.createDataFrame(rows, "id bigint, name string")
    store_list(frame, [F.col("name").asc_nulls_last(), F.col("id")], path, searched=["name"], block_rows=40)
    return path, sorted(rows, key=lambda r: (r[1] is None, (r[1] or "").encode(), r[0]))


@pytest.mark.parametrize("page_no, limit", [(1, 10), (4, 10), (5, 9), (51, 10), (52, 10), (1, 1000), (2, 150)])
def test_page(spark, people, page_no, limit):
    path, rows = people
    start = (page_no - 1) * limit
    want = [(*r, start + n + 1, 502, -(-502 // limit)) for n, r in enumerate(rows[start : start + limit])]
    assert [tuple(r) for r in list_page(spark, path, page_no, limit).collect()] == want


def test_only_needed_blocks_are_read(spark, people, tmp_path):
    """Every other block is made unreadable in a copy of the list."""
    path, rows = people
    rare = next(n for n, r in enumerate(rows) if r[0] == 501)
    reads = {"page": (3, lambda p: list_page(spark, p, 4, 40)),
             "search": (rare // 40, lambda p: search_list(spark, p, "name", "quiñ"))}
    for name, (block, read) in reads.items():
        copy = shutil.copytree(path, tmp_path / name)
        others = [f for f in copy.glob("rows/block=*/*.parquet") if f.parent.name != f"block={block}"]
        assert others
        for file in others:
            file.write_bytes(b"damaged on purpose")
        assert read(str(copy)).count()


@pytest.mark.parametrize("term", ["ana", "AAA", "aaaa a", "é m", "ñan", "0%", "100%", "a_b", "li", "", "cruz de", "nobody"])
def test_search(spark, people, term):
    path, rows = people
    want = [(*r, n + 1) for n, r in enumerate(rows) if r[1] is not None and term.lower() in r[1].lower()]
    assert sorted(map(tuple, search_list(spark, path, "name", term).collect()), key=lambda r: r[2]) == want


def test_empty_list(spark, tmp_path):
    frame = spark.createDataFrame([], "id bigint, name string")
    store_list(frame, [F.col("id")], f"{tmp_path}/none", searched=["name"])
    assert not list_page(spark, f"{tmp_path}/none").count() and not search_list(spark, f"{tmp_path}/none", "name", "ana").count()


def test_page_numbers_are_checked(spark, people):
    with pytest.raises(ValueError):
        list_page(spark, people[0], 0)
