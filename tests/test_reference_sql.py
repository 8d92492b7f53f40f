"""Every query with reference SQL returns exactly the rows the SQL states, at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from aulaspark import jobs
from aulaspark.plans import reference_sql_names

from compare import duckdb_connection, reference_rows, rows_of

NAMES = reference_sql_names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    got = rows_of(df.collect())
    want = reference_rows(con, name, df.columns)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing} extra {extra}")
