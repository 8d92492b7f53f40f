"""Order-insensitive comparison of Spark results with DuckDB results over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from aulaspark.plans import reference_sql, reference_sql_names
from aulaspark.sources.tables import SCHEMAS


def canonical(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize() + 0))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v).normalize() + 0))
    if isinstance(v, float):
        return ("n", str(decimal.Decimal(round(v, 6)).quantize(decimal.Decimal("0.000001")).normalize() + 0))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return ("m", tuple(sorted((repr(canonical(k)), repr(canonical(x))) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(repr(canonical(x)) for x in v))
    if hasattr(v, "asDict"):
        return ("s", tuple(repr(canonical(x)) for x in v))
    return ("x", str(v))


def rows_of(values) -> list[tuple]:
    return sorted((tuple(repr(canonical(v)) for v in r) for r in values))


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` as a view and every reference query as a view by its name."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    pending = reference_sql_names()
    for _ in range(len(pending) + 1):
        left = []
        for name in pending:
            try:
                con.execute(f"CREATE VIEW {name} AS {reference_sql(name)}")
            except duckdb.Error:
                left.append(name)
        if not left:
            break
        pending = left
    return con


def reference_rows(con: duckdb.DuckDBPyConnection, name: str, columns: list[str]) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    return rows_of(con.execute(f"SELECT {cols} FROM {name}").fetchall())
