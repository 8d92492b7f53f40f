"""The school's reports and batch jobs, each a function from a ``School`` to a DataFrame."""

import os
import re

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """DuckDB SQL that states what query ``name`` returns over the same tables, where it can be stated."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def _dependencies(sql: str, names: list[str]) -> list[str]:
    used = set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql, flags=re.IGNORECASE))
    return [n for n in names if n in used]


def standalone_reference_sql(name: str) -> str | None:
    """``reference_sql(name)`` with the other reference queries it reads inlined as common table expressions."""
    names = reference_sql_names()
    sql = reference_sql(name)
    if sql is None:
        return None
    order: list[str] = []

    def visit(n: str, seen: tuple[str, ...]) -> None:
        for dep in _dependencies(reference_sql(n) or "", names):
            if dep != n and dep not in seen and dep not in order:
                visit(dep, seen + (n,))
                order.append(dep)

    visit(name, ())
    if not order:
        return sql
    ctes = ",\n".join(f"{d} AS (\n{reference_sql(d)}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
