"""Text expressions: display names and literal, case-insensitive search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(given: str | Column = "given_names", surnames: str | Column = "surnames") -> Column:
    """Given names, one space and surnames exactly as stored; null when either part is null."""
    return F.concat(_col(given), F.lit(" "), _col(surnames))


def contains_text(column: str | Column, term: str) -> Column:
    """True when ``column`` contains ``term`` as a literal substring, ignoring case.

    Both sides are lower-cased; accents and blanks count as written and ``%``, ``_`` and ``[`` are ordinary
    characters (this is a substring test, not a LIKE pattern). A null column never matches.
    """
    return F.lower(_col(column)).contains(F.lit(term.lower()))


def any_contains(columns: list[str | Column], term: str) -> Column:
    """True when any of ``columns`` contains ``term`` (see ``contains_text``); null columns are skipped."""
    tests = [F.coalesce(contains_text(c, term), F.lit(False)) for c in columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def empty_to_null(column: str | Column) -> Column:
    """Text of length 0 becomes null; any other text, blanks included, stays as sent."""
    c = _col(column)
    return F.when(F.length(c) == 0, F.lit(None).cast("string")).otherwise(c)
