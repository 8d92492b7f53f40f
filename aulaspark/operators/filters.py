"""Optional filters, as the list endpoints take them: each supplied argument adds one condition.

A filter argument is absent when it is None or empty text; 0 is a value like any other. Filters that fall on base
table columns reach the Parquet scan through Catalyst's predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulaspark.functions.text import any_contains


def given(value) -> bool:
    """Whether a filter argument was supplied."""
    return value is not None and not (isinstance(value, str) and value == "")


def where_equal(df: DataFrame, **values) -> DataFrame:
    """Keeps rows whose columns equal every supplied value (columns named by the keyword)."""
    for column, value in values.items():
        if given(value):
            df = df.where(F.col(column) == F.lit(value))
    return df


def where_key(df: DataFrame, value, code_column: str, id_column: str, by_id: bool = False) -> DataFrame:
    """Matches a business code, or the numeric id when ``by_id`` is set."""
    if not given(value):
        return df
    return df.where(F.col(id_column) == F.lit(int(value))) if by_id else df.where(F.col(code_column) == F.lit(value))


def where_text(df: DataFrame, term: str | None, *columns: str) -> DataFrame:
    """Keeps rows where any of ``columns`` contains ``term`` (literal, case ignored)."""
    return df.where(any_contains(list(columns), term)) if given(term) else df


def where_sign(df: DataFrame, column: str, flag: str | None) -> DataFrame:
    """'Y' keeps values of at least 0, 'N' keeps negative values, anything else keeps all."""
    c: Column = F.col(column)
    if flag == "Y":
        return df.where(c >= 0)
    if flag == "N":
        return df.where(c < 0)
    return df


def where_between(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Inclusive range; either end may be open."""
    if given(low):
        df = df.where(F.col(column) >= F.lit(low))
    if given(high):
        df = df.where(F.col(column) <= F.lit(high))
    return df
