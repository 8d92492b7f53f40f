"""Money and score parsing, and exact half-up rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal_text(text: Column) -> Column:
    """The number a JSON value carries, whether sent as a number or as text that is one after trimming.

    ``text`` is the raw JSON value as a string (a JSON number arrives as its literal text). Anything that is not
    a plain decimal number gives null.
    """
    t = F.trim(text)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("decimal(38,18)"))


def checked_amount(value: Column, low: float, high: float | None, low_inclusive: bool = True,
                   scale: int = 2) -> Column:
    """True when ``value`` (a parsed decimal) lies in range and has at most ``scale`` decimals; never null."""
    ok = value.isNotNull() & (F.round(value, scale) == value)
    ok = ok & ((value >= F.lit(low)) if low_inclusive else (value > F.lit(low)))
    if high is not None:
        ok = ok & (value <= F.lit(high))
    return F.coalesce(ok, F.lit(False))


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half up (away from zero) to ``scale`` decimals, computed exactly.

    ``numerator`` is a decimal with at most ``scale`` decimals and ``denominator`` a positive integer. The sum is
    taken in integer units of 10^-scale and divided with integer arithmetic, so there is no double rounding as
    there would be after a decimal division followed by ``round``. Null when the denominator is 0 or null.
    """
    unit = 10 ** scale
    units = (numerator * F.lit(unit)).cast("long")
    q = denominator.cast("long")
    top = F.abs(units) * 2 + q
    bottom = q * 2
    mag = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    signed = F.when(units < 0, -mag).otherwise(mag)
    return F.when(q > 0, signed.cast("decimal(38,0)") / F.lit(unit)).cast(f"decimal(38,{scale})")
