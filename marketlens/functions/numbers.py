"""Lenient numeric parsing and on-chain unit conversion, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_number(c, default=None) -> Column:
    """Parse text as a double; text that is not a number (``.``, ``n/a``) gives ``default`` (NULL)."""
    parsed = F.expr(f"try_cast({c} as double)") if isinstance(c, str) else c.try_cast("double")
    return parsed if default is None else F.coalesce(parsed, F.lit(default))


def decimal_number(c: Column) -> Column:
    """The double that a JSON number, or text holding a decimal number, stands for; anything else is NULL."""
    return F.when(c.rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"), c.try_cast("double"))


def from_base_units(raw: Column, decimals: Column) -> Column:
    """``raw / 10^decimals`` for an integer amount given as digits, exact before one rounding.

    The decimal point is placed in the digit string and the result parsed once,
    so the double is the correctly rounded value of the exact quotient (no
    precision is lost to a fixed-scale decimal division).
    """
    d = decimals
    digits = F.when(F.length(raw) > d, raw).otherwise(F.lpad(raw, d + 1, "0"))
    n = F.length(digits)
    text = F.concat(F.substring(digits, F.lit(1), n - d), F.lit("."), F.substring(digits, n - d + 1, d))
    # ``substring(s, pos, 0)`` is empty, so d = 0 yields "123." which parses as 123.0.
    return F.when(raw.isNotNull() & d.isNotNull() & (d >= 0), text.try_cast("double"))
