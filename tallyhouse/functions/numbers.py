"""Decimal parsing and exactly rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strips spaces (not tabs) from both ends."""
    return F.trim(_c(c))


def text_to_decimal(c: Column | str, precision: int = 15, scale: int = 2) -> Column:
    """Decimal text, padded with spaces, to ``decimal(precision, scale)``.

    Extra digits round half away from zero; text that is no number, or a value that
    overflows the type, fails the job (ANSI cast).
    """
    return trim_spaces(c).cast(T.DecimalType(precision, scale))


def zero_fill(c: Column | str, zero: Column | int | float = 0) -> Column:
    """A missing measure becomes zero."""
    return F.coalesce(_c(c), zero if isinstance(zero, Column) else F.lit(zero))


def _floor_div(x: Column, y: Column) -> Column:
    """``floor(x / y)`` for whole, non-negative ``x`` and positive ``y``, exactly.

    The decimal quotient is rounded to a few places, so its floor can be one too
    high or too low; two integer comparisons put it right.
    """
    q0 = F.floor(x / y).cast("decimal(38,0)")
    q1 = F.when(q0 * y > x, q0 - 1).otherwise(q0)
    return F.when((q1 + 1) * y <= x, q1 + 1).otherwise(q1)


def ratio_2dp(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to two places.

    Both sides must be whole numbers (scale amounts to cents first). The rounding is
    done in integer arithmetic, ``floor((200|a| + |b|) / 2|b|)`` hundredths, so there is
    no double rounding. NULL when the denominator is 0 or either side is NULL.
    """
    a = numerator.cast("decimal(38,0)")
    b = denominator.cast("decimal(38,0)")
    q = _floor_div(F.abs(a) * 200 + F.abs(b), F.abs(b) * 2)
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    value = (signed.cast("decimal(20,0)") / F.lit(100)).cast(T.DecimalType(17, 2))
    return F.when(b != 0, value)


def cents(c: Column | str) -> Column:
    """A two-place amount as a whole number of cents."""
    return (_c(c) * 100).cast("decimal(38,0)")
