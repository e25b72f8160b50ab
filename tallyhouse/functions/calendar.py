"""Dates, times and month arithmetic.

Parsing relies on ANSI mode: a value that is no valid day or time fails the job
instead of turning into NULL, as a typed load would reject it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def yyyymmdd_to_date(c: Column | str) -> Column:
    """An integer or text day such as 20210105 to a date."""
    return F.to_date(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), "yyyyMMdd")


def day_as_date(df: DataFrame, column: str) -> Column:
    """A day column as a date, whether it is stored as a date or as a ``YYYYMMDD`` number."""
    if isinstance(df.schema[column].dataType, T.DateType):
        return df[column]
    return yyyymmdd_to_date(df[column])


def dotted_to_date(c: Column | str) -> Column:
    """Text ``D.M.YYYY`` with one- or two-digit day and month to a date."""
    return F.to_date(F.col(c) if isinstance(c, str) else c, "d.M.yyyy")


def hhmmss_to_text(c: Column | str) -> Column:
    """Six digits ``HHMMSS`` to the text ``HH:mm:ss`` after checking it is a time of day."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.to_timestamp_ntz(col, F.lit("HHmmss")), "HH:mm:ss")


def month_key(c: Column | str) -> Column:
    """A date to its ``YYYYMM`` integer."""
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col) * 100 + F.month(col)


def _parse_month(year_month: str) -> dt.date:
    year, month = year_month.split("-")
    return dt.date(int(year), int(month), 1)


def month_bounds(year_month: str) -> tuple[dt.date, dt.date]:
    """``YYYY-MM`` to its first day and the first day of the following month."""
    start = _parse_month(year_month)
    nxt = dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, nxt


def month_keys(months: list[str]) -> list[int]:
    """``YYYY-MM`` strings to ``YYYYMM`` integers."""
    return [int(m.replace("-", "")) for m in months]


def months_between(first: str, last: str) -> list[str]:
    """Every ``YYYY-MM`` from ``first`` to ``last`` inclusive."""
    out, cur = [], _parse_month(first)
    end = _parse_month(last)
    while cur <= end:
        out.append(f"{cur.year:04d}-{cur.month:02d}")
        cur = month_bounds(out[-1])[1]
    return out


def in_months(c: Column | str, months: list[str]) -> Column:
    """Keeps dates inside the given months.

    The outer range is stated on the raw column so that Parquet can skip row groups;
    the month-key test then drops any gap between non-adjacent months.
    """
    col = F.col(c) if isinstance(c, str) else c
    first = min(month_bounds(m)[0] for m in months)
    last = max(month_bounds(m)[1] for m in months)
    cond = (col >= F.lit(first)) & (col < F.lit(last))
    keys = month_keys(months)
    if len(keys) != len(months_between(min(months), max(months))):
        cond = cond & month_key(col).isin(keys)
    return cond
