"""Pieces of the DuckDB reference queries that state what the reports compute.

The reference queries run over the raw feed tables registered as views under their
own names; the tests compare each job with its query.
"""

from __future__ import annotations


def ratio_sql(a: str, b: str) -> str:
    """``a / b`` rounded half away from zero to two places, NULL when ``b`` is 0.

    Integer arithmetic keeps the rounding exact: ``floor((200|a| + |b|) / 2|b|)``
    hundredths with the sign of ``a / b``.
    """
    aa = f"CAST(({a}) AS HUGEINT)"
    bb = f"CAST(({b}) AS HUGEINT)"
    return (f"CASE WHEN {bb} = 0 THEN NULL ELSE CAST(CAST(sign({aa}) * sign({bb}) * "
            f"((200 * abs({aa}) + abs({bb})) // (2 * abs({bb}))) AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(17,2)) END")


def day_sql(c: str) -> str:
    """A ``YYYYMMDD`` integer as a date."""
    return f"CAST(strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE)"


def dotted_sql(c: str) -> str:
    """``D.M.YYYY`` text as a date."""
    return f"CAST(strptime({c}, '%d.%m.%Y') AS DATE)"


def dec_sql(c: str, p: int = 15, s: int = 2) -> str:
    """Space-trimmed decimal text as ``DECIMAL(p, s)``."""
    return f"CAST(trim({c}, ' ') AS DECIMAL({p},{s}))"
