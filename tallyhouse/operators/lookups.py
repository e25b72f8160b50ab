"""Dictionary lookups that never multiply rows.

A dictionary that may repeat a key is reduced to one row per key first (the smallest
non-NULL attribute wins, which settles duplicates deterministically); one whose keys
are unique by its load checks is joined as it is. Dictionaries whose size is fixed by
the business (regions, channels, shops) are broadcast; a dictionary that grows with
the data is left to Spark's size-based join choice, which broadcasts it only under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides. A reduced
dictionary is stored first: adaptive execution splits a skewed side, such as many rows
with a NULL key, only where both sides come straight from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import checkpointed


def dictionary(dim: DataFrame, keys: list[str], attrs: list[str], fixed_size: bool = False) -> DataFrame:
    """One row per non-NULL key with the smallest non-NULL value of each attribute.

    A fixed-size dictionary is reduced in a single task, which needs no shuffle; a
    growing one is aggregated in parallel.
    """
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    rows = dim.where(cond)
    if fixed_size:
        rows = rows.coalesce(1)
    return rows.groupBy(*keys).agg(*[F.min(a).alias(a) for a in attrs])


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    attrs: dict[str, str],
    default: object = None,
    fixed_size: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Adds ``attrs`` (dictionary column -> output name) to ``df`` by key equality.

    ``on`` maps columns of ``df`` to key columns of ``dim``. A miss, a NULL key or a
    NULL attribute gives ``default``. The row count of ``df`` is kept. ``unique``
    states that ``dim`` has one row per key (a checked dimension or a feed that
    guarantees it), which saves reducing it first.
    """
    dim_keys = list(on.values())
    d = dim.select(*dim_keys, *attrs) if unique else dictionary(dim, dim_keys, list(attrs), fixed_size)
    renamed = d.select(
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(dim_keys)],
        *[F.col(a).alias(out) for a, out in attrs.items()],
    )
    if fixed_size:
        renamed = F.broadcast(renamed)
    elif not unique:
        renamed = checkpointed(renamed)
    cond = None
    for i, left in enumerate(on):
        c = df[left] == renamed[f"__key{i}"]
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, "left").drop(*[f"__key{i}" for i in range(len(dim_keys))])
    if default is not None:
        out = out.withColumns({name: F.coalesce(F.col(name), F.lit(default)) for name in attrs.values()})
    return out
