"""Full reloads of dimension tables with type, length, required-column and key checks.

The checks run as metrics of the very write that stages the new rows, plus one
grouping for the unique key, so a feed is read once for loading and checking.
A dimension that fails keeps its previous rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import MAX_LENGTH, REQUIRED, UNIQUE_KEYS
from tallyhouse.warehouse.loads import LoadResult, replace_checked
from tallyhouse.warehouse.store import Warehouse


def _rules(name: str, schema: T.StructType) -> dict[str, Column]:
    rules: dict[str, Column] = {}
    for c in REQUIRED.get(name, []):
        rules[f"null_{c}"] = F.col(c).isNull()
    for c, limit in MAX_LENGTH.get(name, {}).items():
        rules[f"long_{c}"] = F.length(c) > limit
    return rules


def load_dimension(wh: Warehouse, name: str, source: DataFrame, schema: T.StructType) -> LoadResult:
    """Replaces dimension ``name`` with ``source`` cast to ``schema`` unless a check fails.

    Numeric columns narrowing to a smaller decimal are checked for overflow.
    """
    rules = _rules(name, schema)
    cast_cols = []
    for f in schema.fields:
        src_type = source.schema[f.name].dataType
        if src_type != f.dataType:
            rules[f"overflow_{f.name}"] = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
            cast_cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cast_cols.append(F.col(f.name))
    keys = UNIQUE_KEYS.get(name)
    if keys:
        dup = source.groupBy(*keys).count().where("count > 1").limit(1).count()
        if dup:
            return LoadResult(name, "failed", rows=wh.count(name))
    checks = {label: F.count_if(rule) for label, rule in rules.items()}
    loaded, found = replace_checked(wh, name, source, checks, lambda found: not any(found[label] for label in checks),
                                    keep=lambda rows: rows.select(*cast_cols))
    if not loaded:
        return LoadResult(name, "failed", rows=wh.count(name))
    return LoadResult(name, "loaded", inserted=found["rows"], rows=found["rows"])
