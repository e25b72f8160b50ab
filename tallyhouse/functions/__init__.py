"""Column expressions shared by cleansing, marts and reports (all built-in Spark)."""

from tallyhouse.functions.calendar import (
    day_as_date,
    dotted_to_date,
    hhmmss_to_text,
    in_months,
    month_bounds,
    month_key,
    month_keys,
    months_between,
    yyyymmdd_to_date,
)
from tallyhouse.functions.numbers import (
    cents,
    ratio_2dp,
    text_to_decimal,
    trim_spaces,
    zero_fill,
)

__all__ = [
    "day_as_date",
    "dotted_to_date", "hhmmss_to_text", "in_months", "month_bounds", "month_key", "month_keys", "months_between",
    "yyyymmdd_to_date", "cents", "ratio_2dp", "text_to_decimal", "trim_spaces", "zero_fill",
]
