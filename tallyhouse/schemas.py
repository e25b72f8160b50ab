"""Declared schemas of feeds, warehouse tables and outputs.

Nothing is inferred from data: every read names its schema, and loads bind columns
by position to these declarations.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
MONEY = T.DecimalType(17, 2)
AMOUNT = T.DecimalType(15, 2)
PRICE = T.DecimalType(10, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw feeds, as the loads receive them.
FEEDS: dict[str, T.StructType] = {
    "pos_sales": struct(("date", D), ("region", S), ("material", S), ("distr_chan", S),
                        ("quantity", I), ("check_nm", S), ("check_pos", S)),
    "plans": struct(("date", D), ("region", S), ("matdirec", S), ("quantity", I), ("distr_chan", S)),
    "products": struct(("material", S), ("asgrp", S), ("brand", S), ("matcateg", S),
                       ("matdirec", S), ("txt", S)),
    "prices": struct(("material", S), ("region", S), ("distr_chan", S), ("price", S)),
    "region_names": struct(("region", S), ("txt", S)),
    "channels": struct(("distr_chan", S), ("txtsh", S)),
    "receipt_lines": struct(("receipt_item", S), ("billnum", L), ("billitem", I), ("material", L),
                            ("store", S), ("day", I), ("month", I), ("netval_with_vat", MONEY),
                            ("qty", I), ("netval", S), ("tax", S), ("check_count", I)),
    "bill_items": struct(("billnum", L), ("billitem", L), ("material", L), ("qty", L),
                         ("netval", MONEY), ("tax", MONEY), ("rpa_sat", MONEY), ("calday", D)),
    "coupons": struct(("store_code", S), ("coupon_date", I), ("coupon_number", S),
                      ("promo_id", S), ("product", S), ("receipt_id", S)),
    "promos": struct(("promo_id", S), ("promo_name", S), ("promo_type", S), ("product", S),
                     ("discount_value", S)),
    "shops": struct(("store_code", S), ("store_name", S)),
    "traffic_frames": struct(("plant", S), ("date", S), ("time", S), ("frame_id", S), ("quantity", I)),
}

# Staged traffic keeps its day and time as text under their own names.
STG_TRAFFIC = struct(("plant", S), ("date_str", S), ("time_str", S), ("frame_id", S), ("quantity", I))

# Cleansed (typed) tables.
PREP = {
    "prep_receipts": struct(("receipt_item", S), ("billnum", L), ("billitem", I), ("material", L),
                            ("store", S), ("day", D), ("month", I), ("netval_with_vat", MONEY),
                            ("qty", I), ("netval", MONEY), ("tax", MONEY), ("check_count", I)),
    "prep_coupons": struct(("store_code", S), ("coupon_date", D), ("coupon_number", S),
                           ("promo_id", S), ("product", S), ("receipt_id", S)),
    "prep_promos": struct(("promo_id", S), ("promo_name", S), ("promo_type", S), ("product", S),
                          ("discount_value", AMOUNT)),
    "prep_prices": struct(("material", S), ("region", S), ("distr_chan", S), ("price", AMOUNT)),
    "prep_traffic": struct(("plant", S), ("date", D), ("time", S), ("frame_id", S), ("quantity", I)),
}

BILL_HEADS = struct(("billnum", L), ("plant", S), ("calday", D))

# Dimension tables as the warehouse holds them; price narrows to decimal(10,2).
DIMENSIONS = {
    "channel": FEEDS["channels"],
    "price": struct(("material", S), ("region", S), ("distr_chan", S), ("price", PRICE)),
    "product": FEEDS["products"],
    "promos": PREP["prep_promos"],
    "region": FEEDS["region_names"],
    "stores": FEEDS["shops"],
}

# Column rules of the warehouse: required columns, text lengths and unique keys.
REQUIRED = {
    "sales": ["check_nm", "check_pos"],
    "plan": ["date", "region", "matdirec", "distr_chan"],
    "product": ["material"],
    "price": ["material", "region", "distr_chan"],
    "region": ["region", "txt"],
    "channel": ["distr_chan", "txtsh"],
    "bills_item": ["billnum", "billitem"],
    "bills_head": ["billnum"],
}
MAX_LENGTH = {
    "product": {"material": 20, "asgrp": 20, "brand": 20, "matcateg": 10, "matdirec": 10, "txt": 500},
    "region": {"region": 20, "txt": 100},
    "channel": {"distr_chan": 100, "txtsh": 10},
    "price": {"material": 20, "region": 20, "distr_chan": 100},
    "sales": {"region": 20, "material": 20, "distr_chan": 100, "check_nm": 100, "check_pos": 100},
    "plan": {"region": 20, "matdirec": 20, "distr_chan": 100},
    "traffic": {"plant": 4, "frame_id": 10},
    "bills_head": {"plant": 4},
}
UNIQUE_KEYS = {"product": ["material"], "region": ["region"], "channel": ["distr_chan"]}

# Load-state rows, one per loaded table and run.
LOAD_CURSORS = struct(("table_name", S), ("last_load_date", T.TimestampNTZType()),
                      ("last_load_value", S), ("rows_loaded", L), ("status", S),
                      ("updated_at", T.TimestampNTZType()))
