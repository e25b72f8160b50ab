"""How each warehouse fact is keyed, tracked and partitioned."""

from __future__ import annotations

from dataclasses import dataclass

from tallyhouse.schemas import REQUIRED
from tallyhouse.warehouse.store import Partitioning, by_month, by_month_within, by_value


@dataclass(frozen=True)
class FactSpec:
    name: str
    keys: list[str]
    cursor: str
    partitioning: Partitioning
    required: list[str] | None = None


# Months of the coupon fact that get partitions of their own; the rest share one.
COUPON_MONTHS = (202101, 202102)

FACTS = {
    "sales": FactSpec("sales", ["check_nm", "check_pos"], "date", by_month("date"), REQUIRED["sales"]),
    "plan": FactSpec("plan", ["date", "region", "matdirec", "distr_chan"], "date", by_month("date"),
                     REQUIRED["plan"]),
    "receipts": FactSpec("receipts", ["billnum"], "day", by_value("month")),
    "coupons": FactSpec("coupons", ["coupon_number"], "coupon_date",
                        by_month_within("coupon_date", *COUPON_MONTHS)),
    "traffic": FactSpec("traffic", ["plant", "date", "time", "frame_id"], "date", by_month("date")),
    "bills_item": FactSpec("bills_item", ["billnum", "billitem"], "calday", by_month("calday"),
                           REQUIRED["bills_item"]),
    "bills_head": FactSpec("bills_head", ["billnum"], "calday", by_month("calday"), REQUIRED["bills_head"]),
}
