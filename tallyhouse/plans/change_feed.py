"""The mart rows that a refresh added, removed or changed, for copies that follow the mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import changed_rows
from tallyhouse.plans.models import Mart

# Each mart table and its key.
KEYS = {
    "dim_users": "user_id",
    "dim_products": "product_id",
    "dim_distribution_centers": "distribution_center_id",
    "fact_orders": "order_id",
    "fact_order_items": "order_item_id",
}


def mart_changes(previous: Mart, current: Mart) -> DataFrame:
    """One row per mart row that differs between two states: ``table_name``, ``key_value``, ``change``, ``changed_columns``."""
    changes = [
        changed_rows(getattr(previous, table), getattr(current, table), key).select(F.lit(table).alias("table_name"), "*")
        for table, key in KEYS.items()
    ]
    return reduce(DataFrame.unionByName, changes)
