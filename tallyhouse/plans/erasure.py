"""Erase customers who ask for it from the stored tables, while the sales figures stay as they are.

What describes a person or what they did on the site is deleted. Orders and items are kept for the books,
without the person. Staging and mart are both cleaned, so running the transforms again brings nobody back;
staging the exports again would, until the shop has erased them there too.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.sources.catalog import Warehouse, drop_replaced, replace_table

log = logging.getLogger(__name__)

# Tables whose rows go, by the column that names the person.
DELETED = {"users": "id", "events": "user_id", "dim_users": "user_id"}
# Tables whose rows stay, by the columns that are emptied; the first names the person.
EMPTIED = {
    "orders": ["user_id", "gender"],
    "order_items": ["user_id"],
    "fact_orders": ["user_id"],
    "fact_order_items": ["user_id"],
}
_STAGED = {"users", "orders", "order_items", "events"}
_ASKED = "__asked"


def _erased(rows: DataFrame, table: str, requests: DataFrame) -> tuple[DataFrame, Observation]:
    """A table's rows without the people in ``requests``, and the rows concerned, counted as they are written."""
    key = DELETED.get(table) or EMPTIED[table][0]
    asked = requests.select(F.col("user_id").alias(_ASKED)).where(f"{_ASKED} IS NOT NULL").distinct()
    concerned = Observation()
    marked = rows.join(asked, rows[key] == asked[_ASKED], "left").observe(concerned, F.count(_ASKED).alias("rows"))
    if table in DELETED:
        return marked.where(f"{_ASKED} IS NULL").drop(_ASKED), concerned
    kept = {c: F.when(F.col(_ASKED).isNull(), F.col(c)) for c in EMPTIED[table] if c in rows.columns}
    return marked.withColumns(kept).drop(_ASKED), concerned


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the users whose ``user_id`` is in ``requests``; rows deleted, changed and left per table.

    ``requests`` must not be read from these tables, whose earlier rows go one table after the other.
    Each table is replaced as a whole and its earlier rows are deleted from storage. Earlier rows written by
    other processes are not this library's to delete; a warning names their folders. Erasing the same
    users again deletes and changes nothing.
    """
    found = []
    for table in ["users", "orders", "order_items", "events", "dim_users", "fact_orders", "fact_order_items"]:
        name = warehouse.staging_name(table) if table in _STAGED else warehouse.mart_name(table)
        kept, concerned = _erased(warehouse.spark.table(name), table, requests)
        buckets = warehouse.fact_buckets if table.startswith("fact_") else 0
        left = replace_table(kept, name, "order_id" if buckets else None, buckets or None)
        if others := drop_replaced(warehouse.spark, name):
            log.warning("earlier rows of %s remain in %s", table, ", ".join(others))
        rows = int(concerned.get["rows"])
        found.append((table, rows, 0, left) if table in DELETED else (table, 0, rows, left))
    return warehouse.spark.createDataFrame(found, "table_name string, rows_deleted bigint, rows_changed bigint, rows_left bigint")
