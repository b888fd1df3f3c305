"""A refresh that sets failing rows aside, and publishes the new mart only once every check passes.

The new mart tables are written next to the published ones and checked there. Publishing renames folders
and writes no row again. A run that fails or stops before that leaves the published mart as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans import models, warehouse
from tallyhouse.plans.models import Mart
from tallyhouse.plans.quality import enforce, quality_report
from tallyhouse.sources.catalog import Warehouse, drop_prepared, prepare_table, publish_prepared, replace_table, source_stamp

SET_ASIDE = "rows_set_aside"


def judged_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The latest version of each item with the ``reason`` for which it is set aside, NULL for good ones.

    Both tables are raw export rows. An order is set aside itself if none of its versions has a date.
    """
    parents = orders.groupBy("order_id").agg(F.max("created_at").isNull().alias("undated"))
    reason = F.when(F.col("undated").isNull(), "order missing").when(F.col("undated"), "order set aside")
    return models.latest_items(items).join(parents, "order_id", "left").withColumn("reason", reason).drop("undated")


def rows_set_aside(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order and item that the mart leaves out: ``table_name``, ``key_value`` and ``reason``."""
    undated = orders.groupBy(F.col("order_id").alias("key_value")).agg(F.max("created_at").alias("dated")).where("dated IS NULL").select(
        F.lit("fact_orders").alias("table_name"), "key_value", F.lit("order without date").alias("reason")
    )
    return undated.unionByName(
        judged_items(items, orders).where("reason IS NOT NULL")
        .select(F.lit("fact_order_items").alias("table_name"), F.col("id").alias("key_value"), "reason")
    )


def refresh_with_quarantine(wh: Warehouse, export_dir: str, fmt: str = "csv", csv_multiline: bool = True) -> DataFrame:
    """Stage the exports, list failing rows in the staging table ``rows_set_aside`` and publish the rest; that list.

    Raises ``QualityCheckError``, with the published mart unchanged, where a check still fails.
    """
    warehouse.stage_all_sources(wh, export_dir, fmt, csv_multiline)
    spark, stamp = wh.spark, source_stamp(export_dir)
    orders, items = warehouse.staged(wh, "orders"), warehouse.staged(wh, "order_items")
    replace_table(rows_set_aside(items, orders), wh.staging_name(SET_ASIDE), stamp=stamp)
    coming = {
        "dim_users": models.dim_users(warehouse.staged(wh, "users")),
        "dim_products": models.dim_products(warehouse.staged(wh, "products")),
        "dim_distribution_centers": models.dim_distribution_centers(warehouse.staged(wh, "distribution_centers")),
        "fact_orders": models.fact_orders(orders).where("order_date IS NOT NULL"),
        "fact_order_items": models.clean_items(judged_items(items, orders).where("reason IS NULL")),
    }
    prepared = {}
    try:
        for name, rows in coming.items():
            prepared[name] = prepare_table(rows, wh.mart_name(name), stamp)
        enforce(quality_report(Mart(**{name: spark.read.parquet(folder) for name, folder in prepared.items()})).collect())
    except Exception:
        for folder in prepared.values():
            drop_prepared(spark, folder)
        raise
    for name, folder in prepared.items():
        publish_prepared(spark, wh.mart_name(name), folder)
    warehouse.publish_metric_views(wh)
    return wh.staging(SET_ASIDE)
