"""Export of the item fact as files partitioned by order date.

Downstream tools that read one day at a time get one folder per order date
(``order_date=YYYY-MM-DD``; items of undated orders go to the folder Spark
names for NULL). Rows are range-partitioned on (order_date, order_item_id)
before the write, so each task writes a contiguous run of days and a busy day
is split across several tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import money_sum
from tallyhouse.plans.models import Mart
from tallyhouse.sources.catalog import replace_table


def items_with_order_date(mart: Mart) -> DataFrame:
    """Every item fact row with the order_date of its order."""
    dates = mart.fact_orders.select("order_id", "order_date")
    return mart.fact_order_items.join(dates, on="order_id", how="left").select(
        *mart.fact_order_items.columns, "order_date"
    )


def export_items_by_date(spark: SparkSession, mart: Mart, table_name: str) -> DataFrame:
    """Replace ``table_name`` with the dated items, one folder per order date.

    The overwrite replaces the whole table, so no folder of an earlier run is
    left behind. Returns one row per folder: order_date, rows and revenue.
    """
    dated_items = items_with_order_date(mart).repartitionByRange("order_date", "order_item_id")
    replace_table(dated_items, table_name, partition_by="order_date")
    return export_summary(spark.table(table_name))


def export_summary(exported: DataFrame) -> DataFrame:
    """Rows and revenue per order_date folder of an exported item table."""
    return exported.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("rows"), money_sum("line_revenue").alias("revenue")
    )
