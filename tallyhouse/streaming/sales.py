"""The mart and its daily metrics, kept current from streams of raw order, item and user rows.

The streams keep the winning raw row per order, item and user (``tallyhouse.streaming.state``). The facts
and metrics are computed from these rows with the same functions that build the mart from whole exports,
so they always equal a full rebuild over the rows received so far: a later version replaces an earlier
one, a late stale row changes nothing, and an item waits until its order arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import keep_with_parent
from tallyhouse.operators.changes import changed_rows
from tallyhouse.plans import models
from tallyhouse.plans.models import Mart
from tallyhouse.sources.catalog import reopen, replace_table
from tallyhouse.sources.exports import RAW_SCHEMAS
from tallyhouse.streaming.state import LatestRows

# Each streamed export: its key and the columns that break ties between versions.
STREAMED = {
    "orders": ("order_id", models.ORDER_TIEBREAK),
    "order_items": ("id", models.ITEM_TIEBREAK),
    "users": ("id", models.USER_TIEBREAK),
}


def read_stream(spark: SparkSession, name: str, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw rows of export ``name`` from Parquet files arriving in ``folder``."""
    return spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


class StreamedMart:
    """Orders, items and users as streams have left them; state lies in folders of their own below ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.latest = {
            name: LatestRows(spark, f"{location}/{name}", RAW_SCHEMAS[name], key, "created_at", ties)
            for name, (key, ties) in STREAMED.items()
        }

    def follow(self, **arriving: DataFrame) -> None:
        """Take in all rows that have arrived on the given streams (``orders``, ``order_items``, ``users``)."""
        for query in [self.latest[name].start(stream) for name, stream in arriving.items()]:
            query.awaitTermination()

    def fact_orders(self) -> DataFrame:
        return models.clean_orders(self.latest["orders"].rows())

    def fact_order_items(self) -> DataFrame:
        """Current items whose order has arrived."""
        return models.clean_items(keep_with_parent(self.latest["order_items"].rows(), self.latest["orders"].rows(), "order_id"))

    def dim_users(self) -> DataFrame:
        return models.clean_users(self.latest["users"].rows())

    def mart(self, products: DataFrame) -> Mart:
        """The streamed facts with a product dimension, for any of the sales metrics."""
        return Mart(
            dim_users=self.dim_users, dim_products=products, fact_orders=self.fact_orders, fact_order_items=self.fact_order_items,
            current_items=lambda: models.clean_items(self.latest["order_items"].rows()),
        )


def publish_days(metric: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` by a metric with one row per ``order_date``; the days that were added, removed or changed."""
    spark = metric.sparkSession
    before = spark.table(table) if reopen(spark, table) else spark.createDataFrame([], metric.schema)
    replace_table(metric, table)
    return changed_rows(before, spark.table(table), "order_date").withColumnRenamed("key_value", "order_date")
