"""How long buyers wait for their items, per distribution center.

Percentiles are exact. Items are counted per whole hour of waiting first, so that finding a percentile
takes a row per hour and center, however many items there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.times import seconds_since_1970
from tallyhouse.operators import join_dimension, keep_latest
from tallyhouse.plans.models import ITEM_TIEBREAK, Mart
from tallyhouse.sources.exports import RAW_SCHEMAS

# The item columns that the models consume, and the times of shipping and delivery.
TIMED_ITEMS = T.StructType(
    [*RAW_SCHEMAS["order_items"].fields, *(T.StructField(c, T.TimestampNTZType()) for c in ("shipped_at", "delivered_at"))]
)


def _hours(since: str, until: str) -> Column:
    return F.floor((seconds_since_1970(until) - seconds_since_1970(since)) / 3600).cast("bigint")


def fulfilment_times(items: DataFrame, orders: DataFrame, mart: Mart) -> DataFrame:
    """Per distribution center: units shipped and delivered, with the median and 90th percentile of hours waited.

    ``items`` (with the columns of ``TIMED_ITEMS``) and ``orders`` are raw exports. Hours run from an
    order's first recorded time and are rounded down. A percentile is the smallest waiting time that
    at least that share of the units don't exceed. Cancelled and returned units count too.
    """
    units = keep_latest(items, "id", "created_at", [*ITEM_TIEBREAK, "shipped_at", "delivered_at"])
    ordered = orders.groupBy("order_id").agg(F.min("created_at").alias("ordered_at"))
    centers = mart.dim_products.select("product_id", "distribution_center_id")
    waits = F.inline(F.array(
        F.struct(F.lit("ship").alias("wait"), _hours("ordered_at", "shipped_at").alias("hours")),
        F.struct(F.lit("deliver").alias("wait"), _hours("ordered_at", "delivered_at").alias("hours")),
    ))
    per_hour = (
        join_dimension(units.join(ordered, "order_id"), centers, "product_id")
        .select("distribution_center_id", waits)
        .groupBy("distribution_center_id", "wait", "hours").agg(F.count("*").alias("n"))
    )
    known = F.when(F.col("hours").isNotNull(), F.col("n")).otherwise(0)
    group = Window.partitionBy("distribution_center_id", "wait")
    per_hour = per_hour.withColumn("all", F.sum(known).over(group)).withColumn("upto", F.sum(known).over(group.orderBy("hours")))
    of = lambda wait, value: F.when((F.col("wait") == wait) & F.col("hours").isNotNull(), value)
    share = lambda wait, percent: F.min(of(wait, F.when(100 * F.col("upto") >= percent * F.col("all"), F.col("hours"))))
    totals = per_hour.groupBy("distribution_center_id").agg(
        F.coalesce(F.sum(of("ship", F.col("n"))), F.lit(0)).alias("shipped_units"),
        share("ship", 50).alias("median_hours_to_ship"), share("ship", 90).alias("p90_hours_to_ship"),
        F.coalesce(F.sum(of("deliver", F.col("n"))), F.lit(0)).alias("delivered_units"),
        share("deliver", 50).alias("median_hours_to_deliver"), share("deliver", 90).alias("p90_hours_to_deliver"),
    )
    names = mart.dim_distribution_centers.select("distribution_center_id", "center_name")
    named = join_dimension(totals, names, "distribution_center_id")
    return named.select("distribution_center_id", "center_name", *(c for c in totals.columns if c != "distribution_center_id"))
