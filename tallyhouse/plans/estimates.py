"""Approximate sales figures for dashboards that accept a small, bounded error.

Distinct counts use HyperLogLog sketches with a standard error under 1%, well inside
a 5% tolerance (see ``tallyhouse.operators.sketches``); quantiles use the
Greenwald-Khanna summary of ``percentile_approx``, whose rank error is
1/accuracy of the group size. Both are mergeable sketches: each task builds a
partial sketch and only the sketches are shuffled, so the cost does not grow
with the number of distinct values per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sketches import approx_distinct_per_group
from tallyhouse.plans.models import Mart
from tallyhouse.plans.sales import dated, sales_lines, sold_lines

QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_daily_order_volume(mart: Mart) -> DataFrame:
    """Per order day with a sold line: estimated distinct orders."""
    lines = dated(sold_lines(mart))
    return approx_distinct_per_group(lines, ["order_date"], "order_id", "approx_order_volume")


def approx_daily_active_buyers(mart: Mart) -> DataFrame:
    """Per order day with a sold line: estimated distinct non-NULL buyers (0 when none)."""
    lines = dated(sold_lines(mart))
    return approx_distinct_per_group(lines, ["order_date"], "user_id", "approx_buyers")


def approx_sale_price_quantiles(mart: Mart) -> DataFrame:
    """Per category: exact line count and approximate 50th, 90th and 99th percentile of line revenue."""
    quantiles = F.percentile_approx("line_revenue", QUANTILES, QUANTILE_ACCURACY)
    per_category = dated(sales_lines(mart)).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), quantiles.alias("q")
    )
    return per_category.select(
        "category",
        "lines",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_products(mart: Mart, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all sold lines, with their share.

    Lines are counted per product with map-side pre-aggregation, and the total is
    the sum of these counts. The shares are exact, which is within any tolerance asked
    of an estimate.
    """
    per_product = sold_lines(mart).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = per_product.agg(F.sum("lines").cast("double").alias("all_lines"))
    share = F.col("lines") / F.col("all_lines")
    return per_product.join(total, share >= min_share).select("product_id", share.alias("approx_share"))
