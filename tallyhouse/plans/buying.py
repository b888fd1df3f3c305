"""How buyers come to their orders, and what they put into them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money_sum
from tallyhouse.operators.asof import with_last_entry
from tallyhouse.plans.models import Mart
from tallyhouse.plans.sales import active_orders, sold_lines
from tallyhouse.plans.web import product_page, distinct_events

#: Products of one basket that a task pairs with others at a time.
BASKET_BLOCK = 256


def order_last_visit(mart: Mart, events: DataFrame) -> DataFrame:
    """Each active order with its buyer's last web event at or before it: the session and its traffic source.

    Ties go to the greatest event id. Orders without a date or an earlier event keep NULLs; events
    of guests name no buyer and match nothing.
    """
    orders = active_orders(mart.fact_orders).select("order_id", "user_id", F.col("created_at_utc").alias("ordered_at"))
    visits = events.select("user_id", F.col("created_at").alias("visited_at"), "id", "session_id", "traffic_source")
    return with_last_entry(orders, "ordered_at", visits, "visited_at", "user_id", "id", ["session_id", "traffic_source"])


def products_bought_together(mart: Mart, min_orders: int = 5, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` baskets, and how much more often than by chance.

    A basket is the set of products among an order's sold lines. ``lift`` is above 1 where two products meet
    more often than independent ones would. Products in fewer baskets than ``min_orders`` cannot
    be in such a pair, so they are left out before pairs are formed. Large baskets are dealt out in blocks
    of products, and each pair of blocks is paired on its own.
    """
    lines = sold_lines(mart).select("order_id", "product_id").distinct()
    frequent = lines.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    kept = lines.join(frequent, "product_id")
    sizes = kept.groupBy("order_id").agg(F.count("*").alias("n")).where("n > 1").select(
        "order_id", F.ceil(F.col("n") / block).cast("int").alias("blocks")
    )
    dealt = kept.join(sizes, "order_id").select(
        "order_id", "product_id", "orders", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    side = lambda name, a, b: dealt.select(
        "order_id", F.col(a).alias("a"), F.col(b).alias("b"), F.col("product_id").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}")
    )
    pairs = side("a", "own", "other").join(side("b", "other", "own"), ["order_id", "a", "b"]).where("product_a < product_b")
    baskets = lines.agg(F.count_distinct("order_id")).scalar()
    together = F.col("orders_together").cast("double")
    return (
        pairs.groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count("*").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (together * baskets / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def product_views_and_sales(mart: Mart, events: DataFrame) -> DataFrame:
    """Per product seen or sold: its page views and their sessions, units sold, revenue, and units per session."""
    views = (
        distinct_events(events).withColumn("product_id", product_page(whole=True).try_cast("bigint"))
        .where((F.col("event_type") == "product") & F.col("product_id").isNotNull())
        .groupBy("product_id", "session_id").agg(F.count("*").alias("views"))
        .groupBy("product_id").agg(F.sum("views").alias("views"), F.count("*").alias("sessions"))
    )
    sales = sold_lines(mart).groupBy("product_id").agg(F.count("*").alias("units_sold"), money_sum("line_revenue").alias("revenue"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    both = views.join(sales, "product_id", "full").join(mart.dim_products.select("product_id", "product_name"), "product_id", "left")
    counted = both.select("product_id", "product_name", none("views"), none("sessions"), none("units_sold"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    return counted.withColumn("units_per_session", F.when(F.col("sessions") > 0, F.col("units_sold") / F.col("sessions")))
