"""Each month's revenue as the books stood at every month's end.

A row of the order and item exports is in the books from the first closing after its ``created_at``,
and is current until the closing at which a newer version of its key is in them. So each version holds
for a span of closings, and a sold line holds where the spans of its item and its order overlap. Only
the closings at which a span begins or ends are kept, so the work grows with the versions and not with
versions times closings; running totals over the months' few closings give the figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import sum_money
from tallyhouse.operators import first_per_group, sort_order
from tallyhouse.plans.models import ITEM_TIEBREAK, ORDER_TIEBREAK, clean_items, clean_orders
from tallyhouse.plans.sales import active_orders, sold_order_items

# Stands before the first closing and after the last one.
_ALWAYS, _NEVER = "DATE '0001-01-01'", "DATE '9999-12-01'"


def _next_closing(time: str) -> Column:
    """The first start of a month after a time."""
    return F.expr(f"CAST(add_months(trunc({time}, 'MM'), 1) AS DATE)")


def _spans(rows: DataFrame, key: str, tiebreak: list[str]) -> DataFrame:
    """The version of each key that is current, with the closings ``since`` (included) and ``until`` (not included).

    Undated rows are in the books from the start, and give way to any dated row.
    """
    entered = rows.withColumn("since", F.coalesce(_next_closing("created_at"), F.expr(_ALWAYS)))
    current = first_per_group(entered, [key, "since"], sort_order(ascending=tiebreak, descending=["created_at"]))
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return current.withColumn("until", F.coalesce(following, F.expr(_NEVER)))


def monthly_revenue_restatements(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per closing and month that had a sold line by then: orders, revenue, and its change since the closing before.

    ``orders`` and ``items`` are raw export rows. A month whose lines have all gone stays, with zeros.
    """
    order_spans = active_orders(clean_orders(_spans(orders, "order_id", ORDER_TIEBREAK), "since", "until"))
    item_spans = sold_order_items(clean_items(_spans(items, "id", ITEM_TIEBREAK), "since", "until"))
    lines = (
        item_spans.select("order_id", "line_revenue", F.col("since").alias("item_since"), F.col("until").alias("item_until"))
        .join(order_spans.where("order_date IS NOT NULL").select("order_id", "order_date", "since", "until"), "order_id")
        .select(
            "order_id", "line_revenue", F.expr("CAST(trunc(order_date, 'MM') AS DATE)").alias("month"),
            F.greatest("since", "item_since").alias("since"), F.least("until", "item_until").alias("until"),
        )
        .where("since < until")
    )
    step = lambda closing, sign: F.struct(F.col(closing).alias("closing"), F.lit(sign).alias("sign"))
    per_order = (
        lines.select("order_id", "month", "line_revenue", F.inline(F.array(step("since", 1), step("until", -1))))
        .where(f"closing < {_NEVER}")
        .groupBy("order_id", "month", "closing")
        .agg(F.sum("sign").alias("lines"), sum_money(F.col("line_revenue") * F.col("sign")).alias("revenue"))
    )
    # An order counts from the closing at which it has a first line to the one at which the last has gone.
    so_far = Window.partitionBy("order_id", "month").orderBy("closing")
    has_lines = (F.sum("lines").over(so_far) > 0).cast("int")
    per_month = (
        per_order.withColumn("counts", has_lines)
        .withColumn("counts", F.col("counts") - F.coalesce(F.lag("counts").over(so_far), F.lit(0)))
        .groupBy("month", "closing")
        .agg(F.sum("counts").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    last = orders.select("created_at").union(items.select("created_at")).agg(_next_closing("max(created_at)")).scalar()
    by_then = Window.partitionBy("month").orderBy("closing")
    # A month's figures hold until the closing before its next change.
    held = F.coalesce(F.add_months(F.lead("closing").over(by_then), -1), F.expr(_NEVER))
    return per_month.select(
        "month",
        F.col("closing").alias("first"),
        held.alias("held"),
        F.sum("orders").over(by_then).alias("order_volume"),
        F.round(F.sum("revenue").over(by_then), 2).cast("double").alias("revenue"),
        F.round("revenue", 2).cast("double").alias("change"),
    ).withColumn("held", F.least("held", last)).select(
        F.explode(F.sequence("first", "held", F.expr("INTERVAL 1 MONTH"))).alias("closing"), "*"
    ).select(
        "closing", "month", "order_volume", "revenue",
        F.when(F.col("closing") == F.col("first"), F.col("change")).otherwise(0.0).alias("revenue_change"),
    )
