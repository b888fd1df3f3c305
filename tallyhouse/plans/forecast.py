"""Weekly unit sales per category, with a forecast for each week made from the weeks before it.

A category's forecast is its share of recent sales times the expected sales of all categories. Shares
change slowly, so they are taken from eight weeks; the total changes with the season and has little
chance in it, so it follows the last two weeks and their trend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tallyhouse.plans.models import Mart
from tallyhouse.plans.sales import dated, sales_lines

HISTORY_WEEKS = 8
# The part of a trend that is expected to go on for another week.
TREND_KEPT = 0.6


def weekly_units(mart: Mart) -> DataFrame:
    """Units sold per category and complete week (``week`` is its Monday), zeros included, and the week after them.

    A week is complete if all its days lie between the first and the last day with a sold line. The days of a
    category are added up first, so that everything after is as small as the calendar.
    """
    per_day = dated(sales_lines(mart)).groupBy("category", "order_date").agg(F.count(F.lit(1)).alias("units"))
    per_week = per_day.groupBy("category", F.trunc("order_date", "WEEK").alias("week")).agg(
        F.sum("units").alias("units"), F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )
    everything = Window.partitionBy()
    # One row per category and week, so that a single task can hold them all.
    spanned = per_week.withColumns({
        "first": F.trunc(F.date_add(F.min("first_day").over(everything), 6), "WEEK"),
        "coming": F.trunc(F.date_add(F.max("last_day").over(everything), 1), "WEEK"),
    })
    sold = F.map_from_entries(F.collect_list(F.struct("week", "units")))
    weeks = F.sequence("first", "coming", F.expr("INTERVAL 7 DAYS"))
    return (
        spanned.groupBy("category", "first", "coming").agg(sold.alias("sold"))
        .where("first <= coming")
        .select("category", "first", "coming", "sold", F.explode(weeks).alias("week"))
        .select(
            "category", "week", F.datediff("week", "first").alias("days"),
            F.when(F.col("week") < F.col("coming"), F.coalesce(F.try_element_at("sold", F.col("week")), F.lit(0))).alias("units_sold"),
        )
    )


def weekly_category_forecast(mart: Mart) -> DataFrame:
    """Per category and week, from the ninth complete week to the coming one: units sold and the forecast."""
    weekly = weekly_units(mart)
    in_all = weekly.withColumn("total", F.sum("units_sold").over(Window.partitionBy("week")))
    before = Window.partitionBy("category").orderBy("week")
    recent = before.rowsBetween(-HISTORY_WEEKS, -1)
    share = F.sum("units_sold").over(recent) / F.nullif(F.sum("total").over(recent), F.lit(0))
    return in_all.withColumns({"share": share, "expected": _expected_total(before)}).where(
        F.col("days") >= 7 * HISTORY_WEEKS
    ).select(
        "category", "week", "units_sold", F.coalesce(F.col("share") * F.col("expected"), F.lit(0.0)).alias("forecast")
    )


def _expected_total(before: WindowSpec) -> Column:
    """The coming week's sales of all categories, from the last two weeks.

    Counts of sales vary by chance, with a variance about as large as the counts. What a change exceeds that by
    is a trend and continues, damped; the rest is chance and is averaged out.
    """
    last, earlier = F.lag("total", 1).over(before), F.lag("total", 2).over(before)
    change = last - earlier
    trend = F.greatest(F.lit(0.0), 1 - (last + earlier) / F.nullif(change * change, F.lit(0)))
    return F.greatest(F.lit(0.0), last + change * (TREND_KEPT * trend - (1 - trend) / 2))
