"""Gross margins and stock levels on hand-worked rows, all made up for the test."""

import datetime as dt

from tallyhouse.plans import analytics, inventory
from tallyhouse.plans.models import Mart


def test_margin_counts_missing_products_and_costs_as_zero(spark):
    mart = Mart(
        dim_products=spark.createDataFrame([(1, "Ash", 4.0), (2, "Ash", 0.0), (3, "Elm", 9.0)], "product_id long, brand string, cost double"),
        fact_orders=spark.createDataFrame(
            [(1, 5, None, "complete"), (2, 5, None, "cancelled")], "order_id long, user_id long, order_date date, order_status string"
        ),
        fact_order_items=spark.createDataFrame(
            [(1, 1, 1, 10.0, "complete"), (2, 1, 1, 6.0, "shipped"), (3, 1, 2, 4.0, "complete"), (4, 1, 3, 0.0, "complete"),
             (5, 1, 77, 8.0, "complete"), (6, 1, 1, 50.0, "returned"), (7, 2, 1, 50.0, "complete")],
            "order_item_id long, order_id long, product_id long, line_revenue double, item_status string",
        ),
    )
    assert {tuple(r) for r in analytics.brand_gross_margin(mart).collect()} == {
        ("Ash", 3, 20.0, 8.0, 12.0, 0.6, 1), ("Elm", 1, 0.0, 9.0, -9.0, None, 0), (None, 1, 8.0, 0.0, 8.0, 1.0, 1),
    }


def test_stock_levels_count_each_unit_once(spark):
    day = lambda n: dt.datetime(2024, 1, n, 12)
    rows = [(1, 7, day(1), day(3)), (1, 7, day(1), day(3)), (2, 7, day(1), None), (3, None, day(2), day(2))]
    units = spark.createDataFrame(rows, "id long, product_distribution_center_id long, created_at timestamp_ntz, sold_at timestamp_ntz")
    assert {tuple(r) for r in inventory.daily_stock_levels(units).collect()} == {
        (7, dt.date(2024, 1, 1), 2, 0, 2), (7, dt.date(2024, 1, 3), 0, 1, 1), (None, dt.date(2024, 1, 2), 1, 1, 0),
    }
