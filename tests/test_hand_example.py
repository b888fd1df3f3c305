"""A small hand-worked shop: every rule of the models and metrics on rows built here.

All products, orders and items below are made up for the test.
"""

import datetime as dt

import pytest

from tallyhouse.plans import models, reports, sales
from tallyhouse.plans.models import Mart
from tallyhouse.sources.exports import RAW_SCHEMAS

D = dt.date


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def _frame(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def mart(spark):
    products = _frame(spark, "products", [
        {"id": 1, "category": "Jeans"},
        {"id": 2, "category": "Tops"},
        {"id": 3, "category": "  "},
    ])
    orders = _frame(spark, "orders", [
        {"order_id": 1, "status": "Complete", "created_at": ts("2024-01-01 10:00:00")},
        {"order_id": 2, "status": "Processing", "created_at": ts("2024-01-01 11:00:00")},
        {"order_id": 2, "status": " Cancelled ", "created_at": ts("2024-01-01 12:00:00")},
        {"order_id": 3, "status": "Returned", "created_at": ts("2024-01-01 23:59:59")},
        {"order_id": 4, "status": None, "created_at": ts("2024-01-02 00:00:00")},
        {"order_id": 5, "status": "Shipped", "created_at": ts("2024-01-02 09:00:00")},
        {"order_id": 6, "status": "Complete", "created_at": None},
        {"order_id": 7, "status": "CANCELED", "created_at": ts("2024-01-03 08:00:00")},
        {"order_id": 8, "status": "Shipped", "created_at": ts("2024-01-04 08:00:00")},
        {"order_id": 8, "status": "Cancelled", "created_at": None},
    ])
    item_rows = [
        (10, 1, 1, "Complete", "2024-01-01 10:00:00", 50.0),
        (11, 1, 2, "Complete", "2024-01-01 10:00:00", 15.0),
        (11, 1, 2, "Complete", "2024-01-03 10:00:00", 20.0),
        (12, 2, 1, "Complete", "2024-01-01 11:00:00", 100.0),
        (13, 3, 1, "Shipped", "2024-01-02 00:10:00", 30.0),
        (14, 3, 2, "Returned", "2024-01-02 00:10:00", 40.0),
        (15, 4, 99, None, "2024-01-02 00:00:00", 70.0),
        (16, 4, 3, "Complete", "2024-01-02 00:00:00", None),
        (17, 5, 1, "Returned", "2024-01-02 09:00:00", 60.0),
        (18, 6, 1, "Complete", "2024-01-02 10:00:00", 80.0),
        (19, 7, 1, "Complete", "2024-01-03 08:00:00", 90.0),
        (20, 1, 1, "Complete", "2024-01-01 10:00:00", 5.0),
        (20, 404, 1, "Complete", "2024-01-02 10:00:00", 5.0),
        (21, 8, 1, "Complete", "2024-01-04 08:00:00", 25.0),
        (22, 8, 2, "Complete", "2024-01-04 08:00:00", 25.0),
    ]
    items = _frame(spark, "order_items", [
        {"id": i, "order_id": o, "product_id": p, "status": s, "created_at": ts(c), "sale_price": v, "inventory_item_id": i}
        for i, o, p, s, c, v in item_rows
    ])
    fact_orders = models.fact_orders(orders)
    return Mart(
        dim_users=models.dim_users(_frame(spark, "users", [])),
        dim_products=models.dim_products(products),
        dim_distribution_centers=models.dim_distribution_centers(_frame(spark, "distribution_centers", [])),
        fact_orders=fact_orders,
        fact_order_items=models.fact_order_items(items, fact_orders),
    )


def test_fact_row_counts(mart):
    assert mart.fact_orders.count() == 8
    item_ids = sorted(r["order_item_id"] for r in mart.fact_order_items.collect())
    # Item 20's latest version names the missing order 404, so the item is gone.
    assert item_ids == [10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 21, 22]


def test_cleaned_statuses(mart):
    status = {r["order_id"]: r["order_status"] for r in mart.fact_orders.collect()}
    assert status == {
        1: "complete", 2: "cancelled", 3: "returned", 4: "unknown",
        5: "shipped", 6: "complete", 7: "canceled", 8: "shipped",
    }


def test_daily_commerce_metrics(mart):
    rows = [tuple(r) for r in sales.daily_commerce_metrics(mart).collect()]
    assert rows == [
        (D(2024, 1, 1), "Jeans", 2, 2, 80.0, 2, 100.0),
        (D(2024, 1, 1), "Tops", 1, 1, 20.0, 2, 100.0),
        (D(2024, 1, 2), None, 1, 1, 70.0, 1, 70.0),
        (D(2024, 1, 2), "Uncategorized", 1, 1, 0.0, 1, 70.0),
        (D(2024, 1, 4), "Jeans", 1, 1, 25.0, 1, 50.0),
        (D(2024, 1, 4), "Tops", 1, 1, 25.0, 1, 50.0),
    ]


def test_summary_and_top_category(mart):
    summary = [tuple(r) for r in sales.daily_summary_metrics(mart).collect()]
    assert summary == [(D(2024, 1, 1), 2, 100.0), (D(2024, 1, 2), 1, 70.0), (D(2024, 1, 4), 1, 50.0)]
    top = sorted(tuple(r) for r in sales.daily_top_category(mart).collect())
    assert top == [(D(2024, 1, 1), "Jeans", 80.0), (D(2024, 1, 2), None, 70.0), (D(2024, 1, 4), "Jeans", 25.0)]


def test_reports_order(mart):
    recent = [r["order_date"] for r in reports.recent_daily_sales(sales.daily_summary_metrics(mart), 2).collect()]
    assert recent == [D(2024, 1, 4), D(2024, 1, 2)]
    rows = [tuple(r) for r in reports.recent_category_sales(sales.daily_commerce_metrics(mart), 3).collect()]
    assert rows == [
        (D(2024, 1, 4), "Jeans", 1, 25.0),
        (D(2024, 1, 4), "Tops", 1, 25.0),
        (D(2024, 1, 2), None, 1, 70.0),
    ]
    labelled = reports.with_headings(
        reports.recent_daily_sales(sales.daily_summary_metrics(mart)), reports.RECENT_DAILY_SALES_HEADINGS
    )
    assert labelled.columns == ["order_date", "Toplam Sipariş", "Net Ciro ($)"]


def test_labelled_reports_show_the_display_headings(spark):
    from tallyhouse import jobs
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    assert jobs.labelled_daily_sales(spark, folder).columns == ["order_date", "Toplam Sipariş", "Net Ciro ($)"]
    assert jobs.labelled_category_sales(spark, folder).columns == ["order_date", "Kategori", "Satılan Ürün Adedi", "Kategori Cirosu ($)"]
    labelled = jobs.labelled_top_categories(spark, folder)
    assert labelled.columns == ["order_date", "Günün Lider Kategorisi", "Elde Edilen Ciro ($)"]
    assert [tuple(r) for r in labelled.collect()] == [tuple(r) for r in jobs.recent_top_categories(spark, folder).collect()]
