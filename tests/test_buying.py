"""Visits, baskets, waiting times and histories: against their SQL, and on a few hand-worked rows.

All users, orders, items and events below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.asof import with_last_entry
from tallyhouse.operators.changes import changed_rows
from tallyhouse.plans import buying, buying_sql, fulfilment, models, web
from tallyhouse.plans.change_feed import mart_changes
from tallyhouse.plans.models import Mart
from tallyhouse.sources.exports import RAW_SCHEMAS
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "order_last_visit": (jobs.order_last_visit, buying_sql.ORDER_LAST_VISIT_SQL),
    "products_bought_together": (jobs.products_bought_together, buying_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "product_views_and_sales": (jobs.product_views_and_sales, buying_sql.PRODUCT_VIEWS_AND_SALES_SQL),
    "fulfilment_times_by_center": (jobs.fulfilment_times_by_center, buying_sql.FULFILMENT_TIMES_SQL),
    "fact_web_sessions": (jobs.fact_web_sessions, buying_sql.FACT_WEB_SESSIONS_SQL),
    "dim_users_history": (jobs.dim_users_history, buying_sql.DIM_USERS_HISTORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    assert assert_same(job(spark, data_dir(folder)), data_dir(folder), sql) > 0


def at(text):
    return text and dt.datetime.fromisoformat(f"2025-07-{text}")


def frame(spark, name, rows, *more):
    """Raw export rows from dictionaries; columns not given are NULL."""
    schema = RAW_SCHEMAS[name] if not more else more[0]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def mart_of(spark, orders=(), items=(), products=(), centers=(), users=()):
    fact_orders = models.fact_orders(frame(spark, "orders", orders))
    return Mart(
        dim_users=models.dim_users(frame(spark, "users", users)),
        dim_products=models.dim_products(frame(spark, "products", products)),
        dim_distribution_centers=models.dim_distribution_centers(frame(spark, "distribution_centers", centers)),
        fact_orders=fact_orders,
        fact_order_items=models.fact_order_items(frame(spark, "order_items", items), fact_orders),
    )


def test_the_last_entry_is_carried_over_days_and_shared_by_rows(spark):
    rows = [("a", at("05 10:00"), 1), ("a", at("05 10:00"), 2), ("a", at("01 00:00"), 3), ("a", at("09 09:00"), 4),
            ("b", at("05 10:00"), 5), (None, at("05 10:00"), 6), ("a", None, 7), ("a", at("03 08:00"), 8)]
    log = [("a", at("02 23:00"), 1, "x"), ("a", at("05 10:00"), 2, "y"), ("a", at("05 10:00"), 3, None), ("a", at("05 10:01"), 4, "z"),
           ("a", at("05 10:01"), 4, "z"), (None, at("01 00:00"), 5, "w"), ("a", None, 9, "v"), ("c", at("01 00:00"), 6, "u")]
    found = with_last_entry(
        spark.createDataFrame(rows, "of string, day timestamp_ntz, n int"), "day",
        spark.createDataFrame(log, "of string, seen timestamp_ntz, id int, page string"), "seen", "of", "id", ["page"],
    )
    assert found.columns == ["of", "day", "n", "page", "seen"]
    assert sorted((r.n, r.page, r.seen) for r in found.collect()) == [
        (1, None, at("05 10:00")), (2, None, at("05 10:00")), (3, None, None), (4, "z", at("05 10:01")),
        (5, None, None), (6, None, None), (7, None, None), (8, "x", at("02 23:00")),
    ]


@pytest.mark.parametrize("block", [256, 2])
def test_pairs_of_products_in_baskets(spark, block):
    baskets = {1: [1, 2, 2, 3], 2: [1, 2], 3: [2, 1, 4], 4: [3], 5: [1, 2, 3, 4, 5, 6], 6: [7, 8]}
    orders = [{"order_id": o, "status": "Cancelled" if o == 6 else "Complete"} for o in baskets]
    lines = [(o, p) for o, products in baskets.items() for p in products]
    items = [{"id": i, "order_id": o, "product_id": p, "status": "Returned" if (o, p) == (5, 3) else None} for i, (o, p) in enumerate(lines)]
    found = buying.products_bought_together(mart_of(spark, orders, items), min_orders=2, block=block)
    # Five baskets count; 3 was returned from the fifth.
    assert sorted(map(tuple, found.collect())) == [(1, 2, 4, 4, 4, 1.25), (1, 4, 2, 4, 2, 1.25), (2, 4, 2, 4, 2, 1.25)]


def test_products_seen_and_sold(spark):
    orders, items = [{"order_id": 1}], [{"id": i, "order_id": 1, "product_id": p, "sale_price": 2.5} for i, p in enumerate([1, 1, 9])]
    seen = [(1, "s", "/product/1?x=\n2"), (1, "s", "/product/1?x=\n2"), (2, "s", "/product/1"), (3, "t", "/product/1"), (4, "t", "/product/2"),
            (5, "t", "/product/3/reviews"), (6, "t", "/product/"), (7, "t", "/product/99999999999999999999")]
    events = spark.createDataFrame(seen, "id long, session_id string, uri string").withColumn("event_type", F.lit("product"))
    events = events.select("*", *(F.lit(None).cast("string").alias(c) for c in web.EVENT_COLUMNS if c not in events.columns))
    found = buying.product_views_and_sales(mart_of(spark, orders, items, [{"id": 1, "name": "Tee"}]), events)
    assert sorted(map(tuple, found.collect())) == [(1, "Tee", 3, 2, 2, 5.0, 1.0), (2, None, 1, 1, 0, 0.0, 0.0), (9, None, 0, 0, 1, 2.5, None)]


def test_waiting_times_are_exact_discrete_percentiles(spark):
    orders = [{"order_id": 1, "created_at": at("02 12:00")}, {"order_id": 1, "created_at": at("01 12:00")}, {"order_id": 2}]
    shipped = ["01 13:59:59.9", "01 11:59", "01 22:00", "02 00:00", None]
    items = [{"id": i, "order_id": 1, "product_id": 1, "shipped_at": at(s)} for i, s in enumerate(shipped)]
    items += [{"id": 9, "order_id": 2, "product_id": 2, "shipped_at": at("01 13:00")}, {"id": 10, "order_id": 404, "product_id": 1, "shipped_at": at("01 13:00")}]
    mart = mart_of(spark, products=[{"id": 1, "distribution_center_id": 3}], centers=[{"id": 3, "name": "Port"}])
    found = fulfilment.fulfilment_times(frame(spark, "order_items", items, fulfilment.TIMED_ITEMS), frame(spark, "orders", orders), mart)
    # Hours waited: -1, 1, 10 and 12.
    assert {tuple(r) for r in found.collect()} == {(3, "Port", 4, 1, 12, 0, None, None), (None, None, 0, None, None, 0, None, None)}


def test_versions_of_users_and_when_they_held(spark):
    users = [(1, "Oslo", "01 00:00"), (1, "Oslo", "01 00:00"), (1, "Bergen", "03 00:00"), (1, "Aarhus", "03 00:00"), (1, "Old", None), (2, "B", None), (2, "A", None)]
    rows = frame(spark, "users", [{"id": i, "city": c, "created_at": at(t)} for i, c, t in users])
    found = models.dim_users_history(rows)
    assert {(r.user_id, r.city, r.valid_from, r.valid_to, r.is_current) for r in found.collect()} == {
        (1, "Oslo", at("01 00:00"), at("03 00:00"), False), (1, "Aarhus", at("03 00:00"), None, True), (2, "A", None, None, True),
    }
    current = found.where("is_current").drop("valid_to", "is_current").withColumnRenamed("valid_from", "created_at_utc")
    assert sorted(map(str, current.collect())) == sorted(map(str, models.dim_users(rows).collect()))


def test_changed_rows_name_their_columns(spark):
    schema = "id long, a string, b double"
    before = spark.createDataFrame([(1, "x", 1.0), (2, "x", None), (3, "x", 1.0), (None, "n", 1.0), (5, "same", None)], schema)
    after = spark.createDataFrame([(1, "y", None), (2, "x", 2.0), (4, "x", 1.0), (None, None, 1.0), (5, "same", None)], schema)
    assert sorted(map(tuple, changed_rows(before, after, "id").collect()), key=str) == sorted(
        [(1, "changed", ["a", "b"]), (2, "changed", ["b"]), (3, "removed", []), (4, "added", []), (None, "changed", ["a"])], key=str
    )


def test_changes_of_a_mart_cover_every_table(spark):
    before = mart_of(spark, orders=[{"order_id": 1, "status": "Shipped"}], users=[{"id": 1}], centers=[{"id": 1, "name": "A"}])
    after = mart_of(spark, orders=[{"order_id": 1, "status": "Complete"}], items=[{"id": 7, "order_id": 1}], centers=[{"id": 1, "name": "A"}])
    assert {(r.table_name, r.key_value, r.change, *r.changed_columns) for r in mart_changes(before, after).collect()} == {
        ("dim_users", 1, "removed"), ("fact_orders", 1, "changed", "order_status"), ("fact_order_items", 7, "added"),
    }
