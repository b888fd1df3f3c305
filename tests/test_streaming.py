"""Streamed tables equal a full rebuild over the rows received so far, also after a restart.

The orders, items, users and events below are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import models, sales, web
from tallyhouse.plans.models import Mart
from tallyhouse.sources.exports import RAW_SCHEMAS
from tallyhouse.streaming.events import EVENT_SCHEMA, StreamedEvents
from tallyhouse.streaming.sales import StreamedMart, publish_days, read_stream


def ts(day, hour=0):
    return dt.datetime(2025, 7, day, hour)


ORDERS = [
    # order_id, user_id, status, created_at, num_of_item
    [(1, 10, "Processing", ts(1), 2), (2, 11, "Shipped", ts(1, 5), 1), (None, 12, "Complete", ts(2), 1)],
    # A later version of order 1 (cancelled), a stale copy without a date, an exact repeat.
    [(1, 10, " Cancelled ", ts(3), 2), (2, 11, "Shipped", None, 1), (2, 11, "Shipped", ts(1, 5), 1)],
    # A late, older version of order 1 changes nothing; ties on created_at go to the smaller value, NULL last.
    [(1, 10, "Complete", ts(2), 2), (3, 13, "Returned", ts(4), None), (3, 13, "Complete", ts(4), None),
     (3, 13, "Complete", ts(4), 7), (None, 14, "Complete", ts(1), 3)],
]
ITEMS = [
    # Item 103 is there before its order.
    [(100, 1, 10, 7, 1, "Complete", ts(1), 30.0), (101, 2, 11, 8, 2, "Complete", ts(1, 3), 12.5), (103, 3, 12, 9, 4, "Complete", ts(2), 5.0)],
    [(102, 2, 11, 7, 3, "Returned", ts(1, 3), 40.0), (103, 3, 12, 9, 4, "Complete", ts(2), 5.0)],
    # A late item of order 3, and a new version that moves item 101 to a missing order.
    [(104, 3, 13, 8, 5, "Complete", ts(2, 5), 9.0), (101, 404, 11, 8, 2, "Complete", ts(6), 12.5), (None, 3, 1, 1, 1, None, None, None)],
]


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-")


def _write(spark, rows, schema, folder, index):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part-{index:04d}"))


def _sorted(df):
    return sorted(tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect())


def test_facts_and_metrics_equal_a_rebuild_after_each_arrival(spark, folder):
    table, published = "streamed_days", []
    for i in range(3):
        _write(spark, ORDERS[i], RAW_SCHEMAS["orders"], f"{folder}/orders", i)
        _write(spark, ITEMS[i], RAW_SCHEMAS["order_items"], f"{folder}/items", i)
        # A new job each time: all that it knows is in the checkpoint.
        streamed = StreamedMart(spark, f"{folder}/state")
        streamed.follow(
            orders=read_stream(spark, "orders", f"{folder}/orders/*"), order_items=read_stream(spark, "order_items", f"{folder}/items/*")
        )
        orders = models.fact_orders(spark.createDataFrame(sum(ORDERS[: i + 1], []), RAW_SCHEMAS["orders"]))
        items = models.fact_order_items(spark.createDataFrame(sum(ITEMS[: i + 1], []), RAW_SCHEMAS["order_items"]), orders)
        assert _sorted(streamed.fact_orders()) == _sorted(orders)
        assert _sorted(streamed.fact_order_items()) == _sorted(items)
        products = models.dim_products(spark.createDataFrame([(8, "Jean", "Denim")], "id long, name string, category string").select(
            *(f.name if f.name in ("id", "name", "category") else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["products"].fields)))
        rebuilt = sales.daily_commerce_metrics(Mart(dim_products=products, fact_orders=orders, fact_order_items=items))
        assert _sorted(sales.daily_commerce_metrics(streamed.mart(products))) == _sorted(rebuilt)
        changes = publish_days(sales.daily_summary_metrics(streamed.mart(products)), table)
        published.append({(r.order_date.day, r.change) for r in changes.collect()})
    assert published == [{(1, "added")}, {(1, "changed")}, {(1, "removed"), (4, "added")}]
    assert [tuple(r) for r in spark.table(table).collect()] == [(dt.date(2025, 7, 4), 1, 14.0)]


def test_a_second_run_without_new_files_changes_nothing(spark, folder):
    _write(spark, ORDERS[0], RAW_SCHEMAS["orders"], f"{folder}/orders", 0)
    streamed = StreamedMart(spark, f"{folder}/state")
    assert streamed.fact_orders().count() == 0
    for _ in range(2):
        streamed.follow(orders=read_stream(spark, "orders", f"{folder}/orders/*"))
        assert streamed.fact_orders().count() == 3 and streamed.fact_order_items().count() == 0


def test_a_stale_copy_of_a_user_never_replaces_a_dated_version(spark, folder):
    dated = (1, "Ada", "L", "A@X.COM", 30, "F", "Rome", "Lazio", "Italy", "Search", ts(1))
    stale = (1, "Ada", "L", "a@x.com", 30, "F", "Unknown", "Lazio", "Italy", "Search", None)
    for i, row in enumerate([dated, stale]):
        _write(spark, [row], RAW_SCHEMAS["users"], f"{folder}/users", i)
    streamed = StreamedMart(spark, f"{folder}/state")
    streamed.follow(users=read_stream(spark, "users", f"{folder}/users/*"))
    row = streamed.dim_users().first()
    assert row["city"] == "Rome" and row["email"] == "a@x.com"


def test_late_and_repeated_events_count_once(spark, folder):
    event = lambda i, user, session, day, kind: (i, ts(day), kind, session, user)
    files = [
        [event(1, 5, "s1", 1, "home"), event(2, None, "s2", 1, "home")],
        [event(3, 5, "s1", 1, "product"), event(1, 5, "s1", 1, "home")],
        # Only repeats: nothing new arrives.
        [event(2, None, "s2", 1, "home"), event(1, 5, "s1", 1, "home")],
        [event(4, 6, "s3", 1, "home"), event(5, None, "s4", 3, "cart")],
    ]
    for i, rows in enumerate(files):
        _write(spark, rows, EVENT_SCHEMA, f"{folder}/in", i)
        if i >= 2:
            events = StreamedEvents(spark, f"{folder}/state")
            events.follow(f"{folder}/in/*")
    everything = spark.createDataFrame([r for f in files for r in f], EVENT_SCHEMA)
    assert _sorted(events.daily_counts()) == _sorted(web.daily_event_counts(everything))
