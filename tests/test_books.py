"""Restated revenue, stock against sales, forecasts, erasure, and exports of changing form.

All users, orders, items and units below are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import books_sql, erasure, forecast, inventory, restatements, warehouse
from tallyhouse.plans.models import build_mart
from tallyhouse.sources.catalog import Warehouse, table_folder
from tallyhouse.sources.changed_exports import read_together
from tallyhouse.sources.exports import Exports
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_buying import frame, mart_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.monthly_revenue_restatements, books_sql.MONTHLY_REVENUE_RESTATEMENTS_SQL),
    (jobs.stock_sales_mismatches, books_sql.STOCK_SALES_MISMATCHES_SQL),
])
def test_matches_sql(spark, job, sql, folder):
    assert assert_same(job(spark, data_dir(folder)), data_dir(folder), sql) > 0


def on(month, day=1, hour=0):
    return dt.datetime(2025, month, day, hour)


def test_later_cancellations_change_earlier_months(spark):
    orders = [
        {"order_id": 1, "created_at": on(1, 5)}, {"order_id": 1, "created_at": on(3, 2), "status": "Cancelled"},
        {"order_id": 2, "created_at": on(2, 1)}, {"order_id": 3}, {"order_id": 3, "created_at": on(1, 31, 23)},
    ]
    items = [
        {"id": 1, "order_id": 1, "created_at": on(1, 5), "sale_price": 10.0},
        {"id": 2, "order_id": 2, "created_at": on(2, 1), "sale_price": 5.0}, {"id": 2, "order_id": 2, "created_at": on(2, 1), "sale_price": 5.0},
        {"id": 3, "order_id": 3, "created_at": on(1, 31), "sale_price": 1.5}, {"id": 4, "order_id": 3, "sale_price": 2.0},
        {"id": 4, "order_id": 3, "created_at": on(2, 3), "status": "Returned"}, {"id": 5, "order_id": 404, "created_at": on(1, 1)},
    ]
    found = restatements.monthly_revenue_restatements(frame(spark, "orders", orders), frame(spark, "order_items", items))
    day = lambda month: dt.date(2025, month, 1)
    assert sorted(map(tuple, found.collect())) == [
        (day(2), day(1), 2, 13.5, 13.5),
        (day(3), day(1), 2, 11.5, -2.0), (day(3), day(2), 1, 5.0, 5.0),
        (day(4), day(1), 1, 1.5, -10.0), (day(4), day(2), 1, 5.0, 0.0),
    ]
    assert restatements.monthly_revenue_restatements(frame(spark, "orders", []), frame(spark, "order_items", [])).count() == 0


def test_units_whose_stock_record_and_sales_disagree(spark):
    orders = [{"order_id": 1}, {"order_id": 2, "status": "Cancelled"}]
    lines = [(1, 1, None), (1, 2, None), (1, 3, "Returned"), (2, 4, None), (1, 5, None), (1, 5, None), (1, 6, None), (1, 6, None)]
    items = [{"id": i, "order_id": o, "inventory_item_id": u, "status": s, "sale_price": 2.0} for i, (o, u, s) in enumerate(lines)]
    stock = [(1, on(1)), (2, None), (3, on(1)), (3, on(1)), (4, on(1)), (5, None), (7, None)]
    found = inventory.stock_sales_mismatches(mart_of(spark, orders, items), spark.createDataFrame(stock, "id long, sold_at timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [
        (2, "still in stock", 1, 2.0), (3, "no sale", 0, 0.0), (4, "no sale", 0, 0.0),
        (5, "sold twice", 2, 4.0), (5, "still in stock", 2, 4.0), (6, "sold twice", 2, 4.0),
    ]


def test_forecasts_know_earlier_weeks_only_and_beat_repeating_the_last(spark):
    mart = build_mart(Exports(spark, data_dir("sf0.1")))
    rows = {(r.category, r.week): r for r in forecast.weekly_category_forecast(mart).collect()}
    last = max(week for _, week in rows)
    assert all((r.units_sold is None) == (week == last) and r.forecast >= 0 for (_, week), r in rows.items())
    before = {(c, w + dt.timedelta(7)): r.units_sold for (c, w), r in rows.items()}
    judged = [k for k, r in rows.items() if k in before and r.units_sold is not None]
    error = sum(abs(rows[k].forecast - rows[k].units_sold) for k in judged)
    assert error < 0.9 * sum(abs(before[k] - rows[k].units_sold) for k in judged)

    cut = dt.date(2025, 11, 3)
    earlier = mart.replace(fact_orders=mart.fact_orders.where(F.col("order_date") < F.lit(cut)))
    again = {(r.category, r.week): r.forecast for r in forecast.weekly_category_forecast(earlier).collect()}
    assert max(week for _, week in again) == cut
    assert all(rows[k].forecast == pytest.approx(value) for k, value in again.items())


def test_erased_customers_leave_no_trace_but_their_sales(spark):
    wh = Warehouse(spark, staging_db="erase_staging", mart_db="erase_mart")
    warehouse.full_refresh(wh, data_dir("odd"))
    sales = wh.mart("daily_summary_metrics").collect()
    asked = Exports(spark, data_dir("odd")).raw("orders").selectExpr("user_id").where("user_id % 10 = 2")
    orders = wh.staging("orders")
    concerned, rows = orders.where("user_id % 10 = 2").count(), orders.count()
    found = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(wh, asked).collect()}
    assert found["orders"] == (0, concerned, rows) and concerned > 0 and found["users"][0] > 0 and found["events"][0] > 0
    ids = {r.user_id for r in asked.collect()}
    for table in found:
        name = wh.staging_name(table) if table in ("users", "orders", "order_items", "events") else wh.mart_name(table)
        folder = table_folder(spark, name).removeprefix("file:")
        assert len([f for f in os.listdir(folder) if f.startswith("v-")]) == 1, table
        key = "id" if table == "users" else "user_id"
        assert not ids & {r[0] for r in spark.read.parquet(*[f"{folder}/{f}" for f in os.listdir(folder)]).select(key).collect()}
    assert wh.mart("daily_summary_metrics").collect() == sales
    warehouse.transform_all(wh)
    assert wh.mart("daily_summary_metrics").collect() == sales
    assert all(r.rows_deleted == r.rows_changed == 0 for r in erasure.erase_customers(wh, asked).collect())


def test_exports_of_differing_form_are_read_as_one(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    forms = [("id string, n int", [("9007199254740993", 1)]), ("n long, id long, extra string", [(2, 7, "x")]), ("id long", [(8,), (None,)])]
    paths = [f"{folder}/{i}" for i in range(len(forms))]
    for path, (schema, rows) in zip(paths, forms):
        spark.createDataFrame(rows, schema).write.parquet(path)
    schema = spark.createDataFrame([], "id long, n long").schema
    expected = {(9007199254740993, 1), (7, 2), (8, None), (None, None)}
    for order in (paths, paths[::-1]):
        assert set(map(tuple, read_together(spark, order, schema).collect())) == expected
    assert read_together(spark, [], schema).count() == 0
    for i, value in enumerate(["1.5", "x", "99999999999999999999"]):
        spark.createDataFrame([(value,)], "id string").write.parquet(f"{folder}/bad{i}")
        with pytest.raises(PySparkException, match="id is no bigint"):
            read_together(spark, [*paths, f"{folder}/bad{i}"], schema).collect()
