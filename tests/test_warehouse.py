"""Staging, the refresh steps and published views."""

import os
import shutil
import tempfile

import pytest

from tallyhouse import jobs
from tallyhouse.plans import warehouse
from tallyhouse.plans.models import build_mart
from tallyhouse.plans.sales import daily_commerce_metrics
from tallyhouse.sources.catalog import Warehouse, replace_table
from tallyhouse.sources.exports import EXPORT_OF_STAGING, Exports
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))


def test_full_refresh_counts_and_idempotence(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse(spark, staging_db="refresh_staging", mart_db="refresh_mart")
    first = {r["table_name"]: r["row_count"] for r in warehouse.full_refresh(wh, folder).collect()}
    assert len(first) == 15
    exports = Exports(spark, folder)
    for name in EXPORT_OF_STAGING:
        assert first[name] == exports.row_count(name)
    snapshot = _rows(wh.mart("fact_order_items"))
    second = {r["table_name"]: r["row_count"] for r in warehouse.full_refresh(wh, folder).collect()}
    assert first == second
    assert _rows(wh.mart("fact_order_items")) == snapshot


def test_views_read_the_stored_mart(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse(spark, staging_db="view_staging", mart_db="view_mart")
    warehouse.full_refresh(wh, folder)
    view = wh.mart("daily_commerce_metrics")
    computed = daily_commerce_metrics(build_mart(Exports(spark, folder)))
    assert [tuple(r) for r in view.collect()] == [tuple(r) for r in computed.collect()]
    # Emptying the items makes the view empty on its next read: views are not stored results.
    empty = spark.createDataFrame([], wh.mart("fact_order_items").schema)
    replace_table(empty, wh.mart_name("fact_order_items"))
    assert wh.mart("daily_commerce_metrics").count() == 0


def test_missing_exports_named_together_and_nothing_written(spark):
    source = data_dir("sf0.001")
    partial = tempfile.mkdtemp(prefix="run-")
    for export in ["shop_users", "shop_products", "distribution_centers", "shop_orders", "order_items"]:
        shutil.copy(os.path.join(source, f"{export}.parquet"), partial)
    wh = Warehouse(spark, staging_db="missing_staging", mart_db="missing_mart")
    with pytest.raises(FileNotFoundError) as err:
        warehouse.stage_all_sources(wh, partial)
    assert "inventory_items" in str(err.value) and "web_events" in str(err.value)
    assert not spark.catalog.tableExists("missing_staging.users")


def test_stage_single_source(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, staging_db="single_staging", mart_db="single_mart")
    rows = warehouse.stage_single_source(wh, folder, "orders").collect()
    assert rows[0]["table_name"] == "orders"
    assert rows[0]["row_count"] == Exports(spark, folder).row_count("orders")
    assert not spark.catalog.tableExists("single_staging.users")
    with pytest.raises(ValueError):
        warehouse.stage_single_source(wh, folder, "customers")


def test_stage_single_source_job(spark):
    rows = jobs.stage_single_source(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 1 and rows[0]["row_count"] > 0


def test_run_step_dispatch(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, staging_db="step_staging", mart_db="step_mart")
    loaded = {r["table_name"] for r in warehouse.run_step(wh, folder, "load").collect()}
    assert loaded == set(EXPORT_OF_STAGING)
    dims = {r["table_name"] for r in warehouse.run_step(wh, folder, "transform_dims").collect()}
    assert dims == {"dim_users", "dim_products", "dim_distribution_centers"}
    assert [r["table_name"] for r in warehouse.run_step(wh, folder, "load_table", "events").collect()] == ["events"]
    with pytest.raises(ValueError):
        warehouse.run_step(wh, folder, "load_table")
    with pytest.raises(ValueError):
        warehouse.run_step(wh, folder, "checks")


def test_unbucketed_facts_give_the_same_views(spark):
    folder = data_dir("sf0.001")
    bucketed = Warehouse(spark, staging_db="bk_staging", mart_db="bk_mart", fact_buckets=4)
    plain = Warehouse(spark, staging_db="plain_staging", mart_db="plain_mart", fact_buckets=0)
    warehouse.full_refresh(bucketed, folder)
    warehouse.full_refresh(plain, folder)
    for view in ["daily_commerce_metrics", "daily_summary_metrics", "daily_top_category"]:
        assert _rows(bucketed.mart(view)) == _rows(plain.mart(view))
    assert "Bucket" in str(spark.sql(f"DESCRIBE TABLE EXTENDED {bucketed.mart_name('fact_orders')}").collect())


def test_readers_keep_their_rows_while_a_table_is_replaced(spark):
    wh = Warehouse(spark, mart_db="replaced_mart")
    wh.ensure_databases()
    table = wh.mart_name("numbers")
    assert replace_table(spark.range(1000), table) == 1000
    reading = spark.table(table)
    # The first batch of rows is read before the replacement, the rest after it.
    rows = reading.repartition(20).toLocalIterator()
    seen = [next(rows).id]
    assert replace_table(spark.range(5), table) == 5
    assert sorted(seen + [r.id for r in rows]) == list(range(1000))
    assert reading.count() == 1000 and spark.table(table).count() == 5
    replace_table(spark.createDataFrame([("a",)], "word string"), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("a",)]


def test_a_write_that_fails_leaves_the_table_as_it_was(spark):
    from pyspark.sql import functions as F

    wh = Warehouse(spark, mart_db="failed_mart")
    wh.ensure_databases()
    table = wh.mart_name("numbers")
    replace_table(spark.range(10), table, stamp="first")
    with pytest.raises(Exception):
        replace_table(spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("no")).cast("long")).alias("id")), table, stamp="second")
    assert spark.table(table).count() == 10
    spark.sql(f"DROP TABLE {table}")
    from tallyhouse.sources.catalog import reopen, stamp_of

    assert stamp_of(spark, table) == "first" and reopen(spark, table) and spark.table(table).count() == 10


def test_the_mart_notices_a_table_from_other_exports(spark):
    from tallyhouse.sources.catalog import source_stamp

    here, there = data_dir("sf0.001"), data_dir("odd")
    wh = Warehouse(spark, staging_db="mixed_staging", mart_db="mixed_mart")
    warehouse.full_refresh(wh, here)
    assert warehouse.stored_from(wh, here) and not warehouse.stored_from(wh, there)
    # A damaged table still counts as the refresh's, so that checks see the damage.
    replace_table(wh.mart("fact_orders").limit(0), wh.mart_name("fact_orders"))
    assert warehouse.stored_from(wh, here) and wh.mart("fact_orders").count() == 0
    replace_table(wh.mart("fact_orders"), wh.mart_name("fact_orders"), stamp=source_stamp(there))
    assert not warehouse.stored_from(wh, here)


def test_publishing_views_leaves_stored_tables_alone(spark):
    from tallyhouse.sources.catalog import newest_folder

    folder = data_dir("sf0.001")
    jobs.publish_metric_views(spark, folder)
    names = [Warehouse(spark).mart_name(n) for n in ("dim_products", "fact_orders", "fact_order_items")]
    before = [newest_folder(spark, n) for n in names]
    assert jobs.publish_metric_views(spark, folder).count() == 3
    assert [newest_folder(spark, n) for n in names] == before
