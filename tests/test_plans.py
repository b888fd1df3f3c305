"""Physical plans keep the properties the jobs are designed for."""

import re

from tallyhouse import jobs
from tallyhouse.plans import inventory, models
from tallyhouse.plans import warehouse
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.exports import Exports
from tests.conftest import data_dir


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_unsold_filter_and_columns_reach_the_scan(spark, capsys):
    plan = _plan(inventory.inventory_on_hand_by_center(Exports(spark, data_dir("sf0.01")).raw("inventory_items")), capsys)
    assert "PushedFilters: [IsNull(sold_at)]" in plan
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "product_name" not in read_schema and "sold_at" in read_schema


def test_deduplication_limits_ranks_before_the_shuffle(spark, capsys):
    exports = Exports(spark, data_dir("sf0.01"))
    plan = _plan(models.fact_order_items(exports.typed("order_items"), exports.typed("orders")), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_views_join_bucketed_facts_without_a_shuffle(spark, capsys):
    wh = Warehouse(spark, staging_db="plan_staging", mart_db="plan_mart", fact_buckets=4)
    warehouse.full_refresh(wh, data_dir("sf0.001"))
    plan = _plan(wh.mart("daily_summary_metrics"), capsys)
    assert "Bucketed: true" in plan
    assert not re.search(r"Exchange hashpartitioning\(order_id#\d+L, \d+\)", plan)


def test_daily_metrics_join_each_table_once(spark, capsys):
    for job, joins in ((jobs.daily_summary_metrics, 1), (jobs.daily_commerce_metrics, 2), (jobs.daily_category_rollup, 2)):
        plan = _plan(job(spark, data_dir("sf0.001")), capsys)
        # Every operator is listed once in the tree and once with its details.
        assert len(re.findall(r"^\(\d+\) \w*Join", plan, re.MULTILINE)) == joins, job.__name__


def test_reports_use_a_top_k_not_a_full_sort(spark, capsys):
    plan = _plan(jobs.recent_daily_sales(spark, data_dir("sf0.001")), capsys)
    assert "TakeOrderedAndProject" in plan
