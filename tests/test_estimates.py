"""Approximate queries stay within their stated error of the exact figures."""

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import sales
from tallyhouse.plans.models import build_mart
from tallyhouse.sources.exports import Exports
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _exact_lines(spark, folder):
    return sales.sales_lines(build_mart(Exports(spark, folder)))


def test_daily_order_volume_within_five_percent(spark, folder):
    exact = {
        r["order_date"]: r["daily_order_volume"]
        for r in sales.daily_summary_metrics(build_mart(Exports(spark, folder))).collect()
    }
    approx = {r["order_date"]: r["approx_order_volume"] for r in jobs.approx_daily_order_volume(spark, folder).collect()}
    assert set(approx) == set(exact)
    for day, value in exact.items():
        assert abs(approx[day] - value) <= 0.05 * value


def test_daily_active_buyers_within_five_percent(spark, folder):
    lines = sales.dated(_exact_lines(spark, folder))
    exact = {
        r["order_date"]: r["n"]
        for r in lines.groupBy("order_date").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    approx = {r["order_date"]: r["approx_buyers"] for r in jobs.approx_daily_active_buyers(spark, folder).collect()}
    assert set(approx) == set(exact)
    for day, value in exact.items():
        assert abs(approx[day] - value) <= 0.05 * value


def test_sale_price_quantiles_rank_error(spark, folder):
    lines = sales.dated(_exact_lines(spark, folder))
    values = {}
    for r in lines.select("category", "line_revenue").collect():
        values.setdefault(r["category"], []).append(r["line_revenue"])
    result = jobs.approx_sale_price_quantiles(spark, folder).collect()
    assert {r["category"] for r in result} == set(values)
    for r in result:
        ordered = sorted(values[r["category"]])
        n = len(ordered)
        assert r["lines"] == n
        for q, column in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(ordered) if v == r[column]]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_top_products_shares(spark, folder):
    lines = _exact_lines(spark, folder)
    total = lines.count()
    counts = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    reported = {r["product_id"]: r["approx_share"] for r in jobs.approx_top_products(spark, folder).collect()}
    for product, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert product in reported
        if share < 0.009:
            assert product not in reported
        if product in reported:
            assert abs(reported[product] - share) <= 0.001
