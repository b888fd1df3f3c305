"""Properties that hold for any input: partitioning does not change results, totals add up."""

from pyspark.sql import functions as F

from tallyhouse.plans import analytics, sales
from tallyhouse.plans.models import build_mart
from tallyhouse.sources.exports import Exports
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            mart = build_mart(Exports(spark, folder))
            results.append(
                (_rows(sales.daily_commerce_metrics(mart)), _rows(sales.daily_top_category(mart)),
                 _rows(mart.fact_order_items))
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_category_figures_add_up_to_the_day(spark):
    mart = build_mart(Exports(spark, data_dir("odd")))
    metrics = sales.daily_commerce_metrics(mart)
    per_day = metrics.groupBy("order_date").agg(
        F.sum(F.col("category_revenue").cast("decimal(18,6)")).cast("double").alias("sum_revenue"),
        F.first("daily_revenue").alias("daily_revenue"),
        F.sum("category_order_volume").alias("sum_volume"),
        F.first("daily_order_volume").alias("daily_order_volume"),
    )
    for row in per_day.collect():
        assert row["sum_revenue"] == row["daily_revenue"]
        # One order can span categories, so category volumes may exceed the day's.
        assert row["sum_volume"] >= row["daily_order_volume"]
    summary = {r["order_date"]: tuple(r) for r in sales.daily_summary_metrics(mart).collect()}
    from_metrics = {r["order_date"]: tuple(r) for r in metrics.select("order_date", "daily_order_volume", "daily_revenue").distinct().collect()}
    assert summary == from_metrics
    tops = {r["order_date"] for r in sales.daily_top_category(mart).collect()}
    assert tops == set(summary)
    running = analytics.running_revenue_to_date(mart).collect()
    assert running[-1]["cumulative_order_volume"] == sum(r[1] for r in summary.values())
