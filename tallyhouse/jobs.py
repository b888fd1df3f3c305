"""Runnable jobs: each takes a Spark session and the folder of raw exports.

These are the entry points a scheduler or a notebook calls. Every job reads
the exports it needs from ``export_dir``, builds the mart models lazily where
it needs them and returns the resulting DataFrame; jobs whose purpose is to
store or publish something (a mart table, a staging table, a view) do that
first and return what they stored.

Jobs that write use the session catalog: staging and mart databases under
``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.plans import (
    analytics,
    buying,
    estimates,
    export,
    forecast,
    fulfilment,
    inventory,
    models,
    monitoring,
    quality,
    quarantine,
    refresh,
    reports,
    restatements,
    sales,
    warehouse,
    web,
)
from tallyhouse.plans.models import Mart, build_mart
from tallyhouse.sources.catalog import Warehouse, replace_table, source_stamp
from tallyhouse.sources.changed_exports import read_together
from tallyhouse.sources.exports import RAW_SCHEMAS, Exports, conform


def _exports(spark: SparkSession, export_dir: str) -> Exports:
    return Exports(spark, export_dir)


def _mart(spark: SparkSession, export_dir: str) -> Mart:
    return build_mart(_exports(spark, export_dir))


def _stored(spark: SparkSession, export_dir: str, name: str, df: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Replace mart table ``name`` with ``df``, built from ``export_dir``, and return the stored table."""
    wh = Warehouse(spark)
    wh.ensure_databases()
    buckets = wh.fact_buckets if bucket_by else 0
    replace_table(df, wh.mart_name(name), bucket_by if buckets else None, buckets or None, stamp=source_stamp(export_dir))
    return wh.mart(name)


def _published(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the session view ``name`` for SQL clients and return it."""
    df.createOrReplaceTempView(name)
    return df


# -- mart models ------------------------------------------------------------

def dim_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the user dimension from the user export and store it."""
    return _stored(spark, export_dir, "dim_users", models.dim_users(_exports(spark, export_dir).typed("users")))


def dim_users_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the history of users, one row per dated version, and store it."""
    users = _exports(spark, export_dir).typed("users")
    return _stored(spark, export_dir, "dim_users_history", models.dim_users_history(users))


def fact_web_sessions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the web visits from the events and store them."""
    events = _exports(spark, export_dir).raw("events")
    return _stored(spark, export_dir, "fact_web_sessions", web.fact_web_sessions(events))


def dim_products(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the product dimension from the product export and store it."""
    return _stored(spark, export_dir, "dim_products", models.dim_products(_exports(spark, export_dir).typed("products")))


def dim_distribution_centers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the distribution-center dimension and store it."""
    centers = _exports(spark, export_dir).typed("distribution_centers")
    return _stored(spark, export_dir, "dim_distribution_centers", models.dim_distribution_centers(centers))


def fact_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the order fact from the order export and store it."""
    return _stored(spark, export_dir, "fact_orders", models.fact_orders(_exports(spark, export_dir).typed("orders")), "order_id")


def fact_order_items(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the item fact, keeping items whose latest version names an existing order."""
    exports = _exports(spark, export_dir)
    items = models.fact_order_items(exports.typed("order_items"), exports.typed("orders"))
    return _stored(spark, export_dir, "fact_order_items", items, "order_id")


def orphan_order_items(spark: SparkSession, export_dir: str) -> DataFrame:
    """The latest item versions that the item fact drops because their order is missing."""
    exports = _exports(spark, export_dir)
    return models.orphan_order_items(exports.typed("order_items"), exports.typed("orders"))


def orders_without_date(spark: SparkSession, export_dir: str) -> DataFrame:
    """Current orders without an order date; they vanish from every daily view."""
    return _mart(spark, export_dir).fact_orders.where(F.col("order_date").isNull())


def active_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    """Current orders that are not cancelled (either spelling)."""
    return sales.active_orders(_mart(spark, export_dir).fact_orders)


def sold_order_items(spark: SparkSession, export_dir: str) -> DataFrame:
    """Current items that count as sold: not cancelled and not returned."""
    return sales.sold_order_items(_mart(spark, export_dir).fact_order_items)


def sales_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every sold line with order date, buyer and product category."""
    return sales.sales_lines(_mart(spark, export_dir))


# -- daily views and reports -------------------------------------------------

def daily_commerce_metrics(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per day and category sales metrics, published as a session view."""
    return _published("daily_commerce_metrics", sales.daily_commerce_metrics(_mart(spark, export_dir)))


def daily_summary_metrics(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per day order volume and revenue, published as a session view."""
    return _published("daily_summary_metrics", sales.daily_summary_metrics(_mart(spark, export_dir)))


def daily_top_category(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per day top-revenue category, published as a session view."""
    return _published("daily_top_category", sales.daily_top_category(_mart(spark, export_dir)))


def recent_daily_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dashboard: the ten latest order days with volume and revenue."""
    return reports.recent_daily_sales(sales.daily_summary_metrics(_mart(spark, export_dir)))


def recent_category_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dashboard: the first ten day-and-category rows, latest and highest first."""
    return reports.recent_category_sales(sales.daily_commerce_metrics(_mart(spark, export_dir)))


def recent_top_categories(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dashboard: the ten latest order days with their top category."""
    return reports.recent_top_categories(sales.daily_top_category(_mart(spark, export_dir)))


def labelled_daily_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """``recent_daily_sales`` under the headings that dashboards show."""
    return reports.with_headings(recent_daily_sales(spark, export_dir), reports.RECENT_DAILY_SALES_HEADINGS)


def labelled_category_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """``recent_category_sales`` under the headings that dashboards show."""
    return reports.with_headings(recent_category_sales(spark, export_dir), reports.RECENT_CATEGORY_SALES_HEADINGS)


def labelled_top_categories(spark: SparkSession, export_dir: str) -> DataFrame:
    """``recent_top_categories`` under the headings that dashboards show."""
    return reports.with_headings(recent_top_categories(spark, export_dir), reports.RECENT_TOP_CATEGORIES_HEADINGS)


# -- sales breakdowns -------------------------------------------------------------

def sold_lines_without_product(spark: SparkSession, export_dir: str) -> DataFrame:
    """Sold products missing from the product dimension, with their lines and revenue."""
    return analytics.sold_lines_without_product(_mart(spark, export_dir))


def daily_revenue_by_distribution_center(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per day and distribution center: units, orders and revenue, with the center name."""
    return analytics.daily_revenue_by_distribution_center(_mart(spark, export_dir))


def daily_revenue_by_traffic_source(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per day and buyer acquisition channel: orders, buyers and revenue."""
    return analytics.daily_revenue_by_traffic_source(_mart(spark, export_dir))


def monthly_revenue_by_country(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per month and buyer country: orders, buyers and revenue."""
    return analytics.monthly_revenue_by_country(_mart(spark, export_dir))


def daily_revenue_by_department(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per day and product department: units, orders and revenue."""
    return analytics.daily_revenue_by_department(_mart(spark, export_dir))


def monthly_category_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per month and category: orders, units and revenue."""
    return analytics.monthly_category_revenue(_mart(spark, export_dir))


def order_status_daily_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per order day and status: current orders."""
    return analytics.order_status_daily_counts(_mart(spark, export_dir))


def item_status_mix_by_category(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per category: items, returned and cancelled items, and the return rate."""
    return analytics.item_status_mix_by_category(_mart(spark, export_dir))


def declared_vs_actual_item_count(spark: SparkSession, export_dir: str) -> DataFrame:
    """Orders whose declared item count differs from their items."""
    return analytics.declared_vs_actual_item_count(_mart(spark, export_dir))


def brand_gross_margin(spark: SparkSession, export_dir: str) -> DataFrame:
    """Units, revenue, cost and gross margin of sold lines per brand."""
    return analytics.brand_gross_margin(_mart(spark, export_dir))


def top_products_by_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    """The ten products with the most sold-line revenue."""
    return analytics.top_products_by_revenue(_mart(spark, export_dir))


def category_revenue_share(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily category rows with their share of the day's revenue."""
    return analytics.category_revenue_share(_mart(spark, export_dir))


def running_revenue_to_date(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily revenue and orders with running totals."""
    return analytics.running_revenue_to_date(_mart(spark, export_dir))


def daily_category_rollup(spark: SparkSession, export_dir: str) -> DataFrame:
    """Sold-line totals per day and category, per day, and in total."""
    return analytics.daily_category_rollup(_mart(spark, export_dir))


def customer_lifetime_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per buyer: orders, units, revenue, first and last order day, and profile."""
    return analytics.customer_lifetime_revenue(_mart(spark, export_dir))


def order_last_visit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each active order with the buyer's last web visit before it, to credit the channel that led to it."""
    return buying.order_last_visit(_mart(spark, export_dir), _exports(spark, export_dir).raw("events"))


def products_bought_together(spark: SparkSession, export_dir: str) -> DataFrame:
    """Pairs of products that share five baskets or more, for cross-selling."""
    return buying.products_bought_together(_mart(spark, export_dir))


def product_views_and_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Web views against sales per product, to find what is much viewed but rarely bought."""
    return buying.product_views_and_sales(_mart(spark, export_dir), _exports(spark, export_dir).raw("events"))


def fulfilment_times_by_center(spark: SparkSession, export_dir: str) -> DataFrame:
    """Hours until items are shipped and delivered, per distribution center."""
    exports = _exports(spark, export_dir)
    items = conform(exports.raw("order_items"), fulfilment.TIMED_ITEMS)
    return fulfilment.fulfilment_times(items, exports.typed("orders"), build_mart(exports))


def monthly_revenue_restatements(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each month's revenue as it stood at every month's end, to see how later returns changed it."""
    exports = _exports(spark, export_dir)
    return restatements.monthly_revenue_restatements(exports.typed("orders"), exports.typed("order_items"))


def weekly_category_forecast(spark: SparkSession, export_dir: str) -> DataFrame:
    """Next week's unit sales per category, and what would have been forecast for the weeks before."""
    return forecast.weekly_category_forecast(_mart(spark, export_dir))


def fact_orders_from_changed_exports(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """The order fact from many order exports of differing form, staged together with the columns of ``schema``."""
    wh = Warehouse(spark)
    wh.ensure_databases()
    name = wh.staging_name("orders_of_all_exports")
    replace_table(read_together(spark, paths, schema), name)
    return models.fact_orders(conform(spark.table(name), RAW_SCHEMAS["orders"]))


# -- data-quality checks ---------------------------------------------------------

def check_fact_orders_not_empty(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check that the order fact built from the exports has rows."""
    return quality.check_fact_orders_not_empty(_mart(spark, export_dir))


def check_fact_order_items_not_empty(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check that the item fact built from the exports has rows."""
    return quality.check_fact_order_items_not_empty(_mart(spark, export_dir))


def check_daily_metrics_not_empty(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check that the daily per-category metrics have rows."""
    return quality.check_daily_metrics_not_empty(_mart(spark, export_dir))


def check_daily_summary_not_empty(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check that the daily summary has rows."""
    return quality.check_daily_summary_not_empty(_mart(spark, export_dir))


def check_order_date_not_null(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check that every current order has an order date."""
    return quality.check_order_date_not_null(_mart(spark, export_dir))


def check_fact_items_orphaned(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check that every current item has its order in the order fact."""
    return quality.check_fact_items_orphaned(_mart(spark, export_dir))


def check_fact_orders_pk_unique(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check that no order id occurs twice in the order fact."""
    return quality.check_fact_orders_pk_unique(_mart(spark, export_dir))


def quality_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """All seven checks over the mart built from the exports; never fails."""
    return quality.quality_report(_mart(spark, export_dir))


def quality_gate(spark: SparkSession, export_dir: str) -> DataFrame:
    """All seven checks on the stored mart; raises naming every failing check, else returns the report.

    The mart is only built, by a full refresh, where one of its tables was last built from other exports.
    """
    wh = Warehouse(spark)
    if not warehouse.stored_from(wh, export_dir):
        warehouse.full_refresh(wh, export_dir)
    return quality.quality_gate(spark, warehouse.stored_mart(wh))


def reopen_stored_warehouse(spark: SparkSession, export_dir: str) -> DataFrame:
    """Make what an earlier session stored available by name; stores it first where nothing is."""
    wh = Warehouse(spark)
    if warehouse.stored_from(wh, export_dir):
        return warehouse.reopen_stored(wh)
    return warehouse.full_refresh(wh, export_dir)


# -- warehouse refresh ---------------------------------------------------------------

def stage_all_sources(
    spark: SparkSession, export_dir: str, fmt: str = "parquet", csv_multiline: bool = True
) -> DataFrame:
    """Validate and stage all seven exports (``fmt`` parquet or csv); rows staged per table."""
    return warehouse.stage_all_sources(Warehouse(spark), export_dir, fmt, csv_multiline)


def stage_csv_exports(spark: SparkSession, export_dir: str, csv_multiline: bool = True) -> DataFrame:
    """Stage all seven CSV exports with types inferred from every value; each column's type and missing values."""
    return warehouse.stage_csv_exports(Warehouse(spark), export_dir, csv_multiline)


def transform_dimensions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the dimensions from staging (staging the exports they read where they are not)."""
    wh = Warehouse(spark)
    warehouse.stage_absent(wh, export_dir, ["users", "products", "distribution_centers"])
    return warehouse.transform_dimensions(wh)


def transform_facts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the facts from staging (staging the exports they read where they are not)."""
    wh = Warehouse(spark)
    warehouse.stage_absent(wh, export_dir, ["orders", "order_items"])
    return warehouse.transform_facts(wh)


def transform_all(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dimensions, facts and views over staging (staging the exports they read where they are not)."""
    wh = Warehouse(spark)
    warehouse.stage_absent(wh, export_dir, ["users", "products", "distribution_centers", "orders", "order_items"])
    return warehouse.transform_all(wh)


def publish_metric_views(spark: SparkSession, export_dir: str) -> DataFrame:
    """Publish the three views over the stored mart; tables not yet built from these exports are built first."""
    wh = Warehouse(spark)
    if not warehouse.stored_from(wh, export_dir, ["dim_products"]):
        dim_products(spark, export_dir)
    if not warehouse.stored_from(wh, export_dir, warehouse.FACTS):
        fact_orders(spark, export_dir)
        fact_order_items(spark, export_dir)
    return warehouse.publish_metric_views(wh)


def full_refresh(
    spark: SparkSession, export_dir: str, fmt: str = "parquet", csv_multiline: bool = True
) -> DataFrame:
    """Validate, stage, rebuild and publish everything; fifteen (table_name, row_count) rows.

    ``fmt`` is parquet or csv. Turn ``csv_multiline`` off for large CSV files without line
    ends in quoted fields, so that each is read by many tasks.
    """
    return warehouse.full_refresh(Warehouse(spark), export_dir, fmt, csv_multiline)


def refresh_from_csv_exports(spark: SparkSession, export_dir: str, csv_multiline: bool = True) -> DataFrame:
    """A full refresh from CSV exports; the daily metrics per category, read from the published view."""
    wh = Warehouse(spark)
    warehouse.full_refresh(wh, export_dir, "csv", csv_multiline)
    return wh.mart("daily_commerce_metrics")


def refresh_with_quarantine(spark: SparkSession, export_dir: str, fmt: str = "csv", csv_multiline: bool = True) -> DataFrame:
    """A refresh that keeps failing rows out of the mart and publishes it once all checks pass; the rows set aside."""
    return quarantine.refresh_with_quarantine(Warehouse(spark), export_dir, fmt, csv_multiline)


# -- web events, inventory and export monitoring ----------------------------------------

def distinct_events(spark: SparkSession, export_dir: str) -> DataFrame:
    """Web events with repeated deliveries removed."""
    return web.distinct_events(_exports(spark, export_dir).raw("events"))


def daily_conversion_funnel(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per day: sessions and those reaching a product page, the cart and a purchase."""
    return web.daily_conversion_funnel(_exports(spark, export_dir).raw("events"))


def buyer_repeat_rate(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per signup month: buyers, buyers on two or more order days, and the repeat rate."""
    return analytics.buyer_repeat_rate(_mart(spark, export_dir))


def monthly_top_categories(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per calendar month: the category with the highest sold-line revenue."""
    return analytics.monthly_top_categories(_mart(spark, export_dir))


def new_vs_returning_buyers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per order day: buyers, first-time buyers and returning buyers."""
    return analytics.new_vs_returning_buyers(_mart(spark, export_dir))


def daily_event_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per day and event type: distinct events, sessions and signed-in users."""
    return web.daily_event_counts(_exports(spark, export_dir).raw("events"))


def inventory_on_hand_by_center(spark: SparkSession, export_dir: str) -> DataFrame:
    """Unsold stock per distribution center and category."""
    return inventory.inventory_on_hand_by_center(_exports(spark, export_dir).raw("inventory_items"))


def daily_stock_levels(spark: SparkSession, export_dir: str) -> DataFrame:
    """Units received, sold and left per distribution center and day."""
    return inventory.daily_stock_levels(_exports(spark, export_dir).raw("inventory_items"))


def stock_sales_mismatches(spark: SparkSession, export_dir: str) -> DataFrame:
    """Units marked sold without a sale, sold but still in stock, or sold twice."""
    return inventory.stock_sales_mismatches(_mart(spark, export_dir), _exports(spark, export_dir).raw("inventory_items"))


def data_freshness_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rows, undated rows and time span of each timed export."""
    return monitoring.data_freshness_report(_exports(spark, export_dir))


def duplicate_raw_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Key values repeated in a raw export, with copies and distinct versions."""
    return monitoring.duplicate_raw_keys(_exports(spark, export_dir))


def validate_export_schemas(spark: SparkSession, export_dir: str) -> DataFrame:
    """Presence and castability of every consumed export column; fails if any is unfit.

    The report has one row per consumed column (a few dozen), so it is
    checked on the driver before it is returned.
    """
    report = monitoring.validate_export_schemas(_exports(spark, export_dir))
    rows = report.collect()
    monitoring.enforce_export_schemas(rows)
    return spark.createDataFrame(rows, report.schema)


def row_count_drift_monitor(spark: SparkSession, export_dir: str, run_id: str | None = None) -> DataFrame:
    """Record the export row counts of this run and flag unusual change since the last run.

    ``run_id`` defaults to the current UTC time, so runs sort in time order.
    """
    wh = Warehouse(spark)
    wh.ensure_databases()
    run = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return monitoring.row_count_drift(spark, _exports(spark, export_dir), wh.mart_name("row_count_history"), run)


# -- estimates --------------------------------------------------------------------

def approx_daily_order_volume(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimated distinct orders with a sold line, per day."""
    return estimates.approx_daily_order_volume(_mart(spark, export_dir))


def approx_daily_active_buyers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimated distinct buyers with a sold line, per day."""
    return estimates.approx_daily_active_buyers(_mart(spark, export_dir))


def approx_sale_price_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per category."""
    return estimates.approx_sale_price_quantiles(_mart(spark, export_dir))


def approx_top_products(spark: SparkSession, export_dir: str) -> DataFrame:
    """Products holding at least one percent of all sold lines, with their share."""
    return estimates.approx_top_products(_mart(spark, export_dir))


# -- export ------------------------------------------------------------------------

def partitioned_fact_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write the item fact with its order date as one folder per day; rows and revenue per folder."""
    wh = Warehouse(spark)
    wh.ensure_databases()
    return export.export_items_by_date(spark, _mart(spark, export_dir), wh.mart_name("fact_order_items_by_date"))


def stage_single_source(spark: SparkSession, export_dir: str, name: str = "orders", fmt: str = "parquet") -> DataFrame:
    """Stage one named export (default ``orders``) on its own; an unknown name is an error."""
    return warehouse.stage_single_source(Warehouse(spark), export_dir, name, fmt)


def daily_refresh_with_quality_gate(
    spark: SparkSession, export_dir: str, run_id: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The scheduled run: refresh everything, then fail if a quality check fails.

    A scheduler passes its logical run date as ``run_id``; restarting with the
    same id resumes at the first unfinished step. Without one, every call is a
    new run that executes all steps.
    """
    run = run_id or f"adhoc-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return refresh.daily_refresh_with_quality_gate(Warehouse(spark), export_dir, run, retry_delay_seconds=120.0, fmt=fmt)
