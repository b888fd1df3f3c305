"""The warehouse refresh: stage the exports, rebuild the mart, publish the views.

Steps, each idempotent (a rerun on unchanged input leaves identical tables):

1. ``stage_all_sources``: check that all seven exports exist (one error names
   every missing one, before anything is written), then copy each export
   unchanged into its staging table.
2. ``transform_dimensions``: rebuild the three dimensions from staging.
3. ``transform_facts``: rebuild the order fact, then the item fact checked
   against the order fact just written.
4. ``publish_metric_views``: define the three daily views over the mart tables.

``full_refresh`` runs all four. Quality checks are separate
(``tallyhouse.plans.quality``); ``tallyhouse.plans.refresh`` chains both for
the scheduled run. Each step returns ``(table_name, row_count)`` rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import models
from tallyhouse.plans.models import Mart
from tallyhouse.plans.views import VIEW_NAMES, view_sql
from tallyhouse.sources.catalog import Warehouse, counts_frame, publish_view, reopen, replace_table, source_stamp, stamp_of
from tallyhouse.sources.csv_exports import ColumnReport, inferred_columns, typed
from tallyhouse.sources.exports import EXPORT_OF_STAGING, RAW_SCHEMAS, conform, missing_exports, read_export

T = TypeVar("T")

STAGING_NAMES = list(EXPORT_OF_STAGING)

# Independent writes (the seven staging tables, the three dimensions) are
# submitted as concurrent Spark jobs, so a small table does not wait for a
# large one and the cluster stays busy.
MAX_CONCURRENT_WRITES = 8


def _run_concurrently(tasks: list[tuple[str, Callable[[], T]]]) -> list[tuple[str, T]]:
    """Run named write tasks in parallel driver threads; results in the given order."""
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, len(tasks))) as pool:
        futures = [(name, pool.submit(task)) for name, task in tasks]
        return [(name, future.result()) for name, future in futures]


DIMENSIONS = ["dim_users", "dim_products", "dim_distribution_centers"]
FACTS = ["fact_orders", "fact_order_items"]


def stage_one(
    warehouse: Warehouse, export_dir: str, name: str, fmt: str = "parquet", csv_multiline: bool = True
) -> int:
    """Replace staging table ``name`` with every row and column of its export; CSV columns get inferred types."""
    if name not in EXPORT_OF_STAGING:
        raise ValueError(f"unknown table name: {name!r}; expected one of {', '.join(STAGING_NAMES)}")
    export = EXPORT_OF_STAGING[name]
    missing = missing_exports(warehouse.spark, export_dir, [export], fmt)
    if missing:
        raise FileNotFoundError(f"missing export: {export}")
    warehouse.ensure_databases()
    if fmt == "csv":
        return _stage_csv(warehouse, export_dir, name, csv_multiline)[0]
    raw = read_export(warehouse.spark, export_dir, export, fmt)
    return replace_table(raw, warehouse.staging_name(name), stamp=source_stamp(export_dir))


def _stage_csv(warehouse: Warehouse, export_dir: str, name: str, multiline: bool) -> tuple[int, list[ColumnReport]]:
    """Stage a CSV export with inferred types; the rows staged and what each column holds."""
    text = read_export(warehouse.spark, export_dir, EXPORT_OF_STAGING[name], "csv", multiline)
    columns = inferred_columns(text)
    return replace_table(typed(text, columns), warehouse.staging_name(name), stamp=source_stamp(export_dir)), columns


def stage_csv_exports(warehouse: Warehouse, export_dir: str, multiline: bool = True) -> DataFrame:
    """Stage all seven CSV exports; the type and missing values of each column."""
    validate_inputs(warehouse.spark, export_dir, "csv")
    warehouse.ensure_databases()
    found = _run_concurrently(
        [(name, lambda name=name: _stage_csv(warehouse, export_dir, name, multiline)[1]) for name in STAGING_NAMES]
    )
    rows = [(name, c.column_name, c.data_type, c.missing) for name, columns in found for c in columns]
    return warehouse.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, missing bigint")


def stage_single_source(warehouse: Warehouse, export_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Stage one export on its own; only that export has to exist."""
    rows = stage_one(warehouse, export_dir, name, fmt)
    return counts_frame(warehouse.spark, [(name, rows)])


def validate_inputs(spark: SparkSession, export_dir: str, fmt: str = "parquet") -> None:
    """Fail with one error naming every missing export."""
    missing = missing_exports(spark, export_dir, list(EXPORT_OF_STAGING.values()), fmt)
    if missing:
        raise FileNotFoundError(f"missing exports: {', '.join(missing)}")


def stage_all_sources(
    warehouse: Warehouse, export_dir: str, fmt: str = "parquet", csv_multiline: bool = True
) -> DataFrame:
    """Validate all seven exports, then stage each one; rows staged per table."""
    validate_inputs(warehouse.spark, export_dir, fmt)
    warehouse.ensure_databases()
    tasks = [
        (name, lambda name=name: stage_one(warehouse, export_dir, name, fmt, csv_multiline)) for name in STAGING_NAMES
    ]
    return counts_frame(warehouse.spark, _run_concurrently(tasks))


def staged(warehouse: Warehouse, name: str) -> DataFrame:
    """A staging table's consumed columns, strictly cast."""
    return conform(warehouse.staging(name), RAW_SCHEMAS[name])


def stored_mart(warehouse: Warehouse) -> Mart:
    """The five stored mart tables."""
    return Mart(
        dim_users=warehouse.mart("dim_users"),
        dim_products=warehouse.mart("dim_products"),
        dim_distribution_centers=warehouse.mart("dim_distribution_centers"),
        fact_orders=warehouse.mart("fact_orders"),
        fact_order_items=warehouse.mart("fact_order_items"),
    )


def _staged_stamp(warehouse: Warehouse, *names: str) -> str:
    """The stamp of the exports that all of these staging tables come from, if they agree."""
    stamps = {stamp_of(warehouse.spark, warehouse.staging_name(name)) for name in names}
    return stamps.pop() or "unknown" if len(stamps) == 1 else "mixed"


def transform_dimensions(warehouse: Warehouse) -> DataFrame:
    """Rebuild dim_users, dim_products and dim_distribution_centers from staging."""
    warehouse.ensure_databases()
    built = {"users": models.dim_users, "products": models.dim_products, "distribution_centers": models.dim_distribution_centers}

    def build(source: str) -> int:
        dimension = built[source](staged(warehouse, source))
        return replace_table(dimension, warehouse.mart_name(f"dim_{source}"), stamp=_staged_stamp(warehouse, source))

    tasks = [(f"dim_{source}", lambda source=source: build(source)) for source in built]
    return counts_frame(warehouse.spark, _run_concurrently(tasks))


def transform_facts(warehouse: Warehouse) -> DataFrame:
    """Rebuild fact_orders, then fact_order_items checked against the new fact_orders."""
    warehouse.ensure_databases()
    buckets = warehouse.fact_buckets or None
    bucket_by = "order_id" if buckets else None
    orders = models.fact_orders(staged(warehouse, "orders"))
    stamp = _staged_stamp(warehouse, "orders")
    orders_rows = replace_table(orders, warehouse.mart_name("fact_orders"), bucket_by, buckets, stamp=stamp)
    items = models.fact_order_items(staged(warehouse, "order_items"), warehouse.mart("fact_orders"))
    stamp = _staged_stamp(warehouse, "orders", "order_items")
    items_rows = replace_table(items, warehouse.mart_name("fact_order_items"), bucket_by, buckets, stamp=stamp)
    return counts_frame(warehouse.spark, [("fact_orders", orders_rows), ("fact_order_items", items_rows)])


def publish_metric_views(warehouse: Warehouse) -> DataFrame:
    """Define or replace the three daily views over the stored mart; rows each returns now."""
    warehouse.ensure_databases()
    for name, sql in view_sql(warehouse.mart_db).items():
        publish_view(warehouse.spark, warehouse.mart_name(name), sql)
    tasks = [(name, lambda name=name: warehouse.mart(name).count()) for name in VIEW_NAMES]
    return counts_frame(warehouse.spark, _run_concurrently(tasks))


def stage_absent(warehouse: Warehouse, export_dir: str, names: list[str]) -> None:
    """Stage those of ``names`` that are not yet staged from ``export_dir``, by this session or an earlier one."""
    warehouse.ensure_databases()
    for name in names:
        table = warehouse.staging_name(name)
        if stamp_of(warehouse.spark, table) != source_stamp(export_dir) or not reopen(warehouse.spark, table):
            stage_one(warehouse, export_dir, name)


def reopen_stored(warehouse: Warehouse) -> DataFrame:
    """Make the tables and views an earlier session stored available by name; their rows now.

    Reads no export and writes no table. Raises ``FileNotFoundError`` naming what is not stored.
    """
    warehouse.ensure_databases()
    staging = [(n, warehouse.staging_name(n)) for n in STAGING_NAMES]
    mart = [(n, warehouse.mart_name(n)) for n in [*DIMENSIONS, *FACTS]]
    if absent := [name for name, table in [*staging, *mart] if not reopen(warehouse.spark, table)]:
        raise FileNotFoundError(f"not stored: {', '.join(absent)}")
    counts = [(name, warehouse.spark.table(table).count()) for name, table in [*staging, *mart]]
    return _concat([counts_frame(warehouse.spark, counts), publish_metric_views(warehouse)])


def transform_all(warehouse: Warehouse) -> DataFrame:
    """Dimensions, facts and views on the current staging tables; no export is read."""
    parts = [transform_dimensions(warehouse), transform_facts(warehouse), publish_metric_views(warehouse)]
    return _concat(parts)


def full_refresh(
    warehouse: Warehouse, export_dir: str, fmt: str = "parquet", csv_multiline: bool = True
) -> DataFrame:
    """Validate and stage all exports, rebuild the mart and publish the views (15 rows)."""
    return _concat([stage_all_sources(warehouse, export_dir, fmt, csv_multiline), transform_all(warehouse)])


def stored_from(warehouse: Warehouse, export_dir: str, names: list[str] | None = None) -> bool:
    """Whether these mart tables (all five by default) were last built from ``export_dir``.

    Makes them available by name if so; changes nothing else.
    """
    warehouse.ensure_databases()
    tables = [warehouse.mart_name(name) for name in names or [*DIMENSIONS, *FACTS]]
    return all(
        stamp_of(warehouse.spark, table) == source_stamp(export_dir) and reopen(warehouse.spark, table) for table in tables
    )


def _concat(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def published_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.mart(name) for name in VIEW_NAMES}


STEPS = ["all", "load", "load_table", "transform", "transform_dims", "transform_facts", "transform_views"]


def run_step(
    warehouse: Warehouse, export_dir: str, step: str = "all", table: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Run one named step of the refresh and return its ``(table_name, row_count)`` rows.

    ``all`` stages and rebuilds everything; ``load`` stages all exports;
    ``load_table`` stages the export named by ``table`` only; ``transform`` runs
    the dimension, fact and view steps; the other three run one of them. Quality
    checks are not part of any step.
    """
    if step not in STEPS:
        raise ValueError(f"unknown step: {step!r}; expected one of {', '.join(STEPS)}")
    if step == "load_table":
        if table is None:
            raise ValueError("step 'load_table' needs a table name")
        return stage_single_source(warehouse, export_dir, table, fmt)
    actions = {
        "all": lambda: full_refresh(warehouse, export_dir, fmt),
        "load": lambda: stage_all_sources(warehouse, export_dir, fmt),
        "transform": lambda: transform_all(warehouse),
        "transform_dims": lambda: transform_dimensions(warehouse),
        "transform_facts": lambda: transform_facts(warehouse),
        "transform_views": lambda: publish_metric_views(warehouse),
    }
    return actions[step]()
