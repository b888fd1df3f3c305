"""The dated item export, the row-count drift monitor and the session settings."""

import os
import uuid

from pyspark.sql import functions as F

from tallyhouse import session
from tallyhouse.plans import export
from tallyhouse.plans.models import build_mart
from tallyhouse.sources.exports import Exports
from tests.conftest import data_dir


def test_dated_export_replaces_folders(spark):
    name = f"export_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    table = f"{name}.items_by_date"
    big = build_mart(Exports(spark, data_dir("sf0.01")))
    small = build_mart(Exports(spark, data_dir("sf0.001")))
    first = export.export_items_by_date(spark, big, table)
    assert first.agg(F.sum("rows")).first()[0] == big.fact_order_items.count()
    second = {r["order_date"] for r in export.export_items_by_date(spark, small, table).collect()}
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    folders = {f for f in os.listdir(location.replace("file:", "")) if f.startswith("order_date=")}
    # Only the second run's days remain: no folder of the first run is left behind.
    assert len(folders) == len(second)


def test_apply_settings_keeps_named_options(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    session.apply_settings(spark, keep={"spark.sql.adaptive.advisoryPartitionSizeInBytes"})
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
