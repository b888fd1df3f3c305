"""Text cleaning, strict casts and CSV exports."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.functions import clean_code, clean_text
from tallyhouse.sources.exports import RAW_SCHEMAS, conform, read_csv


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        (None, "Unknown"),
        ("", "Unknown"),
        ("   ", "Unknown"),
        ("\u00a0\u3000 ", "Unknown"),
        (" Denim ", "Denim"),
        ("\u3000Bags\u00a0", "Bags"),
        ("\u2009thin\u202f", "thin"),
        ("Shipped\t", "Shipped\t"),
        ("\tTabbed", "\tTabbed"),
        ("  two  words ", "two  words"),
    ],
)
def test_clean_text(spark, raw, cleaned):
    assert _one(spark, lambda c: clean_text(c, "Unknown"), raw) == cleaned


def test_clean_code_lowers_dotted_capital_i(spark):
    assert _one(spark, lambda c: clean_code(c, "unknown"), "\u0130STANBUL\u00a0") == "istanbul"
    assert _one(spark, lambda c: clean_code(c, "unknown"), " ") == "unknown"
    assert _one(spark, lambda c: clean_code(c, "unknown"), " CANCELED ") == "canceled"


def test_conform_casts_by_name_and_rounds(spark):
    df = spark.createDataFrame(
        [("2.5", "7", "x", "2024-01-01 01:30:00", None, "extra")],
        "num_of_item string, order_id string, status string, created_at string, user_id string, other string",
    )
    row = conform(df, RAW_SCHEMAS["orders"]).first()
    assert row["order_id"] == 7 and row["num_of_item"] == 3 and row["user_id"] is None
    assert row["created_at"] == dt.datetime(2024, 1, 1, 1, 30)


def test_conform_rejects_junk_and_missing_columns(spark):
    junk = spark.createDataFrame([("abc",)], "age string").select(
        F.lit(1).cast("bigint").alias("id"), "age"
    )
    users = RAW_SCHEMAS["users"]
    with pytest.raises(AnalysisException):
        conform(junk, users)
    bad = spark.createDataFrame([("abc",)], "order_id string")
    full = bad.select(
        "order_id", F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("bigint").alias("num_of_item"),
    )
    with pytest.raises(Exception):
        conform(full, RAW_SCHEMAS["orders"]).collect()


def test_csv_quotes_newlines_and_extra_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "shop_products.csv")
    # Made-up product rows for the test: quoted comma, doubled quote, quoted newline, extra column.
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("extra,id,name,category,brand,department,retail_price,cost,distribution_center_id\n")
        handle.write('x,1,"Tee, 3-pack",Tops,"The ""Best"" Co",Men,24.99,9.5,1\n')
        handle.write('y,2,"Two\nlines",Denim,B,Women,,,\n')
    rows = {r["id"]: r for r in conform(read_csv(spark, path), RAW_SCHEMAS["products"]).collect()}
    assert rows[1]["name"] == "Tee, 3-pack"
    assert rows[1]["brand"] == 'The "Best" Co'
    assert rows[2]["name"] == "Two\nlines"
    assert rows[2]["retail_price"] is None and rows[1]["retail_price"] == 24.99


def test_csv_malformed_row_fails_the_write(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "distribution_centers.csv")
    # Made-up rows for the test; the second has one field too many.
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("id,name,latitude,longitude\n1,Hub,1.0,2.0\n2,Bad,1.0,2.0,3.0\n")
    with pytest.raises(Exception):
        read_csv(spark, path).write.mode("overwrite").parquet(os.path.join(folder, "out"))


def test_offset_timestamps_move_to_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(
                [("1", "2024-01-01 01:30:00+03:00"), ("2", "2024-01-01 01:30:00")], "order_id string, created_at string"
            ).select(
                "order_id", F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("string").alias("status"),
                "created_at", F.lit(None).cast("bigint").alias("num_of_item"),
            )
            rows = {r["order_id"]: r["created_at"] for r in conform(df, RAW_SCHEMAS["orders"]).collect()}
            assert rows[1] == dt.datetime(2023, 12, 31, 22, 30)
            assert rows[2] == dt.datetime(2024, 1, 1, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_headings_survive_parquet_and_unknown_exports_are_rejected(spark, scratch_dir):
    from tallyhouse.plans import reports
    from tallyhouse.sources.exports import Exports

    df = spark.createDataFrame([(dt.date(2024, 1, 1), "Tops", 3, 9.5)],
                               "order_date date, category string, units_sold bigint, category_revenue double")
    labelled = reports.with_headings(df, reports.RECENT_CATEGORY_SALES_HEADINGS)
    path = os.path.join(scratch_dir, "labelled")
    labelled.write.mode("overwrite").parquet(path)
    assert spark.read.parquet(path).columns == ["order_date", "Kategori", "Satılan Ürün Adedi", "Kategori Cirosu ($)"]
    with pytest.raises(ValueError):
        Exports(spark, scratch_dir).raw("customers")
