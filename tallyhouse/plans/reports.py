"""Dashboard reports over the daily metrics.

Each report is a small top-k: Spark plans ``orderBy(...).limit(n)`` as a
per-partition top-n followed by one merge, so no full sort of the metrics runs.
Reports keep snake_case column names; ``with_headings`` applies the display
headings the dashboards show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import top_rows

# Display headings of the three dashboard tiles (Turkish, as the dashboards show them).
RECENT_DAILY_SALES_HEADINGS = {
    "daily_order_volume": "Toplam Sipariş",
    "daily_revenue": "Net Ciro ($)",
}
RECENT_CATEGORY_SALES_HEADINGS = {
    "category": "Kategori",
    "units_sold": "Satılan Ürün Adedi",
    "category_revenue": "Kategori Cirosu ($)",
}
RECENT_TOP_CATEGORIES_HEADINGS = {
    "category": "Günün Lider Kategorisi",
    "category_revenue": "Elde Edilen Ciro ($)",
}


def with_headings(df: DataFrame, headings: dict[str, str]) -> DataFrame:
    """Rename columns to display headings (spaces and symbols allowed)."""
    return df.withColumnsRenamed(headings)


def recent_daily_sales(daily_summary: DataFrame, n: int = 10) -> DataFrame:
    """Order volume and revenue of the ``n`` latest order days, latest first."""
    return top_rows(
        daily_summary.select("order_date", "daily_order_volume", "daily_revenue"),
        [F.col("order_date").desc_nulls_last()],
        n,
    )


def recent_category_sales(daily_metrics: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` day-and-category rows: latest day first, then highest revenue."""
    return top_rows(
        daily_metrics.select("order_date", "category", "units_sold", "category_revenue"),
        [
            F.col("order_date").desc_nulls_last(),
            F.col("category_revenue").desc_nulls_last(),
            F.col("category").asc_nulls_last(),
        ],
        n,
    )


def recent_top_categories(daily_top: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest order days with their top-revenue category, latest first."""
    return top_rows(
        daily_top.select("order_date", "category", "category_revenue"),
        [F.col("order_date").desc_nulls_last()],
        n,
    )
