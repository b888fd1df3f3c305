"""DuckDB SQL stating the (table_name, row_count) rows the refresh steps report."""

from __future__ import annotations

from tallyhouse.plans.sales_sql import METRIC_CTES
from tallyhouse.sources.exports import EXPORT_OF_STAGING


def _counts(pairs: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {source}" for name, source in pairs
    )


STAGE_ALL_SOURCES_SQL = _counts(list(EXPORT_OF_STAGING.items()))

STAGE_SINGLE_SOURCE_SQL = _counts([("orders", "shop_orders")])

_DIMENSIONS = [(name, name) for name in ("dim_users", "dim_products", "dim_distribution_centers")]
_FACTS = [(name, name) for name in ("fact_orders", "fact_order_items")]
_VIEWS = [(name, name) for name in ("daily_commerce_metrics", "daily_summary_metrics", "daily_top_category")]

TRANSFORM_DIMENSIONS_SQL = METRIC_CTES + "\n" + _counts(_DIMENSIONS)

TRANSFORM_FACTS_SQL = METRIC_CTES + "\n" + _counts(_FACTS)

PUBLISH_METRIC_VIEWS_SQL = METRIC_CTES + "\n" + _counts(_VIEWS)

TRANSFORM_ALL_SQL = METRIC_CTES + "\n" + _counts(_DIMENSIONS + _FACTS + _VIEWS)

FULL_REFRESH_SQL = METRIC_CTES + "\n" + _counts(list(EXPORT_OF_STAGING.items()) + _DIMENSIONS + _FACTS + _VIEWS)
