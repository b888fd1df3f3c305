"""DuckDB SQL stating what each data-quality check and the report return."""

from __future__ import annotations

from tallyhouse.plans.sales_sql import METRIC_CTES

_CHECK_ROWS = {
    "fact_orders_not_empty": ("(SELECT COUNT(*) FROM fact_orders)", "> 0"),
    "fact_order_items_not_empty": ("(SELECT COUNT(*) FROM fact_order_items)", "> 0"),
    "daily_metrics_not_empty": ("(SELECT COUNT(*) FROM daily_commerce_metrics)", "> 0"),
    "daily_summary_not_empty": ("(SELECT COUNT(*) FROM daily_summary_metrics)", "> 0"),
    "order_date_not_null": ("(SELECT COUNT(*) FROM fact_orders WHERE order_date IS NULL)", "= 0"),
    "fact_items_orphaned": (
        "(SELECT COUNT(*) FROM fact_order_items i "
        "WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.order_id = i.order_id))",
        "= 0",
    ),
    "fact_orders_pk_unique": (
        "(SELECT COUNT(*) FROM (SELECT order_id FROM fact_orders GROUP BY order_id HAVING COUNT(*) > 1))",
        "= 0",
    ),
}


def _check_select(name: str) -> str:
    observed, healthy = _CHECK_ROWS[name]
    return (
        f"SELECT '{name}' AS check_name, ({observed} {healthy}) AS ok, "
        f"CAST({observed} AS BIGINT) AS observed"
    )


CHECK_SQL = {name: METRIC_CTES + "\n" + _check_select(name) for name in _CHECK_ROWS}

QUALITY_REPORT_SQL = METRIC_CTES + "\n" + "\nUNION ALL\n".join(_check_select(n) for n in _CHECK_ROWS)
