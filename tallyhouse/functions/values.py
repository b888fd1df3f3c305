"""Numeric defaults and exact money arithmetic.

Money is stored as DOUBLE but summed as a fixed-point decimal. A double sum
depends on the order rows reach the aggregate, which changes with partitioning,
so the last bits of a total (and with them a tie between two categories) could
differ between runs. Summing exact decimals makes every total independent of
how the cluster splits the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed with six decimal places; each amount stays below 10**12.
MONEY_TYPE = "decimal(18,6)"


def _as_column(col: Column | str) -> Column:
    # F.expr resolves a quoted name in fewer JVM round trips than F.col.
    return F.expr(f"`{col}`") if isinstance(col, str) else col


def zero_if_null(col: Column | str, data_type: str) -> Column:
    """Cast strictly to ``data_type`` and replace NULL by zero."""
    return F.coalesce(_as_column(col).cast(data_type), F.lit(0).cast(data_type))


def as_money(col: Column | str) -> Column:
    """An amount as an exact decimal, ready to be summed."""
    return _as_column(col).cast(MONEY_TYPE)


def sum_money(col: Column | str) -> Column:
    """Exact decimal sum of an amount column, still a decimal (for further sums)."""
    return F.sum(as_money(col))


def money_sum(col: Column | str) -> Column:
    """Exact sum of an amount column, returned as DOUBLE."""
    return sum_money(col).cast("double")
