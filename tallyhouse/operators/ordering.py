"""Sorting and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def ordered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """A full sort; state NULL order in each expression (``asc_nulls_last`` and so on)."""
    return df.orderBy(*order)


def top_rows(df: DataFrame, order: Sequence[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows under ``order`` (planned as a distributed top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)
