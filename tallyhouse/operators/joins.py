"""Joins used by the models and checks.

Dimension lookups carry no hint: adaptive execution broadcasts a side it has measured
to be small and splits skewed partitions otherwise (a best-selling product can carry a
large share of all order lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def keep_with_parent(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` occurs in ``parent`` (an EXISTS test; NULL never matches)."""
    return child.join(parent.select(key), on=key, how="left_semi")


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is NULL or missing from ``parent``."""
    return child.join(parent.select(key), on=key, how="left_anti")


def join_dimension(fact: DataFrame, dimension: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Look up ``dimension`` attributes for each ``fact`` row by an equal ``key``."""
    return fact.join(dimension, on=key, how=how)
