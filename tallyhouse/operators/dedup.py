"""Pick one row per key: the latest version, or a deterministic representative.

All three helpers rank rows with ``row_number`` over a window partitioned by the
key and keep rank 1. Catalyst turns the ``rank = 1`` filter into a
``WindowGroupLimit`` that already runs on the map side, so each task forwards at
most one row per key into the shuffle. A key holding a third of all rows (a hot
key, or the NULL key, which forms one group) therefore costs no more shuffle
traffic than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def sort_order(ascending: Sequence[str] = (), descending: Sequence[str] = ()) -> list[Column]:
    """Sort expressions with NULLs last: ``descending`` columns first, then ``ascending``.

    Columns are referenced through ``F.expr``, which needs fewer round trips
    to the JVM than ``F.col`` and keeps planning a many-column ordering cheap.
    """
    return [F.expr(f"`{c}`").desc_nulls_last() for c in descending] + [
        F.expr(f"`{c}`").asc_nulls_last() for c in ascending
    ]


def first_per_group(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """The first row of each group of ``keys`` under ``order``; NULL keys form one group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def keep_latest(df: DataFrame, key: str, ts: str, tiebreak: Sequence[str]) -> DataFrame:
    """Newest row per ``key`` by ``ts`` (NULL timestamps last).

    Rows tied on the timestamp go to the one smallest on ``tiebreak`` in that
    order (code-point order for text, NULLs last), so reruns pick the same row.
    """
    return first_per_group(df, key, sort_order(ascending=tiebreak, descending=[ts]))


def keep_one(df: DataFrame, key: str, tiebreak: Sequence[str]) -> DataFrame:
    """One row per ``key`` when copies carry no date: the smallest on ``tiebreak``."""
    return first_per_group(df, key, sort_order(ascending=tiebreak))
