"""What differs between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """The rows of two table states that differ: ``key_value``, ``change`` and ``changed_columns``.

    ``key`` is unique in either state; NULL is a key like any other. ``change`` is ``added``,
    ``removed`` or ``changed``. ``changed_columns`` names the columns whose values differ, in the
    order of ``current``, and is empty for added and removed rows. NULL equals NULL.
    """
    before = previous.select(F.struct(*current.columns).alias("before"))
    after = current.select(F.struct("*").alias("after"))
    met = before.join(after, F.col(f"before.{key}").eqNullSafe(F.col(f"after.{key}")), "full")
    differs = lambda c: F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c))
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    compared = met.select(
        F.coalesce(f"after.{key}", f"before.{key}").alias("key_value"),
        F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed").alias("change"),
        F.when(both, F.array_compact(F.array(*map(differs, current.columns)))).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return compared.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
