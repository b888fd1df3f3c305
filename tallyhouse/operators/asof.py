"""As-of join: each row with the last log entry at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_entry(
    rows: DataFrame, at: str, log: DataFrame, logged_at: str, by: str, tie: str, carry: Sequence[str]
) -> DataFrame:
    """``rows`` with the columns ``carry`` and ``logged_at`` of the last entry of ``log`` that has the same ``by``.

    Only entries at or before the row's ``at`` count; of several at one time, the one with the
    greatest ``tie`` does. Without such an entry, and for a NULL ``by`` or ``at``, the added columns
    are NULL. Every row is returned once, and entries that occur twice change nothing.

    The last entry is carried forward within each day first, and then from day to day, which takes
    a row per day. So a ``by`` with very many entries is spread over as many tasks as it has days.
    """
    entry = F.struct(F.col(logged_at).alias("entry_at"), F.col(tie).alias("tie"), *(F.col(c).alias(f"carried_{c}") for c in carry))
    asking = rows.select(F.col(by).alias("of"), F.col(at).alias("at"), F.struct("*").alias("row"))
    entries = log.where(F.col(by).isNotNull() & F.col(logged_at).isNotNull()).select(
        F.col(by).alias("of"), F.col(logged_at).alias("at"), entry.alias("entry")
    )
    timeline = asking.unionByName(entries, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    # The default frame of an ordered window takes in all entries of the same time.
    today = F.max("entry").over(Window.partitionBy("of", "day").orderBy("at"))
    before = Window.partitionBy("of").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = timeline.groupBy("of", "day").agg(F.max("entry").alias("entry")).select(
        F.col("of").alias("of_key"), F.col("day").alias("of_day"), F.max("entry").over(before).alias("earlier")
    )
    found = timeline.withColumn("today", today).where("row IS NOT NULL").join(
        days, (F.col("of") == F.col("of_key")) & (F.col("day") == F.col("of_day")), "left"
    )
    last = found.select("row", F.coalesce("today", "earlier").alias("last"))
    return last.select("row.*", *(F.col(f"last.carried_{c}").alias(c) for c in carry), F.col("last.entry_at").alias(logged_at))
