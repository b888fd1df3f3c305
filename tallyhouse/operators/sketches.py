"""Approximate distinct counts by one mergeable sketch per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-two logarithm of the sketch size; 14 gives a standard error under 1%.
SKETCH_LOG_SIZE = 14


def approx_distinct_per_group(
    df: DataFrame, keys: Sequence[str], value: str, alias: str, log_size: int = SKETCH_LOG_SIZE
) -> DataFrame:
    """Per group of ``keys``: estimated distinct non-NULL ``value`` count as DOUBLE, 0 where there is none."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(log_size)))
    return df.groupBy(*keys).agg(F.coalesce(estimate, F.lit(0)).cast("double").alias(alias))
