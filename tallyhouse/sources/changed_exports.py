"""Exports of one table from times when it had other columns or types, read as one."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_type(name: str, source: T.DataType, target: T.DataType) -> Column:
    """A column as another type; the job fails where that would change or lose a value."""
    value = F.col(f"`{name}`")
    if source == target:
        return value
    held = value.try_cast(target)
    if isinstance(source, T.StringType):
        fits = held.isNotNull()
    else:
        fits = F.coalesce(held.try_cast(source) == value, F.lit(False))
    refused = F.raise_error(F.concat(F.lit(f"{name} is no {target.simpleString()}: "), value.cast("string")))
    return F.when(value.isNull() | fits, held).otherwise(refused.cast(target))


def read_together(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """The rows of all Parquet exports in ``paths`` with the columns and types of ``schema``.

    A column that an export lacks is NULL there, and one that ``schema`` lacks is left out. Exports of the same
    form are read as one, so the plan grows with the number of forms and not of exports.
    """
    if not paths:
        return spark.createDataFrame([], schema)
    forms = defaultdict(list)
    for path in paths:
        forms[tuple((f.name, f.dataType) for f in spark.read.parquet(path).schema)].append(path)
    parts = []
    for form, alike in forms.items():
        types = dict(form)
        columns = [
            (_as_type(f.name, types[f.name], f.dataType) if f.name in types else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema
        ]
        parts.append(spark.read.parquet(*alike).select(*columns))
    return reduce(DataFrame.unionByName, parts)
