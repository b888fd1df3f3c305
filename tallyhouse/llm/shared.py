"""What several corpus operators need: word patterns, local names in column
expressions, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.streaming.state import shared_folder

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, UPPER, LOWER)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.size(words_of(text)).cast("long")


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``; all where there are no more. Never over a tenth more."""
    share = most / max(rows.count(), most)
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).limit(most + most // 10)


# Folders that ``stored`` wrote on the way to a result and that still exist.
_passing: list[str] = []


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return it read back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before. The folder is new for each call. It is deleted by the next
    ``release``, unless it is ``lasting``, and at the latest when the application exits.
    """
    spark = df.sparkSession
    folder = f"{shared_folder(spark, 'corpus')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    atexit.register(_remove, spark, folder)
    if not lasting:
        _passing.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def release(spark: SparkSession) -> None:
    """Delete the tables that ``stored`` wrote so far, but for lasting ones.

    Results that read them must have been written before.
    """
    while _passing:
        _remove(spark, _passing.pop())


def reading_order(rows: DataFrame) -> Column:
    """A text that sorts rows as their files hold them; rows that don't come from files, as they are read."""
    try:
        rows.select("_metadata.row_index")
    except AnalysisException:
        return F.lpad(F.monotonically_increasing_id().cast("string"), 20, "0")
    return F.concat("_metadata.file_name", F.lpad(F.col("_metadata.row_index").cast("string"), 20, "0"))


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``stored`` made, unless the application has already stopped."""
    context = spark.sparkContext
    if context._jsc is None:
        return
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
