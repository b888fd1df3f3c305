"""Warehouse tables and views in the Spark session catalog.

Staging and mart tables are Parquet tables under the session's warehouse location
(``spark.sql.warehouse.dir``), one database per layer. Replacing a table writes a new folder
and then points the table's name to it, so a query that is already reading finishes on the old
rows, and a write that stops half-way leaves the table as it was. A folder's name tells when it
was written and from which exports, so a later session can ``reopen`` the newest one.
Views are stored as SQL text over the stored tables, so every read reflects the tables as they
are then.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass
class Warehouse:
    """Names the staging and mart databases of one warehouse.

    ``fact_buckets`` is the number of buckets the two facts are stored in, both
    bucketed by ``order_id``; joins of the stored facts then read matching buckets side
    by side instead of shuffling both tables. By default they are not bucketed: as many
    tasks write as the data needs, and a join can be split where one order holds a large
    share of all items.
    """

    spark: SparkSession
    staging_db: str = "staging"
    mart_db: str = "mart"
    fact_buckets: int = 0

    def ensure_databases(self) -> None:
        for db in (self.staging_db, self.mart_db):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")

    def staging_name(self, name: str) -> str:
        return f"`{self.staging_db}`.`{name}`"

    def mart_name(self, name: str) -> str:
        return f"`{self.mart_db}`.`{name}`"

    def staging(self, name: str) -> DataFrame:
        return self.spark.table(self.staging_name(name))

    def mart(self, name: str) -> DataFrame:
        return self.spark.table(self.mart_name(name))


# Folders that this process wrote and that still exist, oldest first, by table folder.
_written: defaultdict[str, list[str]] = defaultdict(list)


def replace_table(
    df: DataFrame,
    qualified_name: str,
    bucket_by: str | None = None,
    buckets: int | None = None,
    partition_by: str | None = None,
    stamp: str | None = None,
) -> int:
    """Replace table ``qualified_name`` by ``df`` and return the rows written.

    The rows are counted while they are written (an ``Observation``), so the
    count costs no second pass. With ``bucket_by`` the table is stored in
    ``buckets`` buckets of that column, each sorted by it; rows are first
    hash-partitioned the same way, so every task writes one bucket file.
    ``stamp`` names the exports that the rows come from (``source_stamp``); without
    one the table keeps its stamp.

    Queries that are reading the table finish on the rows they started with. The folder
    before the last one is deleted if this process wrote it; others are left alone.
    """
    spark, home = df.sparkSession, table_folder(df.sparkSession, qualified_name)
    stamp = stamp or stamp_of(spark, qualified_name) or "unknown"
    folder = f"{home}/v-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}-{stamp}"
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    exists = spark.catalog.tableExists(qualified_name)
    plain = not (bucket_by or partition_by)
    if exists and plain and _is_plain(spark, qualified_name) and spark.table(qualified_name).schema == df.schema:
        observed.write.parquet(folder)
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{folder}'")
    else:
        if bucket_by is not None:
            writer = observed.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
        else:
            writer = observed.write.partitionBy(partition_by) if partition_by else observed.write
        database, _, name = qualified_name.replace("`", "").rpartition(".")
        coming = f"{f'`{database}`.' if database else ''}`{name}_{uuid.uuid4().hex[:8]}`"
        writer.format("parquet").option("path", folder).saveAsTable(coming)
        # The files lie in a folder of their own, which dropping a name leaves alone.
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.sql(f"ALTER TABLE {coming} RENAME TO {qualified_name}")
    _keep_last(spark, home, folder)
    return int(observation.get["rows"])


def _keep_last(spark: SparkSession, home: str, folder: str) -> None:
    """Note a table's new folder, and delete those before the last two."""
    _written[home].append(folder)
    while len(_written[home]) > 2:
        _delete(spark, _written[home].pop(0))


def prepare_table(df: DataFrame, qualified_name: str, stamp: str) -> str:
    """Write what is to replace a table, so that it can be checked first; the folder it lies in.

    The table stays as it is until ``publish_prepared``; ``drop_prepared`` gives the attempt up.
    """
    folder = f"{table_folder(df.sparkSession, qualified_name)}/next-{uuid.uuid4().hex[:8]}-{stamp}"
    df.write.parquet(folder)
    return folder


def publish_prepared(spark: SparkSession, qualified_name: str, prepared: str) -> None:
    """Replace a table by what ``prepare_table`` wrote; no row is written again."""
    home, _, name = prepared.rpartition("/")
    folder = f"{home}/v-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{name.removeprefix('next-')}"
    files, path = _files(spark, prepared)
    if not files.rename(path, _files(spark, folder)[1]):
        raise OSError(f"cannot rename {prepared}")
    coming = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(qualified_name) and _is_plain(spark, qualified_name) and spark.table(qualified_name).schema == coming:
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{folder}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.catalog.createTable(qualified_name, path=folder, source="parquet")
    _keep_last(spark, home, folder)


def drop_prepared(spark: SparkSession, prepared: str) -> None:
    """Delete what ``prepare_table`` wrote."""
    _delete(spark, prepared)


def drop_replaced(spark: SparkSession, qualified_name: str) -> list[str]:
    """Delete the rows that a table held before it was last replaced, where this process wrote them.

    Queries that still read them fail. Returns the folders of earlier rows that other processes wrote, which stay.
    """
    home = table_folder(spark, qualified_name)
    while len(_written[home]) > 1:
        _delete(spark, _written[home].pop(0))
    return _folders(spark, home)[1:]


def _is_plain(spark: SparkSession, qualified_name: str) -> bool:
    """Whether a table has neither buckets nor partitions."""
    return not any(c.isBucket or c.isPartition for c in spark.catalog.listColumns(qualified_name))


def _files(spark: SparkSession, folder: str):
    """A folder as the cluster's file system sees it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _delete(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``replace_table`` wrote."""
    files, path = _files(spark, folder)
    files.delete(path, True)


def table_folder(spark: SparkSession, qualified_name: str) -> str:
    """Where a table's files lie: a folder of its name in its database's folder, the current one if none is named."""
    database, _, name = qualified_name.replace("`", "").rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip('/')}/{name}"


def newest_folder(spark: SparkSession, qualified_name: str) -> str | None:
    """The folder that the last complete write of a table made, in this session or an earlier one."""
    folders = _folders(spark, table_folder(spark, qualified_name))
    return next((f for f in folders if _files(spark, f)[0].exists(_files(spark, f"{f}/_SUCCESS")[1])), None)


def _folders(spark: SparkSession, home: str) -> list[str]:
    """The folders of a table's rows, newest first, unfinished ones included."""
    files, path = _files(spark, home)
    if not files.exists(path):
        return []
    return sorted((f"{home}/{s.getPath().getName()}" for s in files.listStatus(path) if s.getPath().getName().startswith("v-")), reverse=True)


def reopen(spark: SparkSession, qualified_name: str) -> bool:
    """Make a table that an earlier session stored available by name; False if there is none."""
    if spark.catalog.tableExists(qualified_name):
        return True
    folder = newest_folder(spark, qualified_name) or table_folder(spark, qualified_name)
    try:
        spark.read.parquet(folder)
    except AnalysisException:
        return False
    spark.catalog.createTable(qualified_name, path=folder, source="parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(qualified_name)):
        spark.catalog.recoverPartitions(qualified_name)
    return True


def source_stamp(export_dir: str) -> str:
    """A short name for a folder of exports, to mark the tables built from it."""
    return hashlib.sha256(export_dir.rstrip("/").encode()).hexdigest()[:16]


def stamp_of(spark: SparkSession, qualified_name: str) -> str | None:
    """The stamp of the exports that a stored table was last built from."""
    folder = newest_folder(spark, qualified_name)
    return folder and folder.rpartition("-")[2]


def publish_view(spark: SparkSession, qualified_name: str, select_sql: str) -> None:
    """Define or replace a view named ``qualified_name`` as the query ``select_sql``."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {select_sql}")


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """A small ``(table_name, row_count)`` DataFrame from counts already measured."""
    return spark.createDataFrame(counts, schema="table_name string, row_count bigint")
