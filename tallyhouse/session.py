"""Session settings the warehouse jobs are designed for.

Applications create their own session; ``apply_settings`` sets the options
below on it, leaving any option the application already set explicitly in
``keep``. They matter on a large cluster:

* ANSI mode makes a bad value fail the load instead of becoming NULL.
* Adaptive execution re-plans joins from measured sizes, coalesces small
  shuffle partitions and splits skewed ones; ``forceOptimizeSkewedJoin``
  lets it split a skewed join even when that costs an extra shuffle (a single
  order or product can carry a large share of all lines).
* Static broadcast decisions use Spark's default threshold on estimated
  sizes; the adaptive threshold additionally converts a join to a broadcast
  once a side's real size has been measured below it.
* Streams keep their state in RocksDB, on local disk and in the checkpoint, so
  that it need not fit in the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_settings(spark: SparkSession, keep: set[str] | frozenset[str] = frozenset()) -> None:
    """Set the recommended options on ``spark``, except those named in ``keep``."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in keep:
            spark.conf.set(key, value)
