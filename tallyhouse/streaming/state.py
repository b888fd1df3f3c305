"""What streaming jobs remember: the current row of each key, in the state of a streaming aggregate.

Raw rows arrive late, repeated and re-versioned. ``LatestRows`` keeps the row that a full rebuild would
choose among all rows received so far. Spark stores that state and the stream's progress together in
the checkpoint, batch by batch, so a job that stops or repeats a batch neither loses nor counts a row
twice. Each batch costs what it touches; the state is read, in parallel, when its rows are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import seconds_since_1970


def shared_folder(spark: SparkSession, name: str) -> str:
    """A sub-folder of the session's ``spark.checkpoint.dir`` for job state."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return f"{base.rstrip('/')}/{name}"


class LatestRows:
    """One row per ``key`` of a stream of rows: the latest by ``ts``, ties by ``tiebreak`` ascending.

    NULLs come last in both, as in ``tallyhouse.operators.keep_latest``; the NULL key is a key like any
    other. Together the columns named must be all of ``schema``. ``location`` is the stream's checkpoint, on
    storage that the cluster shares.
    """

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, key: str, ts: str, tiebreak: Sequence[str]):
        self.spark, self.location, self.schema, self.key = spark, location, schema, key
        # The smallest struct wins: dated rows first, then the latest, then by each column with NULLs last.
        order = [F.col(ts).isNull().alias("is_undated"), (-seconds_since_1970(ts)).alias("seconds_back")]
        for column in tiebreak:
            order += [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]
        self._winner = F.min(F.struct(*order, ts)).alias("winner")

    def start(self, arriving: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Follow a stream of rows; with ``available_now`` take what has arrived, then stop."""
        writer = arriving.groupBy(self.key).agg(self._winner).writeStream.outputMode("update").format("noop")
        trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
        return writer.option("checkpointLocation", self.location).trigger(**trigger).start()

    def rows(self) -> DataFrame:
        """The current row of every key as of the last finished batch; none before the first."""
        try:
            state = self.spark.read.format("statestore").load(self.location)
        except PySparkException as err:
            if "STDS_" not in (err.getCondition() or ""):
                raise
            return self.spark.createDataFrame([], self.schema)
        row = state.select("key.*", F.col("value").getField("min").alias("winner"))
        return row.select(*(f.name if f.name == self.key else F.col(f"winner.{f.name}") for f in self.schema.fields))
