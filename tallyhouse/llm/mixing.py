"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes over the course of training. The integral
of the weight decides how many words the source supplies in all. A document is
assigned the training position at which its source's schedule calls for it: the
point where the source's cumulative demand reaches the words that lie before the
document. Sorting by position gives the training order.

Documents of a source are taken in a fixed pseudo-random order. The running word
count along that order is summed in buckets of the order, so that a source with a
third of all documents is spread over as many tasks as any other share of the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored, word_count

#: Documents whose running word count one task adds up.
BUCKET_ROWS = 50_000


@dataclass(frozen=True)
class Schedule:
    """A source's weight at the start and at the end of training; linear in between."""

    start: float
    end: float

    @property
    def weight(self) -> float:
        return (self.start + self.end) / 2


#: Heavy sources fade while light ones grow; over the whole of training they weigh 5, 2 and 1.
SCHEDULES = (Schedule(6.0, 4.0), Schedule(2.0, 2.0), Schedule(0.5, 1.5))


def _numbered(sources: DataFrame) -> DataFrame:
    """Add ``number``: the place of each source by code point, from 0, NULL last.

    Sorted by range and numbered part by part, so that any number of sources will do.
    """
    by_name = F.asc_nulls_last("source")
    parts = stored(
        sources.repartitionByRange(by_name).select("*", F.spark_partition_id().alias("part")), "sources"
    )
    before = parts.groupBy("part").agg(F.count("*").alias("n")).select(
        F.col("part").alias("of_part"),
        (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
    )
    return parts.join(before, F.col("part") == F.col("of_part")).select(
        "source", "source_size",
        (F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(by_name)) - 1).alias("number"),
    )


def _targets(sources: DataFrame, schedules: tuple[Schedule, ...], max_repeats: int) -> DataFrame:
    """Add each source's ``target``: its weight's share of all words, but at most
    ``max_repeats`` times its size; what is cut off goes to the others by weight."""
    cycle = F.col("number") % len(schedules)
    pick = lambda value: F.element_at(F.array(*(F.lit(value(s)) for s in schedules)), (cycle + 1).cast("int"))
    sources = stored(
        sources.select(
            "source", "source_size", pick(lambda s: s.weight).alias("weight"),
            pick(lambda s: s.start / s.weight).alias("start"), pick(lambda s: s.end / s.weight).alias("end"),
            (max_repeats * F.col("source_size")).alias("most"),
        ),
        "weights",
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight
    while total:
        full = F.col("most") <= level * F.col("weight")
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        raised = (total - taken) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.select(
        F.col("source").alias("of_source"), "source_size", "start", "end",
        F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"),
    )


def _position(share: Column) -> Column:
    """The time (0 to 1) at which a source's schedule has called for ``share`` of its words."""
    slope = F.col("end") - F.col("start")
    root = F.sqrt(F.greatest(F.col("start") * F.col("start") + 2 * slope * share, F.lit(0.0)))
    return F.least(2 * share / (F.col("start") + root), F.lit(1.0))


def plan(
    docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", carry: tuple[str, ...] = (),
    schedules: tuple[Schedule, ...] = SCHEDULES, max_repeats: int = 3,
) -> DataFrame:
    """Decide for every row of ``docs`` how often and when the mix takes it.

    ``schedules`` are given to the sources in turn, by code point, NULL last. Returns
    ``key``, the columns of ``carry`` as struct ``row``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from the source), ``taken`` (words the mix takes, repeats
    counted) and ``positions``, one for each time the document is taken. Whole documents
    are taken, so a source misses its target by at most about half a document. Rows that
    occur twice count twice; texts without words are taken like others but add nothing.
    """
    n_buckets = max(1, math.ceil(docs.count() / BUCKET_ROWS))
    rows = docs.select(
        F.col(key).alias("key"), (F.struct(*carry) if carry else F.lit(True)).alias("row"),
        F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.col(key), F.lit("mix")).alias("turn"),
    ).withColumn("bucket", F.pmod("turn", F.lit(n_buckets)))
    if not carry:
        rows = stored(rows, "sizes")
    buckets = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "buckets")
    sources = _targets(
        _numbered(buckets.groupBy("source").agg(F.sum("words").alias("source_size"))), schedules, max_repeats
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(sources, F.col("source").eqNullSafe(F.col("of_source")))
        .select(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"), "before", "source_size",
                "target", "start", "end")
    )
    within = Window.partitionBy("source", "bucket").orderBy("turn", "key", "size")
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    placed = (
        rows.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(buckets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
        .withColumn("repeats", repeats)
        .withColumn("full", F.floor(F.col("repeats") + 1e-9))
        .withColumn("middle", middle)
        .withColumn(
            "times",
            F.col("full") + (F.col("middle") < F.col("target") - F.col("full") * F.col("source_size")).cast("int"),
        )
    )
    share = lambda turn: F.least(
        F.when(F.col("target") > 0, (turn * F.col("source_size") + F.col("middle")) / F.col("target")).otherwise(0.0),
        F.lit(1.0),
    )
    turns = F.slice(F.array(*(F.lit(i) for i in range(max_repeats))), F.lit(1), F.col("times").cast("int"))
    return placed.select(
        F.col("key").alias(key), "row", "size", "source_size", "target",
        (F.col("size") * F.col("times")).cast("long").alias("taken"),
        F.transform(turns, lambda turn: _position(share(turn))).alias("positions"),
    )


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **options) -> DataFrame:
    """The documents in training order: each row of ``docs`` as often as ``plan`` takes it,
    sorted by position over the whole cluster. Columns are those of ``docs``."""
    taken = plan(docs, text, source, key, tuple(docs.columns), **options)
    return (
        taken.select("row", F.explode("positions").alias("position"), F.col(key).alias("key"))
        .orderBy("position", "key")
        .select("row.*")
    )
