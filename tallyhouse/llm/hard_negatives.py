"""Hard negatives: vectors of another label that are close to an anchor, yet not as close as its positives.

An anchor's positives are the nearest vectors of its own label. Each positive opens a window of scores,
given as a share of its own score, from which its negatives are taken, highest scores first. The windows
of one anchor overlap, so they are not searched one by one:

1. The positives' upper limits split the scores into disjoint slots.
2. Every task keeps the best few candidates of each slot, and so does the merge of all tasks.
3. A window's negatives are then the first few at or below its upper limit: a suffix of the anchor's
   slots in falling order. One short list per anchor answers all of its windows.

Scores are inner products of whole numbers, so they and their ties do not depend on how work is split.
Anchors are a stated set and meet all vectors in blocks: a task holds one block of each.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored
from tallyhouse.llm.vectors import usable

#: Scores that a task computes at a time.
CHUNK = 4_000_000

SCORED = "anchor_id long, slot int, id long, score long"


@dataclass(frozen=True)
class Mining:
    """``positives`` per anchor and ``negatives`` per positive; ``least`` and ``most``, a negative's score
    in percent of its positive's; ``scale``, by which components are multiplied before they are rounded
    down; and the anchors and vectors that a task holds."""

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95
    scale: int = 256
    block_anchors: int = 16_384
    block_vectors: int = 16_384


def _whole(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    return np.floor(column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(len(column), -1)


def _best(anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores of each anchor and slot; ties go to the smaller id."""
    order = np.lexsort((ids, -score, slot, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(slot[order]) != 0)
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[place < most]


def _against_all(
    anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], scale: int, most: int,
    wanted: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> DataFrame:
    """Score every anchor with every row, and keep the ``most`` best of each anchor and slot.

    ``wanted`` is given some anchors, which other rows have each anchor's label, which have another one,
    and the scores; it returns the anchor, the row and the slot of each candidate. Rows with an anchor's
    own key are not among its other rows.
    """
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = ["dimensions", "a", "b"]

    def meet(asking: pa.Table, given: pa.Table) -> pa.Table:
        found = [np.empty((4, 0), np.int64)]
        if len(asking) and len(given):
            ids, points = given.column("id").to_numpy(), _whole(given.column("vector"), scale)
            labels = np.array(given.column("label").to_pylist(), object)
            step = max(1, CHUNK // len(ids))
            for start in range(0, len(asking), step):
                part = asking.slice(start, step)
                keys = part.column("id").to_numpy()
                scores = _whole(part.column("vector"), scale) @ points.T
                same = np.array(part.column("label").to_pylist(), object)[:, None] == labels
                other = keys[:, None] != ids
                a, b, slot = wanted(part, same & other, ~same & other, scores)
                score = scores[a, b].astype(np.int64)
                kept = _best(a, slot, score, ids[b], most)
                found.append(np.stack([keys[a[kept]], slot[kept], ids[b[kept]], score[kept]]))
        anchor, slot, row, score = np.concatenate(found, axis=1)
        return pa.table([anchor, pa.array(slot, pa.int32()), row, score], names=["anchor_id", "slot", "id", "score"])

    # New column names, as both sides come from one table.
    asked = anchors.toDF(*anchors.columns).withColumn("a", dealt(blocks[0])).select("*", every(blocks[1]).alias("b"))
    given = rows.withColumn("b", dealt(blocks[1])).select("*", every(blocks[0]).alias("a"))
    met = asked.groupBy(*sides).cogroup(given.groupBy(*sides)).applyInArrow(meet, SCORED)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return met.withColumn("place", place).where(F.col("place") <= most)


def mine(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    settings: Mining = Mining(),
) -> DataFrame:
    """Hard negatives for each positive of each row of ``vectors`` for which ``is_anchor`` holds.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Higher scores come first, ties by the smaller key. Positives without a row in
    their window have no rows, and neither have anchors alone in their label. Rows without a key or
    label, or whose vector is NULL or empty or holds a NULL or non-finite component, take no part;
    vectors are only compared with others of as many components. Rows that repeat a key are candidates
    of their own, but one anchor: the row with the lowest label and vector. Scores are exact up to 2**53.
    """
    # An all-zero vector can be scored, so only the components are checked here.
    whole = F.size(vector) > 0
    fine = usable(F.concat(F.col(vector), F.array(F.lit(1).cast(vectors.schema[vector].dataType.elementType))))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & whole & fine).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"),
        F.size(vector).alias("dimensions"), is_anchor.alias("asks"),
    )
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(1, math.ceil(asked / settings.block_anchors)), max(1, math.ceil(total / settings.block_vectors))
    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector", "dimensions")).alias("row")).select("id", "row.*")
    rows = rows.drop("asks")

    def nearest(part: pa.Table, same: np.ndarray, different: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        most = min(settings.positives, scores.shape[1])
        least = np.partition(np.where(same, scores, -np.inf), -most, axis=1)[:, -most]
        a, b = np.nonzero(same & (scores >= least[:, None]))
        return a, b, np.zeros(len(a), np.int64)

    positives = stored(
        _against_all(anchors, rows, blocks, settings.scale, settings.positives, nearest).select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "positives",
    )
    # The slots' upper limits in falling order, and the lowest score that any window takes.
    limits = positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("of_anchor")).agg(
        F.sort_array(F.collect_set(F.col("positive_score") * settings.most / 100), False).alias("limits"),
        F.min(F.col("positive_score") * settings.least / 100).alias("lowest"),
    )

    def in_slots(part: pa.Table, same: np.ndarray, different: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        limits = np.full((len(part), settings.positives), -np.inf)
        for i, values in enumerate(part.column("limits").to_pylist()):
            limits[i, : len(values)] = values
        lowest = part.column("lowest").to_numpy()
        a, b = np.nonzero(different & (scores <= limits[:, :1]) & (scores >= lowest[:, None]))
        return a, b, (scores[a, b][:, None] <= limits[a]).sum(axis=1)

    asking = anchors.join(limits, F.col("id") == F.col("of_anchor")).drop("of_anchor")
    best = _against_all(asking, rows, blocks, settings.scale, settings.negatives, in_slots)
    # A few rows per slot and a slot per positive at most.
    falling = best.groupBy(F.col("anchor_id").alias("of_anchor")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), F.col("id").alias("negative_id")))).alias("falling")
    )
    share = lambda n: -n["below"] * 100
    suffix = F.slice(F.filter("falling", lambda n: share(n) <= F.col("positive_score") * settings.most), 1, settings.negatives)
    return (
        positives.join(falling, F.col("anchor_id") == F.col("of_anchor"))
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(suffix).alias("place", "negative"))
        .where(share(F.col("negative")) >= F.col("positive_score") * settings.least)
        .select(
            "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), "negative.negative_id",
            "positive_score", (-F.col("negative.below")).alias("negative_score"),
        )
    )
