"""Importance resampling: draw documents that read like a target corpus.

Features of a text are its runs of words, hashed into buckets by CRC-32. How much more frequent a bucket
is in the target than in the documents is its gain; a document weighs the mean gain of its features.
Adding Gumbel noise to the weights and taking the highest sums draws documents without replacement, with
chances in proportion to their weights' exponentials. The noise comes from a hash of the key, so a draw
can be repeated.

CRCs are computed for the distinct features of many texts at once. Features of equal length form the rows
of a matrix of bytes, and all their CRCs take in one column after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored

#: Bytes of text whose features are hashed together, but for texts longer than that.
CHUNK_BYTES = 1_000_000


@dataclass(frozen=True)
class Resampling:
    """Words per feature (runs of 1 to ``words``), hash buckets, the fewest words of a document that can
    be drawn, the share of those to draw in percent, and the seed of the noise."""

    words: int = 1
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024


def _crc_table() -> np.ndarray:
    """What each byte does to a CRC-32: eight steps of division by its reversed polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()

#: Letters in lower case, digits and everything beyond ASCII stay; all else parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def crc32s(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of every feature."""
    found, lengths = np.empty(len(features), np.uint32), np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(at):
            size = int(lengths[at[0]])
            rows = np.frombuffer(b"".join([features[i] for i in at]), np.uint8).reshape(len(at), size)
            crcs = np.full(len(at), 0xFFFFFFFF, np.uint32)
            for column in rows.T:
                crcs = _CRC[(crcs ^ column) & 0xFF] ^ (crcs >> 8)
            found[at] = ~crcs
    return found


def _features(text: str | None, words: int) -> tuple[int, list[bytes]]:
    """Number of words of a text, and its features."""
    found = (text or "").encode().translate(_WORD_BYTES).split()
    runs = [b" ".join(found[i : i + n]) for n in range(2, words + 1) for i in range(len(found) - n + 1)]
    return len(found), found + runs


def _hashed(texts: DataFrame, settings: Resampling) -> DataFrame:
    """Per row of ``texts`` (``id``, ``text``) its number of words and the bucket of each of its features."""

    def hashed(features: list[list[bytes]]) -> list[bytes]:
        distinct = list(set().union(*features))
        buckets = dict(zip(distinct, (crc32s(distinct) % np.uint32(settings.buckets)).tolist()))
        return [np.fromiter(map(buckets.__getitem__, f), "<u4", len(f)).tobytes() for f in features]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, n_words, features = 0, 0, [], []
            for i, text in enumerate(batch.column(1)):
                n, found = _features(text.as_py(), settings.words)
                n_words.append(n)
                features.append(found)
                size += len(text.as_py() or "")
                if size >= CHUNK_BYTES or i + 1 == batch.num_rows:
                    columns = [batch.column(0).slice(start, len(n_words)), pa.array(n_words, pa.int64()), pa.array(hashed(features), pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "buckets"])
                    start, size, n_words, features = i + 1, 0, [], []

    return texts.mapInArrow(rows, "id long, n_words long, buckets binary")


def _bucket_counts(hashed: DataFrame, settings: Resampling) -> np.ndarray:
    """How many features fall into each bucket; at most one row per bucket reaches the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_py(), "<u4"), minlength=settings.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    counts = np.zeros(settings.buckets, np.int64)
    for row in hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its share in the target over its share in the corpus, in thousandths, rounded
    down. One feature more in every bucket keeps unseen ones finite."""
    n = len(corpus)
    shares = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(shares)).astype(np.int64)


def _weighed(hashed: DataFrame, gain: np.ndarray) -> DataFrame:
    """Per document its number of words and features, and its weight: the mean gain, rounded down."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.frombuffer(b.as_py(), "<u4") for b in batch.column("buckets")]
            sizes, weights = [len(f) for f in features], [int(gain[f].sum()) // len(f) if len(f) else 0 for f in features]
            columns = [batch.column("id"), batch.column("n_words"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", settings: Resampling = Resampling()
) -> DataFrame:
    """Weigh every row of ``docs`` by its likeness to the texts of ``target`` and draw some.

    Returns ``key`` (as a whole number), ``n_features``, ``weight`` and ``score`` (the weight with noise),
    both in thousandths, and ``rank``: 1, 2, 3... for drawn documents by falling score, ties by the
    smaller key, and NULL for all others. NULL texts have no words and weigh 0. Rows that share a key
    share their noise. A NULL key takes the noise of an empty one and comes last among ties.
    """
    hashed = stored(_hashed(docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string")), settings), "features")
    wanted = _hashed(target.select(F.lit(0).cast("long"), F.col(text).cast("string")), settings)
    gain = gains(_bucket_counts(hashed, settings), _bucket_counts(wanted, settings))
    digest = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    order = [F.desc("drawable"), F.desc("score"), F.asc_nulls_last("id"), F.asc("weight"), F.asc("n_features")]
    # Sorted over the whole cluster; a row's number in its part is in the low 33 bits of its place.
    scored = stored(
        _weighed(hashed, gain)
        .withColumn("drawable", F.col("n_words") >= settings.least_words)
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("id", "n_features", "weight", "score", "drawable", F.monotonically_increasing_id().alias("place")),
        "scores",
    )
    part = F.shiftright("place", 33)
    parts = scored.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("drawable").alias("drawable")).orderBy("part").collect()
    before, drawn = 0, math.floor(sum(p.drawable for p in parts) * settings.percent / 100)
    starts = []
    for p in parts:
        starts.append((p.part, before))
        before += p.rows
    starts = docs.sparkSession.createDataFrame(starts, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return scored.join(F.broadcast(starts), part == F.col("part")).select(
        F.col("id").alias(key), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )
