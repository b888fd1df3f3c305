"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Documents with the same words form a class; only one of each class goes on.
2. Each class gets a MinHash signature of its five-word shingles, cut into bands. Classes
   that agree on a band are candidates.
3. Candidates are compared a batch of signature values at a time. After each batch a pair
   is dropped once the posterior chance that it is similar enough falls below the allowed
   miss probability. The pairs that remain join classes into families.
4. Within a family, pairs not yet connected are verified on their full shingle sets.
5. Verified links are followed to connected components.

Groups of candidates can be very large. They are split into blocks, and every pair of
blocks is a group of its own. A task reports at most one link per member and block, enough
to connect what is connected; pairs themselves are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.graphs import components, lowest_linked
from tallyhouse.llm.shared import stored

#: Signature: bands of rows. At similarity 0.8 a pair misses all bands less than once in 10,000 times,
#: at 0.85 less than once in a million.
BANDS, ROWS = 24, 5

#: Signature values compared between two looks at the posterior.
BATCH = 24


@dataclass(frozen=True)
class Similarity:
    """When documents are near duplicates: words per shingle, the least share of common
    shingles in percent, the chance of dropping a true pair unverified, and the members
    and megabytes of a block."""

    words: int = 5
    percent: int = 80
    miss: float = 1e-4
    block_members: int = 512
    block_mb: int = 48


def _random(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_PLACES = _random(1 << 12, 1)
_WORDS = _random(64, 2)


def shingles(text: bytes, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, sorted, and its word hashes in order.

    Words are runs of anything but ASCII white space, A-Z counts as a-z. A text with fewer
    words than a shingle has one shingle of them all.
    """
    chars = np.frombuffer(text, np.uint8)
    inside = ~_SPACE[chars]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    at = np.flatnonzero(inside)
    first = np.searchsorted(at, starts)
    lengths = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    # Places beyond the table take a factor of their own from the number of its length before them.
    factor = _PLACES[place & (len(_PLACES) - 1)] + (place >> 12).astype(np.uint64) * _PLACES[0]
    values = _mixed((_LOWER[chars[at]] + np.uint64(1)) * factor)
    hashes = _mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))
    n = min(words, len(hashes))
    found = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        found = _mixed(found + hashes[i : i + len(found)] * _WORDS[i])
    return np.unique(found), hashes


def signature(found: np.ndarray) -> np.ndarray:
    """The MinHash values of a shingle set, as 32-bit integers."""
    factors = _random(BANDS * ROWS, 3)
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for part in np.array_split(found, len(found) // 2048 + 1):
        np.minimum(least, (part[None, :] * factors[:, None]).min(axis=1), out=least)
    return (_mixed(least) >> np.uint64(32)).astype(np.uint32)


@cache
def _least_equal(percent: int, miss: float) -> tuple[int, ...]:
    """Per batch, the fewest equal signature values at which a pair may still be similar enough.

    With a uniform prior the similarity of a pair with ``m`` of ``n`` equal values is
    Beta(m + 1, n - m + 1); its chance to be at least s is the chance that at most m of
    n + 1 trials of probability s succeed.
    """
    s, least = percent / 100, []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * s**m * (1 - s) ** (n + 1 - m)
        least.append(m)
    return tuple(least)


def _similar(signatures: np.ndarray, a: np.ndarray, b: np.ndarray, least: tuple[int, ...]) -> np.ndarray:
    """Which of the pairs (a, b) survive all batches, as positions."""
    left, equal = np.arange(len(a)), np.zeros(len(a), np.int32)
    for i, needed in enumerate(least):
        part = slice(i * BATCH, (i + 1) * BATCH)
        equal = equal + (signatures[a[left], part] == signatures[b[left], part]).sum(axis=1)
        stays = equal >= needed
        left, equal = left[stays], equal[stays]
    return left


def _groups(batches: Iterable[pa.RecordBatch], solve: Callable[[pa.Table], Iterator[pa.RecordBatch]], keys: list[str]):
    """Call ``solve`` on runs of whole groups from batches sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for k in keys:
            values = batch.column(k).to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
            changed[0] |= last is not None and values[0] != last[k]
        cuts = np.flatnonzero(changed)
        if len(cuts):
            yield from solve(pa.Table.from_batches([*held, batch.slice(0, cuts[-1])]))
            held, batch = [], batch.slice(cuts[-1])
        held.append(batch)
        last = {k: batch.column(k)[batch.num_rows - 1].as_py() for k in keys}
    if held:
        yield from solve(pa.Table.from_batches(held))


def _numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    """For sorted rows, the number of each row's group."""
    new = np.zeros(table.num_rows, bool)
    for k in keys:
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def _pairs(group: np.ndarray, block: np.ndarray, split: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows to compare, by growing distance. Groups of two different blocks (``split``)
    only compare across them; the blocks themselves have groups of their own."""
    a = np.arange(len(group))
    for distance in range(1, len(group)):
        a = a[a + distance < len(group)]
        a = a[group[a] == group[a + distance]]
        if not len(a):
            return
        across = a[~split[a] | (block[a] != block[a + distance])]
        if len(across):
            yield across, across + distance


def _matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _blocked(members: DataFrame, group: str, blocks: str) -> DataFrame:
    """Deal the members of each ``group`` out to its pairs of blocks, sorted by group within tasks.

    ``blocks`` is the number of blocks of the group. Adds ``block``, ``low`` and ``high``.
    """
    pair = F.transform(
        F.sequence(F.lit(0), F.col(blocks) - 1), lambda i: F.struct(F.least(i, "block").alias("low"), F.greatest(i, "block").alias("high"))
    )
    return (
        members.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.col(blocks)).cast("int"))
        .select("*", F.inline(pair)).drop(blocks)
        .repartition(F.col(group), F.col("low"), F.col("high"))
        .sortWithinPartitions(group, "low", "high", "id")
    )


def _described(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per document its shingle count, a digest of its words and the signature of its shingles."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for content in batch.column(1):
                found, hashes = shingles((content.as_py() or "").encode(), words)
                if len(found):
                    order = _mixed(hashes + np.arange(len(hashes), dtype=np.uint64) * _WORDS[0])
                    digest = np.array([order.sum(), _mixed(order ^ _WORDS[1]).sum()], np.uint64).tobytes()
                    rows.append((len(found), digest, signature(found).tobytes()))
                else:
                    rows.append((0, None, None))
            n, digests, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                names=["id", "n_shingles", "digest", "signature"],
            )

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(
        describe, "id long, n_shingles long, digest binary, signature binary"
    )


def _families(classes: DataFrame, settings: Similarity) -> DataFrame:
    """Links (``a``, ``b``) that connect all classes whose signatures may be similar enough."""
    least, keys = _least_equal(settings.percent, settings.miss), ["band", "low", "high"]

    def solve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, group = table.column("id").to_numpy(), _numbers(table, keys)
        signatures = _matrix(table.column("signature"), "<u4")
        split = table.column("low").to_numpy() != table.column("high").to_numpy()
        kept = [np.empty((2, 0), np.int64)]
        for a, b in _pairs(group, table.column("block").to_numpy(), split):
            left = _similar(signatures, a, b, least)
            kept.append(np.stack([a[left], b[left]]))
        a, b = np.concatenate(kept, axis=1)
        low = lowest_linked(len(ids), a, b)
        linked = np.flatnonzero(low != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[low[linked]]), pa.array(ids[linked])], names=["a", "b"])

    band = lambda i: F.xxhash64(F.lit(i), F.substring("signature", 4 * ROWS * i + 1, 4 * ROWS))
    bands = classes.select("id", F.explode(F.array(*(band(i) for i in range(BANDS)))).alias("band"))
    shared = bands.groupBy(F.col("band").alias("of_band")).agg(F.count("*").alias("members")).where("members > 1").select(
        "of_band", F.ceil(F.col("members") / settings.block_members).cast("int").alias("blocks")
    )
    members = bands.join(shared, F.col("band") == F.col("of_band")).drop("of_band")
    members = members.join(classes.select(F.col("id").alias("of_id"), "signature"), F.col("id") == F.col("of_id")).drop("of_id")
    return _blocked(members, "band", "blocks").mapInArrow(
        lambda batches: _groups(batches, solve, keys), "a long, b long"
    ).distinct()


def _verified(docs: DataFrame, families: DataFrame, key: str, text: str, settings: Similarity) -> DataFrame:
    """Links (``a``, ``b``) confirmed on full shingle sets that connect all similar enough members
    of each family."""
    keys, least = ["family", "low", "high"], _least_equal(settings.percent, settings.miss)

    def solve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, group = table.column("id").to_numpy(), _numbers(table, keys)
        sets = [shingles((t.as_py() or "").encode(), settings.words)[0] for t in table.column("text")]
        signatures = np.stack([signature(s) for s in sets])
        split = table.column("low").to_numpy() != table.column("high").to_numpy()
        low, links = np.arange(len(ids)), []
        for a, b in _pairs(group, table.column("block").to_numpy(), split):
            apart = low[a] != low[b]
            a, b = a[apart], b[apart]
            left = _similar(signatures, a, b, least)
            found = []
            for x, y in zip(a[left].tolist(), b[left].tolist()):
                common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * common >= settings.percent * (len(sets[x]) + len(sets[y]) - common):
                    found.append((x, y))
            if found:
                links += found
                low = lowest_linked(len(ids), *np.array(links).T)
        linked = np.flatnonzero(low != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[low[linked]]), pa.array(ids[linked])], names=["a", "b"])

    sizes = families.groupBy(F.col("family").alias("of_family")).agg(
        F.greatest(
            F.ceil(F.count("*") / settings.block_members), F.ceil(8 * F.sum("n_shingles") / (settings.block_mb << 20))
        ).cast("int").alias("blocks")
    )
    members = families.join(sizes, F.col("family") == F.col("of_family")).select("id", "family", "blocks")
    # Only the texts of members are moved.
    texts = docs.select(F.col(key).cast("long").alias("of_id"), F.col(text).cast("string").alias("text")).join(
        families.select(F.col("id").alias("of_id")), "of_id", "left_semi"
    ).dropDuplicates(["of_id"])
    members = members.join(texts, F.col("id") == F.col("of_id")).drop("of_id")
    return _blocked(members, "family", "blocks").mapInArrow(
        lambda batches: _groups(batches, solve, keys), "a long, b long"
    ).distinct()


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", settings: Similarity = Similarity()) -> DataFrame:
    """Near-duplicate groups of ``docs``.

    Returns ``key`` (as a whole number), ``n_shingles``, ``component_id`` (the lowest key
    reachable over links between similar documents) and ``kept`` (whether that is the document
    itself). Texts that are NULL or have no words are linked with nothing. Rows with the same
    key count as one document where their texts agree; keys should be unique.
    """
    described = stored(_described(docs, key, text, settings.words), "described")
    classes = stored(
        described.where("digest IS NOT NULL").groupBy("digest").agg(
            F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")
        ),
        "classes",
    )
    families = components(_families(classes, settings)).select("id", F.col("root").alias("family"))
    families = families.join(classes.select(F.col("id").alias("of_id"), "n_shingles"), F.col("id") == F.col("of_id"))
    roots = components(_verified(docs, families.drop("of_id"), key, text, settings))
    of_class = classes.join(roots.withColumnRenamed("id", "of_id"), F.col("id") == F.col("of_id"), "left").select(
        F.col("digest").alias("of_digest"), F.coalesce("root", "id").alias("root")
    )
    return described.join(of_class, F.col("digest") == F.col("of_digest"), "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("root", "id").alias("component_id"),
        (F.coalesce("root", "id") == F.col("id")).alias("kept"),
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", settings: Similarity = Similarity()) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the lowest key stays, NULL last.

    Rows are told apart by key and text together, so different texts that share a key, or have none,
    are documents of their own. Of rows that repeat both, one stays. Texts without words all stay.
    """
    row = F.xxhash64(F.col(key).isNull(), key, F.col(text).isNull(), text)
    named = "row_of_group"
    rows = docs.withColumn(named, row)
    found = find(rows, named, text, settings).where("n_shingles > 0").select(F.col(named).alias("id"), "component_id")
    keys = rows.select(F.col(named).alias("of_id"), F.col(key).alias("key")).distinct()
    members = stored(
        found.groupBy("id", "component_id").agg(F.count("*").alias("times")).join(keys, F.col("id") == F.col("of_id")).drop("of_id"), "members"
    )
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("key").isNull(), "key", "id")).alias("first")).select("first.id")
    dropped = members.join(first, "id", "left_anti").select(F.col("id").alias(named))
    repeated = members.where("times > 1").select(F.col("id").alias(named))
    kept = rows.join(dropped, named, "left_anti")
    once = kept.join(repeated, named, "left_semi").dropDuplicates([named])
    return kept.join(repeated, named, "left_anti").unionByName(once).select(*docs.columns)
