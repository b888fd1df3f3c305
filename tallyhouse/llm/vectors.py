"""Nearest neighbours by one-bit codes.

Vectors are rotated at random and reduced to the signs of their coordinates. Together with
two numbers per vector the packed signs give an estimate of its inner product with a query,
and a bound on the error. Only vectors whose bound leaves them a chance to be among the
nearest are compared exactly.

A stated set of queries is compared with all vectors in blocks: each task holds one block of
queries and one of vectors and returns the nearest few of each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Search:
    """``sure``: width of the error bound, in standard deviations of the estimate. Vectors and
    queries per block bound a task's memory."""

    nearest: int = 10
    sure: float = 4.0
    block_vectors: int = 16_384
    block_queries: int = 2_048


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no NULL or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@cache
def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task; a Python worker computes it once."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


@dataclass(frozen=True)
class Codes:
    """Packed signs of rotated unit vectors, each vector's length, and how well its signs point its way."""

    bits: np.ndarray
    length: np.ndarray
    fit: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        length = np.linalg.norm(vectors, axis=1)
        turned = (vectors / length[:, None]) @ rotation(vectors.shape[1])
        return cls(np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1]))

    def distances(self, query: np.ndarray, sure: float) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest likely squared distance of every vector from a query.

        The codes stay packed: for each byte of a code, a table holds what its eight signs add to the
        inner product with the query.
        """
        n, size = len(query), np.linalg.norm(query)
        turned = np.zeros(8 * self.bits.shape[1])
        turned[:n] = (query / size) @ rotation(n) / math.sqrt(n)
        tables = turned.reshape(-1, 8) @ _BYTE_SIGNS
        cosine = sum(table[codes] for table, codes in zip(tables, self.bits.T)) / self.fit
        error = sure * np.sqrt(np.maximum(1 - self.fit**2, 0)) / self.fit / math.sqrt(max(n - 1, 1))
        both = self.length**2 + size**2
        scale = 2 * self.length * size
        return both - scale * np.minimum(cosine + error, 1), both - scale * np.maximum(cosine - error, -1)


#: The eight signs of every byte, highest bit first.
_BYTE_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).T * 2.0 - 1


def _safe_scale(*groups: np.ndarray) -> float:
    """A power of two by which vectors can be divided without loss, so that squares stay finite; mostly 1."""
    return 2.0 ** max(0, math.frexp(max(np.abs(g).max() for g in groups))[1] - 500)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.combine_chunks().flatten(), np.float64).reshape(len(column), -1)


def search(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", settings: Search = Search()) -> DataFrame:
    """The nearest other rows of every row of ``vectors`` for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``: the Euclidean distance in double
    precision. Ties go to the smaller key. Rows whose vector is not ``usable`` take no part;
    vectors are only compared with others of as many dimensions. Queries with fewer
    candidates return them all; keys should be unique, as a row is never near its own key.
    """
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("dimensions"), is_query.alias("asks"),
    )
    total, asked = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    blocks, query_blocks = max(1, math.ceil(total / settings.block_vectors)), max(1, math.ceil(asked / settings.block_queries))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = ["dimensions", "block", "query_block"]
    data = rows.select("id", "vector", "dimensions", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("asks").select("id", "vector", "dimensions", dealt(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def nearest(asking: pa.Table, given: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if asking.num_rows and given.num_rows:
            ids, points, wanting = given.column("id").to_numpy(), _matrix(given.column("vector")), _matrix(asking.column("vector"))
            scale = _safe_scale(points, wanting)
            points, wanting = points / scale, wanting / scale
            codes = Codes.of(points)
            for query, q in zip(asking.column("id").to_numpy(), wanting):
                low, high = codes.distances(q, settings.sure)
                low[ids == query] = high[ids == query] = np.inf
                wanted = min(settings.nearest, len(ids)) - 1
                chosen = np.flatnonzero((low <= np.partition(high, wanted)[wanted]) & np.isfinite(low))
                exact = np.sqrt(((points[chosen] - q) ** 2).sum(axis=1)) * scale
                best = np.lexsort((ids[chosen], exact))[: settings.nearest]
                found.append((np.full(len(best), query), ids[chosen[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "id", "score"])

    met = queries.groupBy(*sides).cogroup(data.groupBy(*sides)).applyInArrow(nearest, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= settings.nearest).select("query_id", "rank", F.col("id").alias(key), "score")
