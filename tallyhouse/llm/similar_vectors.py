"""Vectors that point almost the same way, by an exact range join in metric space.

Unit vectors have a cosine of at least c exactly where their distance is at most
r = sqrt(2 - 2c), so the triangle inequality can tell pairs apart without comparing them:

1. Pivots are chosen from a bounded sample. A pivot that stands amid many sampled vectors
   gets a ball of radius r/2. All vectors in a ball are linked with each other, so they are
   counted and never compared. This is what keeps large groups of near copies cheap.
2. Every other vector lives in the cell of its nearest pivot. A vector also visits each cell
   that may hold a partner: those whose pivot is less than 2r farther from it than its own.
   Balls are visited from within 3r/2 of their pivot.
3. Every cell compares the vectors that live there with its visitors, apart from all other
   cells. Large cells are dealt out to several tasks, a block of each side per task.

Links are reduced to connected components; pairs are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.graphs import components, lowest_linked
from tallyhouse.llm.shared import sampled, stored
from tallyhouse.llm.vectors import usable

#: Distances are only trusted to decide a pair where they do so by more than this.
ROUNDING = 1e-9

#: Cosines that a task computes at a time.
CHUNK = 4_000_000


@dataclass(frozen=True)
class Closeness:
    """The least cosine of a link, the vectors from which pivots are chosen, the sampled
    vectors that make a ball, and the vectors of one side that a task holds."""

    cosine: float = 0.93
    sampled: int = 2_000
    ball_members: int = 4
    block: int = 16_384

    @property
    def reach(self) -> float:
        return math.sqrt(2 - 2 * self.cosine)


@dataclass(frozen=True)
class Pivots:
    """The pivots of one group of comparable vectors: balls first, then cells, with the number of the first."""

    first: int
    balls: np.ndarray
    cells: np.ndarray


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows, scaled to length 1."""
    parts = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    matrix = parts.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def choose_pivots(rows: DataFrame, settings: Closeness) -> dict[str, Pivots]:
    """Pivots per group, from a sample of at most a tenth more than ``settings.sampled`` rows."""
    total = rows.count()
    sample = sampled(rows.select("row", "within", "vector"), "row", settings.sampled).toArrow().sort_by("row")
    within, found, made = np.array(sample.column("within").to_pylist(), object), {}, 0
    for group in sorted(set(within)):
        units = _units(sample.column("vector").filter(pa.array(within == group)))
        near = _distances(units, units) <= settings.reach / 2
        balls, free = [], np.ones(len(units), bool)
        for i in np.argsort(-near.sum(axis=1), kind="stable"):
            if free[i] and near[i].sum() >= settings.ball_members:
                balls.append(i)
                free &= ~near[i]
        cells = math.ceil(free.sum() / len(sample) * total / settings.block)
        loose = np.flatnonzero(free)[: max(cells, 1)]
        found[group] = Pivots(made, units[balls], units[loose if len(loose) else [0]])
        made += len(found[group].balls) + len(found[group].cells)
    return found


def _placed(rows: DataFrame, pivots: dict[str, Pivots], settings: Closeness) -> DataFrame:
    """Add to each row the number of its ball or cell (``home``), whether that is a ball, and the ``visits``.

    Groups without a sampled vector are one cell, number -1. Rows that cannot be linked have no home.
    """
    reach = settings.reach

    def places(units: np.ndarray, of: Pivots | None) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
        n = len(units)
        if of is None:
            return np.full(n, -1), np.zeros(n, bool), [[-1]] * n
        to_cells, n_balls, every = _distances(units, of.cells), len(of.balls), np.arange(n)
        home = to_cells.argmin(axis=1)
        own = to_cells[every, home]
        # Pairs of cells meet once, in the one with the lower number; a cell's own vectors meet there too.
        cells = (to_cells - own[:, None] <= 2 * reach + ROUNDING) & (np.arange(len(of.cells)) <= home[:, None])
        balls, in_ball = np.zeros((n, n_balls), bool), np.zeros(n, bool)
        home += n_balls
        if n_balls:
            to_balls = _distances(units, of.balls)
            nearest = to_balls.argmin(axis=1)
            in_ball = to_balls[every, nearest] <= reach / 2 - ROUNDING
            balls = (to_balls <= 1.5 * reach + ROUNDING) & (~in_ball[:, None] | (np.arange(n_balls) < nearest[:, None]))
            cells &= ~in_ball[:, None]
            home = np.where(in_ball, nearest, home)
        visits = [(np.flatnonzero(v) + of.first).tolist() for v in np.hstack([balls, cells])]
        return home + of.first, in_ball, visits

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            within = np.array(batch.column("within").to_pylist(), object)
            home, in_ball = np.full(len(within), None, object), np.zeros(len(within), bool)
            visits: list[list[int]] = [[] for _ in within]
            for group in set(within) - {None}:
                at = np.flatnonzero(within == group)
                homes, balls, visited = places(_units(batch.column("vector").take(pa.array(at))), pivots.get(group))
                home[at], in_ball[at] = homes, balls
                for i, v in zip(at, visited):
                    visits[i] = v
            added = [pa.array(home.tolist(), pa.int32()), pa.array(in_ball), pa.array(visits, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "home", "in_ball", "visits"])

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(place, f"row long, id long, within string, vector {kind}, home int, in_ball boolean, visits array<int>")


def _met(placed: DataFrame, lowest: dict[int, int], settings: Closeness) -> DataFrame:
    """What the cells find: per ``row`` and task its ``links``, its ``node`` and the lowest node ``near`` it there.

    The node of a vector is its key, or the lowest key of its ball, as given by ``lowest``.
    """

    def meet(table: pa.Table) -> pa.Table:
        visiting = table.column("visiting").to_numpy()
        sides = [table.filter(pa.array(~visiting)), table.filter(pa.array(visiting))]
        lives, visits = (_units(side.column("vector")) if len(side) else np.empty((0, 0)) for side in sides)
        if not (len(lives) and len(visits)):
            return pa.table([[], [], [], []], schema=found_schema)
        own = sides[1].column("home").to_numpy() == sides[1].column("cell").to_numpy()
        keys = [np.array([lowest.get(h, i) for h, i in zip(s.column("home").to_pylist(), s.column("id").to_pylist())]) for s in sides]
        nodes, at = np.unique(np.concatenate(keys), return_inverse=True)
        of_lives, of_visits = at[: len(lives)], at[len(lives) :]
        low, links = np.arange(len(nodes)), [np.zeros(len(lives), np.int64), np.zeros(len(visits), np.int64)]
        step = max(1, CHUNK // len(visits))
        for start in range(0, len(lives), step):
            close = lives[start : start + step] @ visits.T >= settings.cosine
            links[0][start : start + step] = close.sum(axis=1)
            links[1] += close.sum(axis=0)
            a, b = np.nonzero(close)
            a, b = low[of_lives[a + start]], low[of_visits[b]]
            if (a != b).any():
                low = lowest_linked(len(nodes), np.append(a, low), np.append(b, np.arange(len(nodes))))
        # Two vectors of one cell meet twice, once on either side, and are counted where they live.
        links[1][own] = 0
        near = nodes[low[at]]
        rows = np.concatenate([s.column("row").to_numpy() for s in sides])
        counted, node = np.concatenate(links), nodes[at]
        some = (counted > 0) | (near < node)
        return pa.table([rows[some], counted[some], node[some], near[some]], schema=found_schema)

    found_schema = pa.schema([(name, pa.int64()) for name in ("row", "links", "node", "near")])
    place = lambda cell, visiting: F.struct(F.lit(cell).alias("cell") if isinstance(cell, int) else cell.alias("cell"), F.lit(visiting).alias("visiting"))
    entries = placed.where("home IS NOT NULL").select(
        "row", "id", "within", "vector", "home",
        F.inline(F.concat(F.array(place(F.col("home"), False)), F.transform("visits", lambda v: place(v, True)))),
    )
    blocks = lambda side: F.ceil(F.count_if(side) / settings.block).cast("int")
    sizes = entries.groupBy(F.col("within").alias("of_group"), F.col("cell").alias("of_cell")).agg(
        blocks(~F.col("visiting")).alias("homes"), blocks(F.col("visiting")).alias("guests")
    ).where("homes > 0 AND guests > 0")
    dealt = lambda own, other: F.transform(
        F.sequence(F.lit(0), F.col(other) - 1), lambda i: F.struct(F.pmod(F.xxhash64("row"), F.col(own)).cast("int").alias("own"), i.alias("other"))
    )
    met = entries.join(sizes, (F.col("within") == F.col("of_group")) & (F.col("cell") == F.col("of_cell"))).select(
        "row", "id", "within", "vector", "home", "cell", "visiting",
        F.inline(F.when(F.col("visiting"), dealt("guests", "homes")).otherwise(dealt("homes", "guests"))),
    )
    home_block = F.when(F.col("visiting"), F.col("other")).otherwise(F.col("own"))
    guest_block = F.when(F.col("visiting"), F.col("own")).otherwise(F.col("other"))
    return met.groupBy("within", "cell", home_block.alias("a"), guest_block.alias("b")).applyInArrow(
        meet, "row long, links long, node long, near long"
    )


def find(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label", settings: Closeness = Closeness()
) -> DataFrame:
    """Groups of vectors that are linked by a cosine of ``settings.cosine`` or more, in double precision.

    Only vectors with an equal ``group`` and as many components are compared. Returns a row for each
    row of ``vectors``: ``key`` (as a whole number), ``n_links`` (other rows linked with it directly),
    ``component_id`` (the lowest key reachable over links, its own included) and ``kept`` (whether that
    is its own key). Rows without a key or group, or whose vector is NULL, zero or holds a NULL or
    non-finite component, link with nothing; without a key the component is NULL and the row is kept.
    Rows that share a key are rows of their own but belong to one component if they are linked at all.
    """
    linkable = F.col(group).isNotNull() & F.col(key).isNotNull() & usable(F.col(vector))
    rows = stored(
        vectors.select(
            F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"),
            F.when(linkable, F.concat_ws(" ", F.size(vector).cast("string"), F.col(group).cast("string"))).alias("within"),
            F.col(vector).alias("vector"),
        ),
        "vectors",
    )
    placed = stored(_placed(rows, choose_pivots(rows.where("within IS NOT NULL"), settings), settings), "placed")
    # At most one row per pivot.
    balls = placed.where("in_ball").groupBy("home").agg(F.count("*").alias("members"), F.min("id").alias("lowest")).collect()
    met = stored(_met(placed, {b.home: b.lowest for b in balls}, settings), "links")
    roots = components(met.where("near < node").select(F.col("near").alias("a"), F.col("node").alias("b")).distinct())
    of_ball = placed.sparkSession.createDataFrame(
        [(b.home, b.members, b.lowest) for b in balls], "ball int, members long, lowest long"
    ).join(roots.select(F.col("id").alias("of_node"), F.col("root").alias("ball_root")), F.col("lowest") == F.col("of_node"), "left")
    counted = met.groupBy(F.col("row").alias("of_row")).agg(F.sum("links").alias("links"))
    component = F.coalesce("ball_root", "lowest", "root", "id")
    return (
        placed.select("row", "id", "home", "in_ball")
        .join(counted, F.col("row") == F.col("of_row"), "left")
        .join(roots.withColumnRenamed("id", "of_id"), F.col("id") == F.col("of_id"), "left")
        .join(F.broadcast(of_ball), F.col("in_ball") & (F.col("home") == F.col("ball")), "left")
        .select(
            F.col("id").alias(key),
            # A vector outside the balls has also met itself.
            F.when(F.col("home").isNull(), 0).otherwise(
                F.coalesce("links", F.lit(0)) + F.coalesce("members", F.lit(0)) - 1
            ).cast("long").alias("n_links"),
            component.alias("component_id"), (F.coalesce(component == F.col("id"), F.lit(True))).alias("kept"),
        )
    )
