"""Connected components: of a few links within a task, and of links in a table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n members linked by (a, b), the lowest member each is connected with."""
    low = np.arange(n)
    while True:
        before = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        low = low[low]
        if np.array_equal(low, before):
            return low


def components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``), each member's ``id`` with the lowest id it is connected with (``root``).

    Every round points each member at the lowest root among its neighbours' and then at
    that root's own root, so long chains take few rounds.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")), "neighbours")
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        seen = both.join(roots, F.col("b") == F.col("id")).groupBy("a").agg(F.min("root").alias("near"))
        # A root learns of the lowest root seen by any of its members.
        offers = roots.join(seen, F.col("id") == F.col("a")).select("id", "root", F.least("root", "near").alias("near"))
        hooks = offers.groupBy(F.col("root").alias("of_root")).agg(F.min("near").alias("better"))
        moved = offers.join(hooks, F.col("root") == F.col("of_root")).select("id", "root", F.least("near", "better").alias("next"))
        moved = stored(moved, "roots")
        if not moved.where(F.col("next") < F.col("root")).limit(1).count():
            return roots
        roots = moved.select("id", F.col("next").alias("root"))
