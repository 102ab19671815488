"""Connected components of links between integer nodes, without holding the graph anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.saved import discard, grown, saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``links`` (a, b).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected components in
    MapReduce and beyond" (2014), until every node points at its root. Repeated links, self
    links and both directions are fine; without links the result is empty.
    """
    stars = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while state != (state := _checksum(stars)):
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(grown(lowest), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(grown(lowest), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        before, stars = stars, saved(small.union(lowest).distinct(), "links")
        discard(before)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())


def _checksum(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


class Forest:
    """Merges nodes seen by one task and yields only the links that joined two trees."""

    def __init__(self) -> None:
        self._up: dict[int, int] = {}

    def _top(self, x: int) -> int:
        up = self._up
        path = []
        while (y := up.get(x, x)) != x:
            path.append(x)
            x = y
        for p in path:
            up[p] = x
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self._top(a), self._top(b)
        if a == b:
            return False
        self._up[max(a, b)] = min(a, b)
        return True


def linked_to(n: int, neighbours) -> np.ndarray:
    """For items 0 to n-1, the first item of the group it belongs to. ``neighbours(i, rest)``
    says which of the items ``rest``, none of them reached so far, item ``i`` links to; each
    item is asked once, so a dense group costs little more than one pass."""
    group, rest = np.full(n, -1), np.arange(n)
    for first in range(n):
        if group[first] >= 0:
            continue
        group[first] = first
        rest = rest[rest != first]
        waiting = [first]
        while waiting and len(rest):
            found = neighbours(waiting.pop(), rest)
            reached = rest[found]
            if len(reached):
                group[reached] = first
                rest = rest[~found]
                waiting.extend(reached.tolist())
    return group
