"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest reference points, the pivots, in order. Each pivot's
inverted list holds the vectors that name it; two vectors are compared where their first
shared pivot lists both, if they share enough pivots, and linked by their exact cosine.
Pivots keep apart from each other, so that the members of a dense group name the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.components import Forest, components
from parity.llm.saved import saved
from parity.llm.shingles import by_key

_BLOCK = 1024
#: Vectors of one list that a task holds; longer lists are compared by pairs of blocks.
_LIST_ROWS = 16384


def valid_vector(vector) -> F.Column:
    """Neither null nor empty nor zero, and every component finite."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    named: int = 12,
    shared: int = 3,
) -> DataFrame:
    """Per row: vec_id, n_links (other rows of the same label with a cosine of ``threshold`` or
    more), component_id (smallest id reachable over links) and kept (it is the component's own).

    Every vector is indexed by its ``named`` nearest pivots; pairs that share fewer than
    ``shared`` are not compared, so a few links can be missed, none is wrong. The pivots are
    at most as many distinct vectors as the square root of the number of rows or 64, chosen by
    hash, none of them near another. Equal vectors are one entry with a count. Vectors that are null, zero or hold null or
    non-finite components, and rows without a label, link with nothing.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("x"))
    rows = rows.withColumn("ok", valid_vector("x") & F.col("label").isNotNull())
    key = [F.when(F.col("ok"), F.xxhash64(F.lit(seed), "x")).alias(f"key{seed}") for seed in (1, 2)]
    rows = rows.select("vec_id", "label", "x", *key)
    entries = rows.where("key1 IS NOT NULL").groupBy("label", "key1", "key2").agg(F.first("x").alias("x"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    entries = saved(entries.withColumn("node", F.monotonically_increasing_id()), "vectors")
    n_pivots = max(64, int(entries.count() ** 0.5))
    pivots = [r["x"] for r in entries.orderBy("key1", "key2", "label").limit(4 * n_pivots).select("x").collect()]
    if not pivots:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = pivots_apart(_unit(np.array(pivots)), n_pivots, threshold)
    shared = min(shared, len(pivots))
    reference = rows.sparkSession.sparkContext.broadcast(pivots)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), _BLOCK):
                some = batch.slice(a, _BLOCK)
                x = _unit(np.stack(some["x"].to_numpy(zero_copy_only=False)))
                nearest = np.argsort(-(x @ reference.value.T), axis=1, kind="stable")[:, :named].astype("<i4")
                unit, order = (pa.array([v.tobytes() for v in m], pa.binary()) for m in (x, nearest))
                named_pivots = pa.array(nearest.tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([some["label"], some["node"], some["copies"], named_pivots, order, unit], names=["label", "node", "copies", "named", "pivots", "x"])

    label_type = rows.schema["label"].dataType.simpleString()
    indexed = entries.select("label", "node", "copies", "x").mapInArrow(index, f"label {label_type}, node long, copies long, named array<int>, pivots binary, x binary")
    indexed = saved(indexed, "vector-index")
    sizes = indexed.select("label", F.explode("named").alias("pivot")).groupBy("label", "pivot").count()
    long = sizes.where(F.col("count") > _LIST_ROWS).select("label", "pivot", F.ceil(F.col("count") / _LIST_ROWS).alias("blocks"))
    lists = indexed.withColumn("pivot", F.explode("named")).join(F.broadcast(long), ["label", "pivot"], "left")
    # Each block of a list meets itself and every other block once.
    lists = lists.withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    lists = lists.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64("label", "pivot", F.least("block", "other"), F.greatest("block", "other"))
    lists = lists.select(pair.alias("pair"), "pivot", (F.col("block") > F.col("other")).alias("second"), (F.col("block") == F.col("other")).alias("alone"), "node", "copies", "pivots", "x")
    lists = lists.repartition("pair").sortWithinPartitions("pair", "node")
    found = saved(lists.mapInArrow(lambda b: _compare(b, threshold, shared), "node long, n long, other long"), "vector-links")

    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    roots = components(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    nodes = entries.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    nodes = saved(nodes.select("label", "key1", "key2", "root", "first_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-nodes")
    names = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(names, "root").select("label", "key1", "key2", "n_links", "component_id")
    result = rows.drop("x").join(nodes, ["label", "key1", "key2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pivots_apart(x: np.ndarray, n: int, threshold: float) -> np.ndarray:
    """At most ``n`` of the unit vectors ``x``, no two of them within three times the angle of
    ``threshold``, those that stand for most others first."""
    apart = np.cos(min(3 * np.arccos(np.clip(threshold, -1, 1)), np.pi / 3))
    chosen, crowds, free = [], [], np.ones(len(x), bool)
    while len(chosen) < n and free.any():
        first = int(free.argmax())
        near = free & (x @ x[first] >= apart)
        near[first] = True
        free &= ~near
        chosen.append(first)
        crowds.append(near.sum())
    return x[np.array(chosen)[np.argsort(-np.array(crowds), kind="stable")]]


def _compare(batches: Iterator[pa.RecordBatch], threshold: float, shared: int) -> Iterator[pa.RecordBatch]:
    """Count each vector's links found in one pair of blocks, and return links that join trees."""
    forest = Forest()
    for table in by_key(batches):
        node, copies, pivot = table["node"].to_numpy(), table["copies"].to_numpy(), table["pivot"][0].as_py()
        alone, second = table["alone"][0].as_py(), table["second"].to_numpy()
        if len(node) < 2 or not alone and second.all() | ~second.any():
            continue
        x = np.frombuffer(b"".join(table["x"].to_pylist())).reshape(len(node), -1)
        named = np.frombuffer(b"".join(table["pivots"].to_pylist()), "<i4").reshape(len(node), -1)
        lowest = named.min(axis=1)
        order = np.lexsort((lowest, second))
        split = len(node) if alone else int((~second).sum())
        left = [order[a : min(a + _BLOCK, split)] for a in range(0, split, _BLOCK)]
        right = left if alone else [order[a : a + _BLOCK] for a in range(split, len(node), _BLOCK)]
        n, tree, links = np.zeros(len(node), np.int64), np.arange(len(node)), []
        for k, s in enumerate(left):
            for t in right[k if alone else 0 :]:
                if lowest[s[0]] < pivot and (lowest[s] == lowest[s[0]]).all() and (lowest[t] == lowest[s[0]]).all():
                    continue  # all these pairs meet in an earlier list
                near = x[s] @ x[t].T >= threshold
                if s is t:
                    near = np.triu(near, 1)
                if not near.any():
                    continue
                near &= _meet(named[s], named[t], pivot, shared)
                n[s] += near @ copies[t]
                n[t] += copies[s] @ near
                for i in np.flatnonzero((near & (tree[s][:, None] != tree[t])).any(axis=1)):
                    j = t[near[i]]
                    trees, first = np.unique(tree[j], return_index=True)
                    links += [(s[i], j[f]) for f, other in zip(first, trees) if other != tree[s[i]]]
                    tree[np.isin(tree, trees)] = tree[s[i]]
        joined = [(p, q) for p, q in ((int(node[i]), int(node[j])) for i, j in links) if forest.join(p, q)]
        if joined:
            yield _found([p for p, _ in joined], [0] * len(joined), [q for _, q in joined])
        linked = n > 0
        if linked.any():
            yield _found(node[linked], n[linked], [None] * int(linked.sum()))


def _meet(a: np.ndarray, b: np.ndarray, pivot: int, shared: int) -> np.ndarray:
    """Which pairs share enough pivots, with ``pivot`` as the first."""
    names = np.intersect1d(a, b)
    has = []
    for named in (a, b):
        place = np.minimum(np.searchsorted(names, named), len(names) - 1)
        row, column = np.nonzero(names[place] == named)
        has.append(np.zeros((len(named), len(names)), np.float32))
        has[-1][row, place[row, column]] = 1
    earlier = int(np.searchsorted(names, pivot))
    return (has[0] @ has[1].T >= shared) & (has[0][:, :earlier] @ has[1][:, :earlier].T == 0)


def _found(node, n, other) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (node, n, other)], names=["node", "n", "other"])
