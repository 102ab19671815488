"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are laid out so that similar ones follow each other and cut into small blocks that
keep the largest and smallest value of every term (dimension). Those give a bound on any
score in the block. Similar queries visit blocks together from the highest bound down, score whole
blocks through their forward index, and leave out those whose bound is below their kth score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parity.llm.saved import saved

_BLOCK = 64
#: Vectors in one stretch, and queries in one batch, that a task scores at a time.
_STRETCH = 8192
_QUERIES = 512
#: Vectors and queries that meet in one task at most, and tasks wanted for small tables.
_PLACE_VECTORS, _PLACE_QUERIES, _PLACES = 1 << 18, 1 << 14, 32
#: Blocks scored in one go.
_TOGETHER = 8
_NONE = np.iinfo(np.int64).min


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each query.

    Both tables hold integer vectors (array<bigint>) of one length. Returns query_id, rank
    (from 1), vec_id and score, ties going to the smaller id; fewer than ``k`` rows if there
    are fewer. A query never finds the row with its own id. Null vectors take no part.
    """
    # Similar vectors share the signs of their leading terms and their largest term.
    packed = {}
    for name, table, size in (("vectors", vectors, _STRETCH), ("queries", queries, _QUERIES)):
        rows = table.where(F.col(vector_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("x"))
        top = F.array_position("x", F.array_max("x"))
        rows = rows.withColumn("top", top).withColumn("next", F.array_position(F.transform("x", lambda v, i: F.when(i + 1 == F.col("top"), None).otherwise(v)), F.array_sort(F.col("x"), lambda a, b: F.sign(b - a).cast("int"))[1]))
        rows = rows.repartitionByRange("top", "next", "id").sortWithinPartitions("top", "next", "id").select("id", "x")
        packed[name] = saved(rows.mapInArrow(lambda b, size=size: _pack(b, size), "n long, ids binary, x binary").withColumn("part", F.monotonically_increasing_id()), f"top-k-{name}")

    # Each place holds some queries and reads past them some of the stretches, one at a time, so a
    # vector is copied once for thousands of queries.
    stretches, batches = packed["vectors"], packed["queries"]
    n_vectors, n_stretches = stretches.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_queries, n_batches = batches.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    columns = max(1, -(-n_vectors // _PLACE_VECTORS), min(n_stretches, 16))
    rows = max(1, -(-n_queries // _PLACE_QUERIES), min(n_batches, -(-_PLACES // columns)))
    dealt = F.expr("part DIV 8589934592 + part % 8589934592")  # its partition's number and its place there
    own_row, own_column = F.pmod(dealt, F.lit(rows)), F.pmod(dealt, F.lit(columns))
    to_stretches = batches.select(F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("other"), own_row.alias("own"), "n", "ids", "x")
    to_queries = stretches.select(F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("other"), own_column.alias("own"), "n", "ids", "x")
    placed = to_stretches.select((F.col("own") * columns + F.col("other")).cast("int").alias("place"), F.lit(False).alias("searched"), "n", "ids", "x").union(
        to_queries.select((F.col("other") * columns + F.col("own")).cast("int"), F.lit(True), "n", "ids", "x")
    )
    placed = placed.repartitionById(rows * columns, "place").sortWithinPartitions("searched").drop("place")
    found = placed.mapInArrow(lambda b: _search(b, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``size`` vectors each, as flat little-endian 64-bit integers."""
    ids: list[np.ndarray] = []
    flat: list[np.ndarray] = []

    def row() -> pa.RecordBatch:
        n = sum(map(len, ids))
        return pa.RecordBatch.from_pydict({"n": [n], "ids": [np.concatenate(ids).astype("<i8").tobytes()], "x": [np.concatenate(flat).astype("<i8").tobytes()]})

    for batch in batches:
        for a in range(0, len(batch), size):
            some = batch.slice(a, size)
            ids.append(some["id"].to_numpy())
            flat.append(some["x"].flatten().to_numpy())
            if sum(map(len, ids)) >= size:
                yield row()
                ids, flat = [], []
    if ids and sum(map(len, ids)):
        yield row()


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best for each query of one place, whose queries come before its vectors."""
    queries: list[tuple[np.ndarray, np.ndarray]] = []
    best: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for batch in batches:
        for row in range(len(batch)):
            searched, n, ids, x = (c[row].as_py() for c in batch.columns)
            ids, x = np.frombuffer(ids, "<i8"), np.frombuffer(x, "<i8").reshape(n, -1)
            if not searched:
                queries.append((ids, x))
                best.append((np.empty(0, np.int64),) * 3)
                continue
            for i, (query_ids, q) in enumerate(queries):
                best[i] = _merged(best[i], best_of(ids, x, query_ids, q, k, _least(best[i], len(q), k)), k)
    for (query_ids, _), (query, found, score) in zip(queries, best):
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(found), pa.array(score)], names=["query_id", "vec_id", "score"])


def _least(best: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, k: int) -> np.ndarray:
    """The kth score of each query that has ``k`` results: lower ones are of no use."""
    query, _, score = best
    least = np.full(n, _NONE)
    full = np.flatnonzero(np.bincount(query, minlength=n) == k)
    least[full] = score[np.searchsorted(query, full, "right") - 1]
    return least


def _merged(a: tuple, b: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of two results for each query, in order of query and rank."""
    query, found, score = (np.concatenate(c) for c in zip(a, b))
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[top], found[top], score[top]


def best_of(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of one stretch for each query, of scores from ``least`` on: the query's
    position, vector ids and scores."""
    largest = int(np.abs(x).max(initial=0)) * int(np.abs(q).max(initial=0)) * x.shape[1]
    exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    n_blocks = -(-len(ids) // _BLOCK)
    pad = n_blocks * _BLOCK - len(ids)
    by_id = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)  # ties go to smaller ids
    rank[by_id] = np.arange(len(ids))
    rank, owner = (np.pad(a, (0, pad), constant_values=-1).reshape(n_blocks, _BLOCK) for a in (rank, ids))
    blocks = np.pad(x, ((0, pad), (0, 0)), mode="edge").reshape(n_blocks, _BLOCK, -1).astype(exact)
    q = q.astype(exact)
    bounds = (np.maximum(q, 0) @ blocks.max(axis=1).T + np.minimum(q, 0) @ blocks.min(axis=1).T).astype(np.int64)
    # Scores and ranks in one number each: higher score first, then the smaller id.
    best = np.full((len(q), k), _NONE)
    least = least.copy()
    # The queries of a batch are alike and visit blocks together, from the highest bound down.
    order = np.argsort(-bounds.max(axis=0, initial=_NONE + 1), kind="stable")
    for a in range(0, n_blocks, _TOGETHER):
        some = order[a : a + _TOGETHER]
        active = np.flatnonzero((bounds[:, some] >= least[:, None]).any(axis=1))
        if not len(active):
            continue
        scores = q[active] @ blocks[some].reshape(-1, x.shape[1]).T
        better = (scores >= least[active].astype(exact)[:, None]).any(axis=1)
        active, scores = active[better], scores[better].astype(np.int64)
        keys = scores * len(ids) + (len(ids) - 1 - rank[some].ravel())
        keys[(rank[some].ravel() < 0) | (owner[some].ravel() == query_ids[active][:, None]) | (scores < least[active][:, None])] = _NONE
        both = np.concatenate([best[active], keys], axis=1)
        best[active] = both = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        kth = both.min(axis=1)
        least[active] = np.where(kth == _NONE, least[active], np.maximum(least[active], kth // len(ids)))
    row, column = np.nonzero(best != _NONE)
    keys = best[row, column]
    return row, ids[by_id[len(ids) - 1 - keys % len(ids)]], keys // len(ids)
