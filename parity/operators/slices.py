"""Cutting a table into slices for parallel readers, without one global window.

Ranking is done by range-partitioning on the key, sorting inside each partition
and numbering rows by their position in the partition; per-partition counts (one
row per partition) give the offsets. Every row keeps one rank, so slices are
disjoint and cover the table, and the work spreads over all partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.workspace import written

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def rank_by_order(df: DataFrame, order: list[str], rank_col: str = "row_no",
                  partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1..N) in ascending order of ``order`` (NULLs first; rows still
    tied must be identical, so their relative order does not matter).

    Range partitions are numbered in key order, so a row's rank is the number of rows
    in earlier partitions plus its position inside its own partition. Both come from one
    written result: range bounds are sampled, so a second reading could cut elsewhere.
    Select the columns you need first, as all of ``df`` is written.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    ordered = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    ids = ordered.withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_pid", F.shiftright(F.col("_id"), _POS_BITS)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    ids = written(ids, "ranks")
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a running sum over a few hundred rows is cheap.
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_offset"),
    )
    ranked = ids.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1).drop(
        "_id", "_pid", "_pos", "_offset"
    )


def rank_by_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Add ``row_no`` (1..N) in ascending order of a unique ``key``."""
    return rank_by_order(df, [key], "row_no", partitions)


def assign_slices(df: DataFrame, key: str, n: int) -> DataFrame:
    """Tag each row with ``row_no`` and ``slice_no = ceil(row_no / ceil(N / n))``.

    Not ``ntile``: slices hold ``ceil(N/n)`` rows, so trailing slices may be short or empty.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    ranked = rank_by_key(df, key)
    n_rows = df.count()
    size = max(1, -(-n_rows // n))
    return ranked.withColumn("slice_no", F.ceil(F.col("row_no") / F.lit(size)).cast("int"))


def balanced_slices(df: DataFrame, key: str, n: int) -> DataFrame:
    """One row per non-empty slice of ``ceil(N/n)`` rows in key order: first and last key
    and row count. The bounds serve as disjoint, exhaustive reader predicates."""
    sliced = assign_slices(df.select(key), key, n)
    return (
        sliced.groupBy("slice_no")
        .agg(
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            F.count(F.lit(1)).alias("rows"),
        )
        .orderBy("slice_no")
    )


def slice_predicates(bounds: list[tuple[object, object]], key: str, backslash_escapes: bool = False) -> list[str]:
    """SQL conditions for reading a table slice by slice (``spark.read.jdbc(predicates=...)``),
    from the (first, last) key of each slice. They exclude one another and accept every key,
    also those between slices or added later. Set ``backslash_escapes`` for Spark's own SQL,
    where a backslash in a text literal is doubled."""

    def lit(v: object) -> str:
        if not isinstance(v, str):
            return str(v)
        text = v.replace("\\", "\\\\") if backslash_escapes else v
        return "'" + text.replace("'", "''") + "'"

    if not bounds:
        return []
    cuts = [lit(first) for first, _ in bounds[1:]]
    lower = [""] + [f"{key} >= {cut}" for cut in cuts]
    upper = [f"{key} < {cut}" for cut in cuts] + [""]
    return [" AND ".join(filter(None, pair)) or f"{key} IS NOT NULL" for pair in zip(lower, upper)]


def read_slices(table: DataFrame, predicates: list[str]) -> DataFrame:
    """The table read once per condition, each row with the ``slice_no`` of its read."""
    reads = [table.where(p).withColumn("slice_no", F.lit(i)) for i, p in enumerate(predicates, 1)]
    return reduce(DataFrame.unionByName, reads)


def key_range_profile(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows per equal-width range of an integer column, as range readers split it.

    With lo = MIN, hi = MAX and w = max(1, (hi - lo + 1) div n), range k covers
    [lo + (k-1) w, lo + k w - 1] and range n ends at hi. NULL keys get their own row.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    spark = df.sparkSession
    stats = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
    c = F.col(column)
    ranges = spark.range(1, n + 1).select(F.col("id").cast("int").alias("range_no"))
    if stats["lo"] is None:
        counts = df.groupBy(F.lit(None).cast("int").alias("range_no")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        return counts.select(
            "range_no",
            F.lit(None).cast("bigint").alias("range_lo"),
            F.lit(None).cast("bigint").alias("range_hi"),
            "rows",
        )
    lo, hi = int(stats["lo"]), int(stats["hi"])
    w = max(1, (hi - lo + 1) // n)
    bucket = F.when(c.isNull(), F.lit(None)).otherwise(
        F.least(F.lit(n).cast("bigint"), F.call_function("div", c - F.lit(lo), F.lit(w)) + 1)
    )
    counts = df.groupBy(bucket.cast("int").alias("range_no")).agg(F.count(F.lit(1)).alias("rows"))
    bounded = ranges.join(counts, "range_no", "left").select(
        "range_no",
        (F.lit(lo) + (F.col("range_no") - 1) * F.lit(w)).cast("bigint").alias("range_lo"),
        F.when(F.col("range_no") == n, F.lit(hi))
        .otherwise(F.lit(lo) + F.col("range_no") * F.lit(w) - 1)
        .cast("bigint")
        .alias("range_hi"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
    nulls = counts.where(F.col("range_no").isNull()).select(
        "range_no",
        F.lit(None).cast("bigint").alias("range_lo"),
        F.lit(None).cast("bigint").alias("range_hi"),
        F.col("rows").cast("bigint"),
    )
    return bounded.unionByName(nulls)


def _slice_of(c: Column, cuts: list[int]) -> Column:
    if not cuts:
        return F.lit(1)
    return (F.size(F.filter(F.array(*[F.lit(x) for x in cuts]), lambda x: c >= x)) + 1).cast(
        "int"
    )


def approx_slice_bounds(df: DataFrame, column: str, n: int, rel_error: float = 0.001) -> DataFrame:
    """Cut points from approximate quantiles that split the rows into n nearly equal slices.

    Slice k covers ``lo <= column < hi``; slice 1 has no lower and slice n no upper bound.
    Bounds rise strictly. The rank error of each cut is at most ``rel_error * N``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    spark = df.sparkSession
    probs = [k / n for k in range(1, n)]
    # Spark's quantile sketches work on doubles, which cannot hold 19-digit keys
    # exactly; quantiles of the distance from the minimum are exact for spans < 2**53.
    accuracy = max(1, int(round(1 / rel_error)))
    low = df.agg(F.min(column)).first()[0]
    raw = []
    if probs and low is not None:
        offsets = df.select((F.col(column) - F.lit(low)).alias("_d"))
        raw = [low + int(q) for q in offsets.agg(F.percentile_approx("_d", probs, accuracy)).first()[0]]
    cuts: list[int] = []
    for q in raw:
        v = int(q)
        if cuts and v <= cuts[-1]:
            v = cuts[-1] + 1
        cuts.append(v)
    counts = df.groupBy(_slice_of(F.col(column), cuts).alias("slice_no")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    bounds = [(k + 1, cuts[k - 1] if k > 0 else None, cuts[k] if k < len(cuts) else None)
              for k in range(n)]
    frame = spark.createDataFrame(bounds, "slice_no int, lo bigint, hi bigint")
    return frame.join(counts, "slice_no", "left").select(
        "slice_no", "lo", "hi", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
