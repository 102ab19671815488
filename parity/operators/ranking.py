"""Ranking inside groups without sending a hot group to one task.

``top_k_per_group`` keeps the best k rows of each group, cutting every map partition
to its own top k per group before the shuffle.
``rank_in_group`` numbers rows of each group in order; rows are cut into ordered
buckets so a group that holds a third of the table is still numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt: int = 64,
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Rows ranked 1..k in each group by ``order`` (the ordering must break all ties).

    For k up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark keeps only the
    top k of each group in every map partition before the shuffle, so a hot group sends
    at most k rows per partition. Larger k first ranks within (group, salt) parts, with
    ``salt_cols`` (default: all columns) spreading a group over ``salt`` parts."""
    spark = df.sparkSession
    threshold = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    w = Window.partitionBy(*group).orderBy(*order)
    source = df
    if k > threshold:
        cols = list(salt_cols) if salt_cols else df.columns
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(salt)))
        w_salt = Window.partitionBy(*group, "_salt").orderBy(*order)
        source = salted.withColumn("_r", F.row_number().over(w_salt)).where(F.col("_r") <= k).drop("_r", "_salt")
    return source.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def rank_in_group(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    tie_cols: Sequence[str] = (),
    rank_col: str = "ordinal",
    bucket_width: int = 1_000_000,
) -> DataFrame:
    """Number rows 1..n inside each group in ascending ``order_col`` (an integer), ties
    broken by ``tie_cols``. Rows of a group are cut into buckets of ``bucket_width``
    consecutive order values; bucket counts give each bucket's offset."""
    # One shuffle on (group, bucket) feeds both the bucket counts and the local numbering.
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width))).repartition(
        *[F.col(g) for g in group], F.col("_bucket")
    )
    counts = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before",
        F.sum("_n").over(Window.partitionBy(*group).orderBy("_bucket")) - F.col("_n"),
    ).drop("_n")
    w = Window.partitionBy(*group, "_bucket").orderBy(F.col(order_col), *[F.col(c) for c in tie_cols])
    local = b.withColumn("_local", F.row_number().over(w))
    joined = local.join(before, [*[local[g].eqNullSafe(before[g]) for g in group],
                                 local["_bucket"] == before["_bucket"]])
    return joined.select(
        *[local[c] for c in df.columns],
        (F.col("_before") + F.col("_local")).cast("int").alias(rank_col),
    )
