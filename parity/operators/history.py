"""The history of keyed rows as versions with validity times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.operators.slices import rank_by_order


def row_versions(changes: DataFrame, key: str, at: str, ties: Sequence[str], delete_op: str = "d") -> DataFrame:
    """One row per version of each ``key``: the columns of ``changes`` with ``version`` (from
    1), ``valid_from``, ``valid_to``, ``deleted`` and ``deleted_by``.

    ``changes`` has ``op``, ``actor`` and the time ``at``; ``ties`` order changes of the same
    time. Each change but a delete starts a version, which ends at the key's next change.
    All changes are numbered in one distributed order and meet their successor by number,
    so the many changes of a busy key spread over all tasks.
    """
    numbered = rank_by_order(changes, [key, at, *ties], "_seq")
    is_delete = F.col("op") == delete_op
    following = numbered.select(
        key, (F.col("_seq") - 1).alias("_seq"), F.col(at).alias("valid_to"),
        is_delete.alias("_ends"), F.when(is_delete, F.col("actor")).alias("deleted_by"),
    )
    versions = rank_by_order(numbered.where(~is_delete).join(following, [key, "_seq"], "left"), ["_seq"], "_n")
    firsts = versions.groupBy(key).agg(F.min("_n").alias("_first"))
    return (
        versions.join(firsts, key)
        .withColumn("version", (F.col("_n") - F.col("_first") + 1).cast("int"))
        .withColumn("deleted", F.coalesce("_ends", F.lit(False)))
        .withColumnRenamed(at, "valid_from")
        .drop("_seq", "_n", "_first", "_ends")
    )
