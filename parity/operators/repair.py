"""Mending a faulty copy: the changes that make a target equal to its source, and what to copy again.

A diff by exact key gives one action for each key that is not intact. These keys are few, so the
target's other rows stay as they are and only rows behind an action are taken from the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.operators.diff import findings, pair_by_key
from parity.operators.slices import rank_by_order

INSERTED, UPDATED, DEDUPLICATED, REMOVED, KEPT = "inserted", "updated", "deduplicated", "removed", "kept"


def repair_actions(src: DataFrame, dst: DataFrame, key: str) -> DataFrame:
    """``key`` and ``action`` for every key that is not intact in the target: ``inserted`` if it is
    missing, ``updated`` if a column is unequal, ``deduplicated`` if several rows have it, and
    ``removed`` if the source lacks it. Keys match exactly, white space included; the source has
    each once. Other columns compare as in :func:`parity.operators.diff.diff_tables`."""
    # As bytes, keys are neither trimmed nor folded.
    sides = [df.withColumn("_key", F.col(key).cast("string").cast("binary")) for df in (src, dst)]
    found = findings(pair_by_key(*sides, ["_key"], ignore=[key], keep_values=False))
    action = (
        F.when(F.col("n_source") == 0, REMOVED)
        .when(F.col("n_target") == 0, INSERTED)
        .when(F.col("n_target") > 1, DEDUPLICATED)
        .otherwise(UPDATED)
    )
    return found.select(F.col("_key").cast("string").cast(src.schema[key].dataType).alias(key), action.alias("action"))


def apply_repair(src: DataFrame, dst: DataFrame, key: str, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired target, each row with its ``action`` (``kept`` if it was intact), and the
    target's removed rows. ``actions`` are read several times; pass a written table."""
    to = actions.select(F.col(key).alias("_to"), "action")
    same = F.col(key).eqNullSafe(F.col("_to"))
    kept = dst.join(to, same, "left_anti").select(*src.columns, F.lit(KEPT).alias("action"))
    taken = src.join(to.where(F.col("action") != REMOVED), same).select(*src.columns, "action")
    removed = dst.join(to.where(F.col("action") == REMOVED), same, "left_semi")
    return kept.unionByName(taken), removed


def recopy_ranges(src: DataFrame, actions: DataFrame, key: str) -> DataFrame:
    """The fewest ranges of source keys that hold every row to be copied again and no intact one:
    first_key, last_key and rows. ``actions`` come from :func:`repair_actions`."""
    again = actions.where(F.col("action") != REMOVED).select(F.col(key).alias("_to"), F.lit(True).alias("again"))
    marked = src.select(key).join(again, F.col(key) == F.col("_to"), "left").select(key, "again")
    # Rows to copy that are neighbours in the table are as far apart in it as among themselves.
    placed = rank_by_order(marked, [key], "place").where("again").select(key, "place")
    runs = rank_by_order(placed, [key], "turn").groupBy((F.col("place") - F.col("turn")).alias("run"))
    return runs.agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.count(F.lit(1)).alias("rows")).drop("run")
