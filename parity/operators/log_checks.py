"""Judging a captured change log: how late records arrive, where changes were lost, and which
rows refer to rows that are gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.operators import cdc
from parity.operators.slices import rank_by_order

_MINUTE = 60_000_000  # in microseconds


def with_lateness(records: DataFrame, group: str, arrived_us: str, happened_ms: str) -> DataFrame:
    """Add ``late_ms``: how far ``happened_ms`` lies behind the greatest one of the ``group``'s records
    that arrived earlier, 0 if it isn't behind.

    Records are compared within their minute of arrival and with the maxima of earlier minutes, so
    a group that holds most records spreads over many tasks. ``records`` is read twice.
    """
    placed = records.withColumn("_minute", F.floor(F.col(arrived_us) / _MINUTE))
    earlier = Window.partitionBy(group).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = placed.groupBy(group, "_minute").agg(F.max(happened_ms).alias("_top"))
    minutes = minutes.select(group, "_minute", F.max("_top").over(earlier).alias("_before"))
    same_minute = Window.partitionBy(group, "_minute").orderBy(arrived_us).rangeBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_within", F.max(happened_ms).over(same_minute)).join(minutes, [group, "_minute"])
    behind = F.greatest("_before", "_within") - F.col(happened_ms)
    return placed.withColumn("late_ms", F.greatest(F.lit(0).cast("long"), behind)).drop("_minute", "_before", "_within")


def lateness_profile(late: DataFrame, group: list[str], percent: int = 99) -> DataFrame:
    """Records, late records, the greatest ``late_ms`` of each group and the smallest that ``percent``
    of its records don't exceed. Equal values are counted before they are sorted."""
    per_value = late.groupBy(*group, "late_ms").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    running = per_value.select(
        "*", F.sum("n").over(whole.orderBy("late_ms")).alias("so_far"), F.sum("n").over(whole).alias("total")
    )
    covering = F.col("so_far") * 100 >= F.col("total") * percent
    return running.groupBy(*group).agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("late_ms") > 0, F.col("n"))), F.lit(0)).alias("late_records"),
        F.min(F.when(covering, F.col("late_ms"))).alias(f"p{percent}_late_ms"),
        F.max("late_ms").alias("max_late_ms"),
    )


def _values(image: Column) -> Column:
    """An image's fields as JSON text, without those that are null."""
    shown = F.map_filter(image, lambda k, v: v.isNotNull() & ~F.is_variant_null(v))
    return F.transform_values(shown, lambda k, v: F.to_json(v))


def lost_changes(decoded: DataFrame) -> DataFrame:
    """Places where a change to an item (topic, msg_key) is missing from the log.

    In order of log position, a record must fit what the item's previous one left: an insert
    follows a delete (else ``lost_delete``), an update or delete doesn't (``lost_insert``), and an
    update's before image equals the previous after image (``lost_change``, with the ``fields`` that
    differ). Snapshot reads, an item's first record and missing images are not judged. All records
    are numbered in one distributed order and meet their predecessor by number, so the many
    changes of a busy item spread over all tasks.
    """
    rows = decoded.where(F.col("op").isin("c", "r", "u", "d") & F.col("log_position").isNotNull()).select(
        *cdc.COORDS, "msg_key", "log_position", "op",
        F.when(F.col("op") == "u", _values(F.col("before_v"))).alias("before"), _values(F.col("after_v")).alias("after"),
    )
    item = ["topic", "msg_key"]
    numbered = rank_by_order(rows, [*item, "log_position", "kafka_offset", "kafka_partition"], "_seq")
    previous = numbered.select(*item, (F.col("_seq") + 1).alias("_seq"), F.col("op").alias("p_op"), F.col("after").alias("p_after"))
    pairs = numbered.where("op <> 'r'").drop("after").join(previous, [*item, "_seq"])
    names = F.array_union(F.map_keys("before"), F.map_keys("p_after"))
    changed = F.filter(names, lambda k: ~F.try_element_at("before", k).eqNullSafe(F.try_element_at("p_after", k)))
    op, after_delete = F.col("op"), F.col("p_op") == "d"
    differing = F.when((op == "u") & ~after_delete, F.array_sort(changed))
    fields = F.coalesce(differing, F.array().cast("array<string>"))
    finding = (
        F.when((op == "c") & ~after_delete, "lost_delete")
        .when((op != "c") & after_delete, "lost_insert")
        .when(F.size("fields") > 0, "lost_change")
    )
    found = pairs.withColumn("fields", fields).withColumn("finding", finding)
    return found.where("finding IS NOT NULL").select(*cdc.COORDS, "msg_key", "finding", "fields")


def orphans(children: DataFrame, parents: DataFrame, deletions: DataFrame, key: str) -> DataFrame:
    """Rows of ``children`` whose ``key`` is not null and not in ``parents``, with ``deleted_at`` from
    ``deletions`` (one row a key). Only distinct keys are looked up, so a key with many children
    counts once there."""
    missing = children.where(F.col(key).isNotNull()).select(key).distinct().join(parents, key, "left_anti")
    return children.join(missing.join(deletions, key, "left"), key)
