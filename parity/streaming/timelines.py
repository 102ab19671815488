"""Stored timelines: the newest rows of every group, kept current as batches arrive.

A timeline that holds its n newest rows needs no older ones again: a later batch can only add to
it. Rows that arrive once more either are still in it, where they count once, or are older
than all it holds. So every cut of the input into batches, and every replay, gives the same result,
and a batch costs its own rows and the timelines it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.operators.ranking import top_k_per_group
from parity.streaming.catch_up import KeyedStore
from parity.workspace import written


def extend_timelines(store: KeyedStore, rows: DataFrame, batch: int, newest: Sequence[str], n: int = 100) -> None:
    """Merge a batch into the stored timelines of ``store.key``. The columns ``newest`` order the rows,
    greatest first and nulls last; rows that are equal in all columns count once. The stored rows
    carry their ``rank``."""
    order = [F.col(c).desc_nulls_last() for c in newest]
    recent = written(top_k_per_group(rows.distinct(), [store.key], order, n), "timelines")
    store.begin(recent.limit(0))
    touched = [r["bucket"] for r in recent.select(store.bucket_of(F.col(store.key)).alias("bucket")).distinct().collect()]  # at most one a bucket
    if touched:
        both = store.read(before=batch, only=touched).unionByName(recent).drop("rank").distinct()
        store.write(top_k_per_group(both, [store.key], order, n), batch)
