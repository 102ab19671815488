"""Merging event feeds of several databases into one shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_feeds(feeds: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Union feeds by column name, tagging each row with its feed's name (a feed that
    already has the tag column keeps its own values)."""
    out = None
    for name, df in feeds.items():
        tagged = df if source_col in df.columns else df.withColumn(source_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no feeds to merge")
    return out
