"""Intermediate tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from parity.workspace import output_path

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_steps: list[list[DataFrame]] = []


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run under the shared folder of the session."""
    return output_path(spark, "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, so later steps never repeat its work. The
    shuffle files behind it go at once, as nothing needs them any more."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    if _steps:
        _steps[-1].append(table)
    return table


def discard(table: DataFrame) -> None:
    """Delete a table of :func:`saved` that nothing will read again."""
    if path := _folders.pop(table, None):
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def grown(table: DataFrame) -> DataFrame:
    """``table``, which grows with the documents, as one side of a join that sorts both sides. Saved
    tables are packed so tightly that Spark takes them for small ones and would collect them on
    the driver to broadcast them."""
    return table.hint("merge")


def concluded(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """``saved(make())``, without the tables that were saved on the way to it."""
    _steps.append([])
    try:
        df = make()
    finally:
        on_the_way = _steps.pop()
    table = saved(df, name)
    for step in on_the_way:
        discard(step)
    return table
