"""Reading and writing database tables over JDBC, split for parallel readers.

Filters and column lists are pushed into the database by Spark's JDBC source; vendor
syntax belongs in a ``dbtable`` subquery. Parallel reads use either equal-width
ranges of an integer key (NULL keys and the row filter included) or disjoint key
predicates cut from a balanced slicing of the key, so no row is read twice or lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators.slices import balanced_slices, slice_predicates


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None, fetch_size: int):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def _with_filter(table: str, where: str | None) -> str:
    if where and where.strip():
        return f"(SELECT * FROM {table} WHERE {where}) filtered"
    return table


def scan_table(spark: SparkSession, url: str, table: str, where: str | None = None,
               properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """One table, filtered at the source."""
    return _reader(spark, url, properties, fetch_size).option("dbtable", _with_filter(table, where)).load()


def scan_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """The result of any SQL the source database runs."""
    return _reader(spark, url, properties, fetch_size).option("query", sql).load()


def scan_key_ranges(spark: SparkSession, url: str, table: str, column: str, n: int, where: str | None = None,
                    properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """n equal-width ranges of an integer column read in parallel. The bounds come from
    MIN and MAX at the source; Spark's first range also takes NULL keys."""
    source = _with_filter(table, where)
    bounds = scan_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source}",
                        properties).first()
    if bounds["lo"] is None:
        return scan_table(spark, url, table, where, properties, fetch_size)
    return (
        _reader(spark, url, properties, fetch_size)
        .option("dbtable", source)
        .option("partitionColumn", column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", str(n))
        .load()
    )


def balanced_predicates(keys: DataFrame, key: str, n: int) -> list[str]:
    """Disjoint, exhaustive predicates for n slices of equal row count in key order."""
    bounds = [(r["first_key"], r["last_key"]) for r in balanced_slices(keys, key, n).collect()]
    return slice_predicates(bounds, key)


def scan_balanced(spark: SparkSession, url: str, table: str, key: str, n: int,
                  properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """n slices of equal row count by a unique key, each read by its own task."""
    keys = scan_table(spark, url, table, None, properties, fetch_size).select(key)
    preds = balanced_predicates(keys, key, n)
    props = dict(properties or {})
    props["fetchsize"] = str(fetch_size)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def append_table(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                 properties: dict[str, str] | None = None, mode: str = "append") -> None:
    """Batched insert of ``df`` into an existing table."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.mode(mode).jdbc(url, table, properties=props)


def catalog_columns(columns_by_side: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Column catalogs of several databases as one long table with a ``db_side`` column;
    each input has the catalog columns of :mod:`parity.operators.schema`."""
    out = None
    for side, df in columns_by_side:
        tagged = df.withColumn("db_side", F.lit(side))
        out = tagged if out is None else out.unionByName(tagged)
    return out
