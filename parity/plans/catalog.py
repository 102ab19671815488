"""Schema-drift jobs over the catalogs of both databases (``db_columns``, ``db_key_columns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.operators import schema
from parity.tables import read_table
from parity.workspace import job_path


def _columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_columns")


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_key_columns")


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that both column catalogs know, with or without keys."""
    return schema.tables_on_both_sides(schema.distinct_columns(_columns(spark, data_dir)))


def map_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.map_types(_columns(spark, data_dir))


def diff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.diff_columns(_columns(spark, data_dir))


def diff_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.diff_not_null(_columns(spark, data_dir))


def diff_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.diff_indexes(_keys(spark, data_dir), tables=_tables(spark, data_dir))


def diff_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.diff_foreign_keys(_keys(spark, data_dir))


def diff_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.diff_primary_keys(_keys(spark, data_dir), _tables(spark, data_dir))


def group_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.group_key_columns(_keys(spark, data_dir))


def schema_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = _columns(spark, data_dir)
    return schema.schema_verdict(cols, schema.compare_schemas(cols, _keys(spark, data_dir)))


def compare_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings; also writes them and the per-table verdicts as tables."""
    cols = _columns(spark, data_dir)
    base = job_path(spark, data_dir, "schema")
    found = schema.compare_schemas(cols, _keys(spark, data_dir))
    found.write.mode("overwrite").parquet(f"{base}/findings")
    written = spark.read.parquet(f"{base}/findings")
    schema.schema_verdict(cols, written).write.mode("overwrite").parquet(f"{base}/verdicts")
    return written


def copy_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step in which each PostgreSQL table can be copied with foreign keys switched on."""
    return schema.copy_order(_columns(spark, data_dir), _keys(spark, data_dir))
