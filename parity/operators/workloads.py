"""Which tables the applications use on each database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAME = r'\s*([\p{L}_"][\p{L}\p{N}_$#."]*)'
_LITERAL = r"'[^']*+(?:'|$)"


def tables_used(sql: Column) -> Column:
    """Distinct names of the tables that a statement reads or writes, in lower case, without schema
    or double quotes: what follows FROM, JOIN and INTO, or a leading UPDATE or TRUNCATE. Text
    in single quotes is ignored."""
    code = F.regexp_replace(sql, _LITERAL, "''")
    inside = F.regexp_extract_all(code, F.lit(r"(?i)\b(?:FROM|JOIN|INTO)\b" + _NAME), 1)
    leading = F.regexp_extract_all(code, F.lit(r"(?i)^\s*(?:UPDATE|TRUNCATE(?:\s+TABLE)?)\b" + _NAME), 1)
    return F.array_distinct(
        F.transform(F.concat(leading, inside), lambda n: F.lower(F.replace(F.substring_index(n, ".", -1), F.lit('"'), F.lit(""))))
    )


def compare_workloads(statements: DataFrame) -> DataFrame:
    """Statements (source, ts in UTC, sql) counted by day, table and verb on each database."""
    used = statements.select(
        "source", F.to_date("ts").alias("day"), F.explode(tables_used(F.col("sql"))).alias("table_name"),
        F.upper(F.regexp_extract("sql", r"(\w+)", 1)).alias("verb"),
    )
    return used.groupBy("day", "table_name", "verb").agg(
        F.count_if(F.col("source") == "oracle").alias("oracle_calls"),
        F.count_if(F.col("source") == "postgresql").alias("postgres_calls"),
    )
