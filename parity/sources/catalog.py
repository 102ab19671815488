"""Catalogs as data: the long column and key tables that :mod:`parity.operators.schema`
compares, read from a database's dictionary or derived from a DataFrame's schema.

The dictionary queries cover every table matching a name pattern in one query per
object kind, instead of one query per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.sources.jdbc import scan_query

COLUMN_SCHEMA = (
    "db_side string, schema_name string, table_name string, column_name string, column_id int, "
    "data_type string, data_length bigint, data_precision bigint, data_scale bigint, nullable boolean"
)

# Oracle data dictionary: columns and key columns of one owner's tables.
ORACLE_COLUMNS_SQL = """
SELECT owner AS schema_name, table_name, column_name, column_id, data_type, data_length,
       data_precision, data_scale, CASE nullable WHEN 'Y' THEN 1 ELSE 0 END AS nullable
FROM all_tab_columns WHERE owner = '{schema}' AND table_name LIKE '{table_like}'
"""
ORACLE_KEYS_SQL = """
SELECT c.table_name,
       CASE c.constraint_type WHEN 'P' THEN 'primary_key' ELSE 'foreign_key' END AS constraint_type,
       c.constraint_name, cc.column_name, cc.position, r.table_name AS ref_table, rc.column_name AS ref_column
FROM all_constraints c
JOIN all_cons_columns cc ON cc.owner = c.owner AND cc.constraint_name = c.constraint_name
LEFT JOIN all_constraints r ON r.owner = c.r_owner AND r.constraint_name = c.r_constraint_name
LEFT JOIN all_cons_columns rc ON rc.owner = r.owner AND rc.constraint_name = r.constraint_name
     AND rc.position = cc.position
WHERE c.owner = '{schema}' AND c.constraint_type IN ('P', 'R') AND c.table_name LIKE '{table_like}'
UNION ALL
SELECT i.table_name, 'index', i.index_name, ic.column_name, ic.column_position, NULL, NULL
FROM all_indexes i JOIN all_ind_columns ic ON ic.index_owner = i.owner AND ic.index_name = i.index_name
WHERE i.owner = '{schema}' AND i.table_name LIKE '{table_like}'
"""
# PostgreSQL information schema and pg_catalog: the same shapes.
POSTGRES_COLUMNS_SQL = """
SELECT table_schema AS schema_name, table_name, column_name, ordinal_position AS column_id,
       data_type, character_maximum_length AS data_length, numeric_precision AS data_precision,
       numeric_scale AS data_scale, CASE is_nullable WHEN 'YES' THEN 1 ELSE 0 END AS nullable
FROM information_schema.columns WHERE table_schema = '{schema}' AND table_name LIKE '{table_like}'
"""
POSTGRES_KEYS_SQL = """
SELECT tc.table_name,
       CASE tc.constraint_type WHEN 'PRIMARY KEY' THEN 'primary_key' ELSE 'foreign_key' END AS constraint_type,
       tc.constraint_name, kcu.column_name, kcu.ordinal_position AS position,
       ref.table_name AS ref_table, ref.column_name AS ref_column
FROM information_schema.table_constraints tc
JOIN information_schema.key_column_usage kcu
  ON kcu.constraint_schema = tc.constraint_schema AND kcu.constraint_name = tc.constraint_name
LEFT JOIN information_schema.referential_constraints rc
  ON rc.constraint_schema = tc.constraint_schema AND rc.constraint_name = tc.constraint_name
LEFT JOIN information_schema.key_column_usage ref
  ON ref.constraint_schema = rc.unique_constraint_schema AND ref.constraint_name = rc.unique_constraint_name
 AND ref.ordinal_position = kcu.position_in_unique_constraint
WHERE tc.table_schema = '{schema}' AND tc.constraint_type IN ('PRIMARY KEY', 'FOREIGN KEY')
  AND tc.table_name LIKE '{table_like}'
UNION ALL
SELECT t.relname, 'index', i.relname, a.attname, k.ord::int, NULL, NULL
FROM pg_index x
JOIN pg_class i ON i.oid = x.indexrelid
JOIN pg_class t ON t.oid = x.indrelid
JOIN pg_namespace n ON n.oid = t.relnamespace
CROSS JOIN LATERAL unnest(x.indkey) WITH ORDINALITY AS k(attnum, ord)
JOIN pg_attribute a ON a.attrelid = t.oid AND a.attnum = k.attnum
WHERE n.nspname = '{schema}' AND NOT x.indisprimary AND t.relname LIKE '{table_like}'
"""

_DIALECTS = {
    "oracle": (ORACLE_COLUMNS_SQL, ORACLE_KEYS_SQL),
    "postgres": (POSTGRES_COLUMNS_SQL, POSTGRES_KEYS_SQL),
}


def read_catalog(spark: SparkSession, url: str, dialect: str, schema: str, table_like: str = "%",
                 properties: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(columns, key columns) of the tables matching ``table_like`` in one schema."""
    cols_sql, keys_sql = _DIALECTS[dialect]
    args = {"schema": schema.replace("'", "''"), "table_like": table_like.replace("'", "''")}
    cols = scan_query(spark, url, cols_sql.format(**args), properties)
    keys = scan_query(spark, url, keys_sql.format(**args), properties)
    side = F.lit(dialect)
    cols = cols.select(
        side.alias("db_side"), "schema_name", "table_name", "column_name",
        F.col("column_id").cast("int"), "data_type",
        *[F.col(c).cast("bigint").alias(c) for c in ("data_length", "data_precision", "data_scale")],
        (F.col("nullable") == 1).alias("nullable"),
    )
    keys = keys.select(
        side.alias("db_side"), "table_name", "constraint_type", "constraint_name", "column_name",
        F.col("position").cast("int"), "ref_table", "ref_column",
    )
    return cols, keys


def _type_parts(dt: T.DataType) -> tuple[str, int | None, int | None, int | None]:
    if isinstance(dt, T.DecimalType):
        return "decimal", None, dt.precision, dt.scale
    if isinstance(dt, (T.CharType, T.VarcharType)):
        return dt.simpleString().split("(")[0], dt.length, None, None
    return dt.simpleString(), None, None, None


def catalog_from_schema(spark: SparkSession, df: DataFrame, db_side: str, schema_name: str,
                        table_name: str) -> DataFrame:
    """The column catalog of a DataFrame (Spark type names), in the catalog shape."""
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        data_type, length, precision, scale = _type_parts(f.dataType)
        rows.append((db_side, schema_name, table_name, f.name, i, data_type, length, precision, scale, f.nullable))
    return spark.createDataFrame(rows, COLUMN_SCHEMA)
