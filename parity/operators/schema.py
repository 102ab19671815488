"""Schema drift between an Oracle catalog and a PostgreSQL catalog, as tables.

Catalog rows of all tables are compared at once with equi-joins on upper-cased
names; nothing loops over tables. Inputs are long catalog tables:

* columns: ``db_side, schema_name, table_name, column_name, column_id, data_type,
  data_length, data_precision, data_scale, nullable``
* key columns: ``db_side, table_name, constraint_type, constraint_name, column_name,
  position, ref_table, ref_column`` (one row per key column)

``db_side`` is ``oracle`` (the source) or ``postgres`` (the target).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.workspace import written

SOURCE_SIDE = "oracle"
TARGET_SIDE = "postgres"
INDEX_SUFFIX = "_IDX"

MISSING_IN_TARGET = "missing_in_target"
MISSING_IN_SOURCE = "missing_in_source"


def expected_postgres_type(data_type: Column, precision: Column, scale: Column) -> Column:
    """PostgreSQL type an Oracle column should have after migration."""
    t = F.upper(data_type)
    number = (
        F.when((scale > 0) | precision.isNull(), F.lit("numeric"))
        .when(precision <= 4, F.lit("smallint"))
        .when(precision <= 9, F.lit("integer"))
        .when(precision <= 18, F.lit("bigint"))
        .otherwise(F.lit("numeric"))
    )
    return (
        F.when(t.isin("BLOB", "RAW"), F.lit("bytea"))
        .when(t == "CHAR", F.lit("character"))
        .when(t == "CLOB", F.lit("text"))
        .when(t == "VARCHAR2", F.lit("character varying"))
        .when(t.isin("DATE", "TIMESTAMP(6)"), F.lit("timestamp without time zone"))
        .when(t == "TIMESTAMP(6) WITH TIME ZONE", F.lit("timestamp with time zone"))
        .when(t == "NUMBER", number)
        .otherwise(F.lit("text"))
    )


def distinct_columns(columns: DataFrame) -> DataFrame:
    """One row per (db_side, table_name, column_name); repeated catalog rows are copies."""
    return columns.dropDuplicates(["db_side", "table_name", "column_name"])


def distinct_key_columns(keys: DataFrame) -> DataFrame:
    return keys.dropDuplicates(["db_side", "table_name", "constraint_type", "constraint_name", "position"])


def map_types(columns: DataFrame) -> DataFrame:
    """Expected PostgreSQL type of every Oracle column."""
    ora = distinct_columns(columns).where(F.col("db_side") == SOURCE_SIDE)
    return ora.select(
        "table_name",
        "column_name",
        F.col("data_type").alias("oracle_type"),
        expected_postgres_type(F.col("data_type"), F.col("data_precision"), F.col("data_scale")).alias(
            "expected_type"
        ),
    )


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.where(F.col("db_side") == side)


def tables_on_both_sides(df: DataFrame) -> DataFrame:
    """Upper-cased table names present on both sides of a catalog table."""
    names = df.select("db_side", F.upper("table_name").alias("table_name")).distinct()
    return (
        names.groupBy("table_name")
        .agg(F.count_distinct("db_side").alias("_sides"))
        .where(F.col("_sides") == 2)
        .select("table_name")
    )


def one_sided_tables(columns: DataFrame) -> DataFrame:
    """Tables on one side only: ``missing_in_target`` (Oracle only) or ``missing_in_source``."""
    names = columns.select("db_side", F.upper("table_name").alias("table_name")).distinct()
    sides = names.groupBy("table_name").agg(
        F.max(F.col("db_side") == SOURCE_SIDE).alias("in_source"),
        F.max(F.col("db_side") == TARGET_SIDE).alias("in_target"),
    )
    return sides.where(~(F.col("in_source") & F.col("in_target"))).select(
        "table_name",
        F.when(F.col("in_source"), F.lit(MISSING_IN_TARGET)).otherwise(F.lit(MISSING_IN_SOURCE)).alias(
            "finding"
        ),
    )


def _matched_columns(columns: DataFrame) -> DataFrame:
    cols = distinct_columns(columns)
    both = tables_on_both_sides(cols)

    def side(name: str, prefix: str) -> DataFrame:
        return _side(cols, name).select(
            F.upper("table_name").alias("table_name"),
            F.upper("column_name").alias("column_name"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in
              ("data_type", "data_length", "data_precision", "data_scale", "nullable")],
        ).join(both, "table_name", "left_semi")

    return side(SOURCE_SIDE, "s").join(side(TARGET_SIDE, "t"), ["table_name", "column_name"], "full_outer")


_CHAR_SOURCE = ("VARCHAR2", "CHAR")
_CHAR_TARGET = ("character varying", "character")


def diff_columns(columns: DataFrame) -> DataFrame:
    """Columns on one side only, mapped-type mismatches, and character length mismatches."""
    m = _matched_columns(columns)
    expected = expected_postgres_type(F.col("s_data_type"), F.col("s_data_precision"), F.col("s_data_scale"))
    in_s, in_t = F.col("s_data_type").isNotNull(), F.col("t_data_type").isNotNull()
    char_pair = F.upper("s_data_type").isin(*_CHAR_SOURCE) & F.lower("t_data_type").isin(*_CHAR_TARGET)
    length_differs = ~F.col("s_data_length").eqNullSafe(F.col("t_data_length"))
    finding = (
        F.when(~in_t, F.lit(MISSING_IN_TARGET))
        .when(~in_s, F.lit(MISSING_IN_SOURCE))
        .when(F.col("t_data_type") != expected, F.lit("type_mismatch"))
        .when(char_pair & length_differs, F.lit("length_mismatch"))
    )
    src_val = (
        F.when(F.col("_f") == "type_mismatch", expected)
        .when(F.col("_f") == "length_mismatch", F.col("s_data_length").cast("string"))
    )
    dst_val = (
        F.when(F.col("_f") == "type_mismatch", F.col("t_data_type"))
        .when(F.col("_f") == "length_mismatch", F.col("t_data_length").cast("string"))
    )
    return (
        m.withColumn("_f", finding)
        .where(F.col("_f").isNotNull())
        .select(
            "table_name",
            "column_name",
            F.col("_f").alias("finding"),
            src_val.alias("source_value"),
            dst_val.alias("target_value"),
        )
    )


def diff_not_null(columns: DataFrame) -> DataFrame:
    """Columns on both sides whose NOT NULL flags differ."""
    m = _matched_columns(columns).where(
        F.col("s_data_type").isNotNull() & F.col("t_data_type").isNotNull()
    )
    return m.where(~F.col("s_nullable").eqNullSafe(F.col("t_nullable"))).select(
        "table_name",
        "column_name",
        F.col("s_nullable").alias("source_nullable"),
        F.col("t_nullable").alias("target_nullable"),
        F.lit("not_null_mismatch").alias("finding"),
    )


def group_key_columns(keys: DataFrame) -> DataFrame:
    """One ordered, upper-cased column list per constraint (and referenced columns for
    foreign keys). Constraints are narrow, so collecting one list per constraint is bounded."""
    k = distinct_key_columns(keys)
    grouped = k.groupBy("db_side", "table_name", "constraint_type", "constraint_name").agg(
        F.array_sort(
            F.collect_list(F.struct("position", F.upper("column_name").alias("c"), F.upper("ref_column").alias("r")))
        ).alias("_parts"),
        F.max("ref_table").alias("_ref_table"),
    )
    is_fk = F.col("constraint_type") == "foreign_key"
    return grouped.select(
        "db_side",
        "table_name",
        "constraint_type",
        "constraint_name",
        F.transform("_parts", lambda x: x["c"]).alias("columns"),
        F.when(is_fk, F.col("_ref_table")).alias("ref_table"),
        F.when(is_fk, F.transform("_parts", lambda x: x["r"])).alias("ref_columns"),
    )


def _constraints(keys: DataFrame, kind: str, both: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    g = group_key_columns(keys).where(F.col("constraint_type") == kind)
    g = g.withColumn("table_name", F.upper("table_name"))
    if both is None:
        both = tables_on_both_sides(distinct_key_columns(keys))
    g = g.join(both, "table_name", "left_semi")
    return _side(g, SOURCE_SIDE), _side(g, TARGET_SIDE)


def _as_set(c: Column) -> Column:
    return F.array_sort(F.array_distinct(c))


def diff_indexes(keys: DataFrame, suffix: str = INDEX_SUFFIX, tables: DataFrame | None = None) -> DataFrame:
    """Match each Oracle index to the PostgreSQL index named like it plus ``suffix`` and
    compare their column sets, ignoring order and case."""
    s, t = _constraints(keys, "index", tables)
    s = s.select(F.col("table_name").alias("s_table"), F.upper("constraint_name").alias("s_name"),
                 F.col("columns").alias("source_columns"))
    t = t.select(F.col("table_name").alias("t_table"), F.upper("constraint_name").alias("t_name"),
                 F.col("columns").alias("target_columns"))
    j = s.join(
        t,
        (F.col("s_table") == F.col("t_table"))
        & (F.concat(F.col("s_name"), F.lit(suffix.upper())) == F.col("t_name")),
        "full_outer",
    ).select(
        F.coalesce("s_table", "t_table").alias("table_name"),
        "s_name", "t_name", "source_columns", "target_columns",
    )
    finding = (
        F.when(F.col("t_name").isNull(), F.lit(MISSING_IN_TARGET))
        .when(F.col("s_name").isNull(), F.lit(MISSING_IN_SOURCE))
        .when(_as_set(F.col("source_columns")) != _as_set(F.col("target_columns")), F.lit("column_mismatch"))
    )
    return (
        j.withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .select(
            "table_name",
            F.coalesce("s_name", "t_name").alias("index_name"),
            "finding",
            "source_columns",
            "target_columns",
        )
    )


def diff_foreign_keys(keys: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Foreign keys on one side only, or whose columns, referenced table or referenced
    columns differ. Values print lists joined by ',' in position order."""
    s, t = _constraints(keys, "foreign_key", tables)

    def side(df: DataFrame, p: str) -> DataFrame:
        return df.select(
            "table_name",
            F.upper("constraint_name").alias("constraint_name"),
            F.col("columns").alias(f"{p}_columns"),
            F.upper("ref_table").alias(f"{p}_ref_table"),
            F.col("ref_columns").alias(f"{p}_ref_columns"),
            F.lit(True).alias(f"{p}_present"),
        )

    j = side(s, "s").join(side(t, "t"), ["table_name", "constraint_name"], "full_outer")
    matched = F.col("s_present").isNotNull() & F.col("t_present").isNotNull()

    def item(name: str, cond: Column, sv: Column, tv: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("finding"), sv.alias("source_value"), tv.alias("target_value")))

    joined = F.array_join
    items = F.array(
        item(MISSING_IN_TARGET, F.col("t_present").isNull(), F.lit(None).cast("string"), F.lit(None).cast("string")),
        item(MISSING_IN_SOURCE, F.col("s_present").isNull(), F.lit(None).cast("string"), F.lit(None).cast("string")),
        item("columns_mismatch", matched & (_as_set(F.col("s_columns")) != _as_set(F.col("t_columns"))),
             joined("s_columns", ","), joined("t_columns", ",")),
        item("ref_table_mismatch", matched & ~F.col("s_ref_table").eqNullSafe(F.col("t_ref_table")),
             F.col("s_ref_table"), F.col("t_ref_table")),
        item("ref_columns_mismatch", matched & ~F.col("s_ref_columns").eqNullSafe(F.col("t_ref_columns")),
             joined("s_ref_columns", ","), joined("t_ref_columns", ",")),
    )
    return j.select("table_name", "constraint_name", F.inline(F.array_compact(items)))


def diff_primary_keys(keys: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Primary key lists compared in order: one side only, a length mismatch, or the
    first differing 1-based position."""
    s, t = _constraints(keys, "primary_key", tables)
    s = s.groupBy("table_name").agg(F.first("columns").alias("source_columns"))
    t = t.groupBy("table_name").agg(F.first("columns").alias("target_columns"))
    j = s.join(t, "table_name", "full_outer")
    sc, tc = F.col("source_columns"), F.col("target_columns")
    differ_at = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(sc), F.lit(1))),
        lambda i: F.element_at(sc, i) != F.element_at(tc, i),
    )
    finding = (
        F.when(tc.isNull(), F.lit(MISSING_IN_TARGET))
        .when(sc.isNull(), F.lit(MISSING_IN_SOURCE))
        .when(F.size(sc) != F.size(tc), F.lit("length_mismatch"))
        .when(F.size(differ_at) > 0, F.lit("position_mismatch"))
    )
    return (
        j.withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .select(
            "table_name",
            "finding",
            F.when(F.col("finding") == "position_mismatch", F.element_at(differ_at, 1)).cast("int").alias("position"),
            "source_columns",
            "target_columns",
        )
    )


def compare_schemas(columns: DataFrame, keys: DataFrame) -> DataFrame:
    """All findings: one-sided tables, then column, NOT NULL, index, foreign and primary key
    drift of tables on both sides of the column catalog, in one shape."""
    both = tables_on_both_sides(distinct_columns(columns))
    null = F.lit(None).cast("string")
    tables = one_sided_tables(columns).select(
        "table_name", F.lit("table").alias("kind"), null.alias("object_name"), "finding",
        null.alias("source_value"), null.alias("target_value"),
    )
    cols = diff_columns(columns).select(
        "table_name", F.lit("column").alias("kind"), F.col("column_name").alias("object_name"),
        "finding", "source_value", "target_value",
    )
    not_null = diff_not_null(columns).select(
        "table_name", F.lit("not_null").alias("kind"), F.col("column_name").alias("object_name"),
        "finding", F.col("source_nullable").cast("string").alias("source_value"),
        F.col("target_nullable").cast("string").alias("target_value"),
    )
    idx = diff_indexes(keys, tables=both).select(
        "table_name", F.lit("index").alias("kind"), F.col("index_name").alias("object_name"), "finding",
        F.array_join("source_columns", ",").alias("source_value"),
        F.array_join("target_columns", ",").alias("target_value"),
    )
    fks = diff_foreign_keys(keys).select(
        "table_name", F.lit("foreign_key").alias("kind"), F.col("constraint_name").alias("object_name"),
        "finding", "source_value", "target_value",
    )
    pks = diff_primary_keys(keys, both).select(
        "table_name", F.lit("primary_key").alias("kind"), null.alias("object_name"), "finding",
        F.array_join("source_columns", ",").alias("source_value"),
        F.array_join("target_columns", ",").alias("target_value"),
    )
    keyed = idx.unionByName(fks).unionByName(pks).join(both, "table_name", "left_semi")
    return tables.unionByName(cols).unionByName(not_null).unionByName(keyed)


def schema_verdict(columns: DataFrame, found: DataFrame) -> DataFrame:
    """OK or ERROR per upper-cased table of the column catalog, with its finding count."""
    tables = columns.select(F.upper("table_name").alias("table_name")).distinct()
    counts = found.groupBy("table_name").agg(F.count(F.lit(1)).alias("findings"))
    return tables.join(counts, "table_name", "left").select(
        "table_name",
        F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"),
        F.when(F.coalesce("findings", F.lit(0)) == 0, F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"),
    )


def copy_order(columns: DataFrame, keys: DataFrame, side: str = TARGET_SIDE) -> DataFrame:
    """In which step each table of ``side`` can be copied while its foreign keys are in force.

    ``copy_step`` is 1 for a table that refers to no other, else 1 more than that of the last
    table it refers to; it is null for tables on a cycle of references or that lead to one.
    ``refers_to`` lists the tables a table refers to itself.

    The longest way between every two tables is found by joining ways end to end, so their length
    doubles with each join. Only ways through a cycle get as long as there are tables.
    """
    tables = _side(columns, side).select(F.upper("table_name").alias("table_name")).distinct()
    n = tables.count()
    links = _side(keys, side).where("constraint_type = 'foreign_key'")
    links = links.select(F.upper("table_name").alias("table_name"), F.upper("ref_table").alias("to")).distinct()
    links = links.where("table_name <> to").join(tables, "table_name", "left_semi").join(tables.withColumnRenamed("table_name", "to"), "to", "left_semi")
    links = written(links.select("table_name", "to", F.lit(1).cast("long").alias("length")), "copy_order")
    ways, before = links, None
    while before != (before := tuple(ways.agg(F.count(F.lit(1)), F.sum("length")).first())):
        further = ways.select(F.col("table_name").alias("to"), F.col("to").alias("end"), F.col("length").alias("more"))
        joined = ways.join(further, "to").select("table_name", F.col("end").alias("to"), F.least(F.col("length") + F.col("more"), F.lit(n)).alias("length"))
        ways = written(ways.unionByName(joined).groupBy("table_name", "to").agg(F.max("length").alias("length")), "copy_order")
    steps = ways.groupBy("table_name").agg(F.max("length").alias("length"))
    own = links.groupBy("table_name").agg(F.array_sort(F.collect_list("to")).alias("refers_to"))
    length = F.coalesce("length", F.lit(0))
    return tables.join(steps, "table_name", "left").join(own, "table_name", "left").select(
        "table_name",
        F.when(length < n, length + 1).cast("int").alias("copy_step"),
        F.coalesce("refers_to", F.array().cast("array<string>")).alias("refers_to"),
    )
