from pyspark.sql import functions as F

from parity.operators import schema
from parity.plans import catalog

COLS = "db_side string, schema_name string, table_name string, column_name string, column_id int, data_type string, data_length bigint, data_precision bigint, data_scale bigint, nullable boolean"
KEYS = "db_side string, table_name string, constraint_type string, constraint_name string, column_name string, position int, ref_table string, ref_column string"


def test_type_map(spark):
    rows = [("NUMBER", 4, 0), ("NUMBER", 5, 0), ("NUMBER", 10, 0), ("NUMBER", 19, 0), ("NUMBER", 10, 2),
            ("NUMBER", None, None), ("NVARCHAR2", None, None), ("blob", None, None), ("TIMESTAMP(6) WITH TIME ZONE", None, None)]
    df = spark.createDataFrame(rows, "t string, p bigint, s bigint")
    got = [r[0] for r in df.select(schema.expected_postgres_type(F.col("t"), F.col("p"), F.col("s"))).collect()]
    assert got == ["smallint", "integer", "bigint", "numeric", "numeric", "numeric", "text", "bytea", "timestamp with time zone"]


def _catalogs(spark):
    cols = spark.createDataFrame([
        ("oracle", "S", "T1", "ID", 1, "NUMBER", 22, 9, 0, False),
        ("oracle", "S", "T1", "NAME", 2, "VARCHAR2", 40, None, None, True),
        ("oracle", "S", "T1", "GONE", 3, "DATE", 7, None, None, True),
        ("postgres", "s", "t1", "id", 1, "bigint", None, 64, 0, False),
        ("postgres", "s", "t1", "name", 2, "character varying", 50, None, None, False),
        ("postgres", "s", "t1", "extra", 3, "text", None, None, None, True),
        ("oracle", "S", "T2", "ID", 1, "NUMBER", 22, 9, 0, False),
        ("postgres", "s", "t2", "id", 1, "integer", None, 32, 0, False),
        ("oracle", "S", "ONLY_ORA", "ID", 1, "NUMBER", 22, 9, 0, False),
    ], COLS)
    keys = spark.createDataFrame([
        ("oracle", "T1", "index", "IX_A", "A", 1, None, None),
        ("oracle", "T1", "index", "IX_A", "B", 2, None, None),
        ("postgres", "t1", "index", "ix_a_idx", "b", 1, None, None),
        ("postgres", "t1", "index", "ix_a_idx", "a", 2, None, None),
        ("oracle", "T1", "primary_key", "PK_T1", "A", 1, None, None),
        ("oracle", "T1", "primary_key", "PK_T1", "B", 2, None, None),
        ("postgres", "t1", "primary_key", "t1_pkey", "b", 1, None, None),
        ("postgres", "t1", "primary_key", "t1_pkey", "a", 2, None, None),
        ("oracle", "T1", "foreign_key", "FK_1", "A", 1, "T2", "ID"),
        ("postgres", "t1", "foreign_key", "fk_1", "a", 1, "t3", "id"),
        ("oracle", "T2", "primary_key", "PK_T2", "ID", 1, None, None),
        ("postgres", "t2", "primary_key", "t2_pkey", "id", 1, None, None),
    ], KEYS)
    return cols, keys


def test_column_findings(spark):
    cols, _ = _catalogs(spark)
    got = sorted(tuple(r) for r in schema.diff_columns(cols).collect())
    assert got == [
        ("T1", "EXTRA", "missing_in_source", None, None),
        ("T1", "GONE", "missing_in_target", None, None),
        ("T1", "ID", "type_mismatch", "integer", "bigint"),
        ("T1", "NAME", "length_mismatch", "40", "50"),
    ]
    nn = [tuple(r) for r in schema.diff_not_null(cols).collect()]
    assert nn == [("T1", "NAME", True, False, "not_null_mismatch")]


def test_reordered_columns_match_as_index_but_not_as_key(spark):
    _, keys = _catalogs(spark)
    assert schema.diff_indexes(keys).count() == 0
    pk = [tuple(r) for r in schema.diff_primary_keys(keys).collect()]
    assert pk == [("T1", "position_mismatch", 1, ["A", "B"], ["B", "A"])]
    fk = sorted((r["finding"], r["source_value"], r["target_value"]) for r in schema.diff_foreign_keys(keys).collect())
    assert fk == [("ref_table_mismatch", "T2", "T3")]


def test_verdicts(spark):
    cols, keys = _catalogs(spark)
    found = schema.compare_schemas(cols, keys)
    verdict = {r["table_name"]: (r["findings"], r["status"]) for r in schema.schema_verdict(cols, found).collect()}
    assert verdict["T2"] == (0, "OK")
    assert verdict["ONLY_ORA"] == (1, "ERROR")
    assert verdict["T1"][1] == "ERROR"


def test_catalog_jobs_find_every_kind(spark, sf001):
    found = catalog.compare_schemas(spark, sf001)
    kinds = {r["kind"] for r in found.collect()}
    assert {"table", "column", "not_null", "primary_key"} <= kinds
    statuses = {r["status"] for r in catalog.schema_verdict(spark, sf001).collect()}
    assert statuses == {"OK", "ERROR"}


def test_keys_that_one_side_lacks_altogether_are_findings(spark):
    cols, keys = _catalogs(spark)
    both = schema.tables_on_both_sides(schema.distinct_columns(cols))
    one_sided = keys.where("NOT (db_side = 'postgres' AND table_name = 't1')")
    assert [tuple(r) for r in schema.diff_indexes(one_sided, tables=both).collect()] == [("T1", "IX_A", "missing_in_target", ["A", "B"], None)]
    assert [tuple(r) for r in schema.diff_primary_keys(one_sided, both).collect()] == [("T1", "missing_in_target", None, ["A", "B"], None)]
    found = schema.compare_schemas(cols, one_sided).where("kind IN ('index', 'primary_key')")
    assert sorted(tuple(r)[:4] for r in found.collect()) == [("T1", "index", "IX_A", "missing_in_target"), ("T1", "primary_key", None, "missing_in_target")]


def test_copy_order_follows_chains_and_finds_cycles(spark):
    names = [f"c{i}" for i in range(50)] + ["x", "y", "z", "own", "Free"]
    links = [(f"C{i}", f"c{i + 1}") for i in range(49)] + [("c0", "c30"), ("x", "y"), ("y", "X"), ("z", "x"), ("own", "own"), ("own", "gone"), ("own", None), ("y", "free")]
    cols = spark.createDataFrame([("postgres", "s", t, "id", 1, "bigint", None, None, None, False) for t in names] + [("oracle", "S", "GONE", "ID", 1, "NUMBER", 22, 9, 0, False)], COLS)
    keys = spark.createDataFrame([("postgres", a, "foreign_key", f"fk{i}", "c", 1, b, "id") for i, (a, b) in enumerate(links)], KEYS)
    found = {r["table_name"]: (r["copy_step"], r["refers_to"]) for r in schema.copy_order(cols, keys).collect()}
    assert len(found) == len(names) and [found[f"C{i}"][0] for i in range(50)] == list(range(50, 0, -1))
    assert found["C0"][1] == ["C1", "C30"] and found["Y"] == (None, ["FREE", "X"])
    assert (found["X"][0], found["Z"][0], found["OWN"], found["FREE"]) == (None, None, (1, []), (1, []))
    assert schema.copy_order(cols.limit(0), keys).count() == 0
