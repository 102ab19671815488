import datetime as dt
import time

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.equality import values_equal
from parity.functions.text import shortest_float_text, trim_ws
from parity.operators import diff
from parity.plans import stock
from parity.plans.oracles import reference_sql

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("s", T.StringType()),
        T.StructField("d", T.DoubleType()),
        T.StructField("f", T.FloatType()),
        T.StructField("t", T.TimestampType()),
        T.StructField("b", T.BinaryType()),
    ]
)
T0 = dt.datetime(2026, 3, 5, 10, 11, 12, 345678, tzinfo=dt.timezone.utc)


def _eq(spark, a, b, dtype):
    df = spark.createDataFrame([(a, b)], T.StructType([T.StructField("a", dtype), T.StructField("b", dtype)]))
    return df.select(values_equal(F.col("a"), F.col("b"), dtype, dtype).alias("e")).first()["e"]


@pytest.mark.parametrize(
    "a,b,dtype,expected",
    [
        ("a ", "a", T.StringType(), True),
        ("\ta　", "a", T.StringType(), True),
        (None, None, T.StringType(), True),
        (None, "", T.StringType(), False),
        (None, "NULL", T.StringType(), False),
        ("A", "a", T.StringType(), False),
        (1.0, 1.0 + 5e-10, T.DoubleType(), True),
        (1.0, 1.01, T.DoubleType(), False),
        (float("nan"), 1.0, T.DoubleType(), False),
        (float("nan"), float("nan"), T.DoubleType(), True),
        (0.5, 0.5 + 2e-7, T.FloatType(), True),
        (T0, T0 + dt.timedelta(microseconds=1), T.TimestampType(), False),
        (T0, T0, T.TimestampType(), True),
        (b"\x01\x02", b"\x01\x02", T.BinaryType(), True),
        (b"\x01\x02", b"\x01", T.BinaryType(), False),
    ],
)
def test_type_aware_equality(spark, a, b, dtype, expected):
    assert _eq(spark, a, b, dtype) is expected


def test_trim_removes_unicode_space(spark):
    df = spark.createDataFrame([(" \t x y　\n",)], "s string")
    assert df.select(trim_ws(F.col("s"))).first()[0] == "x y"


def test_trim_takes_linear_time(spark):
    inner = "x" + " " * 1_000_000 + "y"
    df = spark.createDataFrame([(f"  {inner} \n",), ("   ",), ("a\n",), ("a\n\u0085",), ("",)], "s string")
    start = time.monotonic()
    assert [r[0] for r in df.select(trim_ws(F.col("s"))).collect()] == [inner, "", "a", "a", ""]
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("v", [0.0002, 1e7, 12345678.9, 1e-5, 1.5e-10, 123.0, 0.520322, -0.0003, 1e16, 0.1, 1e-4, 1e300, -2.5e-120])
def test_shortest_float_text_matches_repr(spark, v):
    df = spark.createDataFrame([(v,)], "d double")
    assert df.select(shortest_float_text(F.col("d"))).first()[0] == repr(v)


def _table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_keyed_diff_statuses(spark):
    src = _table(spark, [
        ("1", "a", 1.0, 0.5, T0, b"x"),
        ("2", "b", 2.0, 0.5, T0, b"x"),
        ("3", "c", 3.0, 0.5, T0, b"x"),
        ("4", "d", 4.0, 0.5, T0, b"x"),
        (" 5", "e", float("nan"), None, None, None),
    ])
    dst = _table(spark, [
        ("1 ", "a  ", 1.0 + 1e-10, 0.5, T0, b"x"),           # equal after trimming
        ("2", "b", 2.0, 0.5, T0 + dt.timedelta(microseconds=1), b"x"),  # time differs
        ("4", "d", 4.0, 0.5, T0, b"x"),
        ("4", "d", 4.0, 0.5, T0, b"x"),                         # repeated key
        ("5", "e", float("nan"), None, None, None),
        ("9", "z", 9.0, 0.5, T0, b"x"),
    ])
    got = {r["k"]: (r["status"], r["diff_fields"], r["n_source"], r["n_target"])
           for r in diff.diff_tables(src, dst, ["k"]).collect()}
    assert got == {
        "2": ("changed", ["t"], 1, 1),
        "3": ("missing_in_target", [], 1, 0),
        "4": ("duplicate_key", [], 1, 2),
        "9": ("missing_in_source", [], 0, 1),
    }


def test_table_diffed_with_itself_is_empty(spark, odd):
    src = spark.read.parquet(f"{odd}/stock_src.parquet")
    assert diff.diff_tables(src, src, ["jan_code"]).count() == 0
    dst = spark.read.parquet(f"{odd}/stock_dst.parquet")
    found = diff.diff_tables(dst, dst, ["jan_code"])
    assert set(r["status"] for r in found.collect()) <= {"duplicate_key"}


def test_diff_needs_a_key(spark):
    df = _table(spark, [("1", "a", 1.0, 0.5, T0, b"x")])
    with pytest.raises(ValueError):
        diff.diff_tables(df, df, [])


def test_cells_carry_both_real_values(spark):
    src = _table(spark, [("1", "a", 1.0, 0.5, T0, b"\x0a")])
    dst = _table(spark, [("1", "b", 1.0, 0.5, T0, b"\x0b")])
    cells = {r["column_name"]: (r["source_value"], r["target_value"])
             for r in diff.diff_cells(src, dst, ["k"]).collect()}
    assert cells == {"s": ("a", "b"), "b": ("0a", "0b")}


def test_select_compared_matches_names_without_case(spark):
    a = spark.createDataFrame([(1, 2, 3, 4)], "ID int, Name int, NOTE int, extra int")
    b = spark.createDataFrame([(1, 2, 3)], "id int, name int, note int")
    chosen = diff.select_compared(a, b, ["id"], ignore=["note"])
    assert [(c.name, c.is_key) for c in chosen] == [("ID", True), ("Name", False)]
    assert [c.name for c in diff.select_compared(a, b, ["id"], compare=["NAME", "extra"])] == ["ID", "Name"]


def test_multiset_diff(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "x int, y string")
    right = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "x int, y string")
    got = sorted(tuple(r) for r in diff.diff_results(left, right).collect())
    assert got == [("left_only", 1, "a", 1), ("left_only", 3, "c", 1), ("right_only", 2, None, 1), ("right_only", 4, "d", 1)]
    assert diff.diff_results(left, left).count() == 0


def test_duplicate_keys_compare_untrimmed(spark):
    df = spark.createDataFrame(
        [("1", "a"), ("1 ", "a"), ("2", "b "), ("2", "b"), ("3", None), ("3", None)], "k string, v string"
    )
    got = {r["k"]: (r["n"], r["identical"]) for r in diff.duplicate_keys(df, ["k"]).collect()}
    # ("1", "a") and ("1 ", "a") differ in the untrimmed key column.
    assert got == {"1": (2, False), "2": (2, False), "3": (2, True)}


def _duck(data_dir):
    con = duckdb.connect()
    for t in ("stock_src", "stock_dst"):
        con.execute(f"create view {t} as select * from '{data_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_diff_tables_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sorted((r["jan_code"], r["status"], tuple(r["diff_fields"]), r["n_source"], r["n_target"])
                 for r in stock.diff_tables(spark, data_dir).collect())
    rows = _duck(data_dir).execute(reference_sql()["diff_tables"]).fetchall()
    want = sorted((r[0], r[1], tuple(r[2]), r[3], r[4]) for r in rows)
    assert got == want


def test_summary_and_verdict_agree_with_diff(spark, sf001):
    found = stock.diff_tables(spark, sf001).collect()
    summary = stock.diff_summary(spark, sf001).first()
    assert summary["differing_keys"] == len(found)
    assert summary["source_rows"] == spark.read.parquet(f"{sf001}/stock_src.parquet").count()
    verdict = stock.reconcile_tables(spark, sf001).first()
    by_status = {}
    for r in found:
        by_status[r["status"]] = by_status.get(r["status"], 0) + 1
    for s in ("missing_in_target", "missing_in_source", "changed", "duplicate_key"):
        assert verdict[s] == by_status.get(s, 0)
    assert verdict["identical"] is False


def test_flag_unequal_agrees_with_diff_fields(spark, sf001):
    flags = stock.flag_unequal(spark, sf001)
    unequal = {(r["jan_code"], r["column_name"]) for r in flags.where(~F.col("equal")).collect()}
    changed = {(r["jan_code"], c) for r in stock.diff_tables(spark, sf001).collect()
               if r["status"] == "changed" for c in r["diff_fields"]}
    assert unequal == changed


def test_missing_rows_are_source_rows_without_target_key(spark, sf001):
    missing = {r["jan_code"] for r in stock.missing_rows(spark, sf001).collect()}
    expected = {r["jan_code"] for r in stock.diff_tables(spark, sf001).collect()
                if r["status"] == "missing_in_target"}
    assert missing == expected


def test_select_compared_job_matches_schema(spark, sf001):
    import pyarrow.parquet as pq

    src = pq.read_schema(f"{sf001}/stock_src.parquet").names
    dst = {n.lower() for n in pq.read_schema(f"{sf001}/stock_dst.parquet").names}
    ignored = {"note", "attrs"}
    others = [c for c in src if c != "jan_code" and c.lower() not in ignored and c.lower() in dst]
    want = [(1, "jan_code", True)] + [(i, c, False) for i, c in enumerate(others, start=2)]
    got = [tuple(r) for r in stock.select_compared(spark, sf001).orderBy("position").collect()]
    assert got == want
