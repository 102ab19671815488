"""Repairs, ranges to copy again, the diff by digests and the CSV round trip."""

import random

import pytest

from parity.operators.diff import diff_results, diff_tables
from parity.operators.digests import diff_by_digests
from parity.operators.repair import apply_repair, recopy_ranges, repair_actions
from parity.plans import stock
from parity.sinks.csv import write_copy_files
from parity.sources.csv_records import read_copy_csv, read_records

ROW = "k string, name string, x double"


def test_repair_changes_only_what_differs(spark):
    src = spark.createDataFrame([("a", "1", 1.0), ("b", "2", 2.0), ("c", "3", 3.0), ("d", "4", 4.0), ("e", "", None)], ROW)
    dst = spark.createDataFrame([("a", " 1", 1.0 + 1e-12), ("b", "x", 2.0), ("c", "3", 3.0), ("c", "3", 3.0), ("a ", "1", 1.0), ("z", None, None), ("z", None, None), (None, "0", 0.0)], ROW)
    actions = repair_actions(src, dst, "k").persist()
    assert sorted(map(tuple, actions.collect()), key=str) == [("a ", "removed"), ("b", "updated"), ("c", "deduplicated"), ("d", "inserted"), ("e", "inserted"), ("z", "removed"), (None, "removed")]
    repaired, removed = apply_repair(src, dst, "k", actions)
    assert {tuple(r) for r in repaired.collect()} == {("a", " 1", 1.0 + 1e-12, "kept"), ("b", "2", 2.0, "updated"), ("c", "3", 3.0, "deduplicated"), ("d", "4", 4.0, "inserted"), ("e", "", None, "inserted")}
    assert repaired.count() == 5 and removed.count() == 4
    assert repair_actions(src, repaired.drop("action"), "k").count() == 0
    assert sorted(map(tuple, recopy_ranges(src, actions, "k").collect())) == [("b", "e", 4)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_repair_and_ranges(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    src = spark.read.parquet(f"{data_dir}/stock_src.parquet")
    repaired = stock.repair_target(spark, data_dir)
    assert repaired.count() == src.count() and diff_tables(src, repaired.drop("action"), ["jan_code"]).count() == 0
    again = {r["jan_code"] for r in repaired.where("action <> 'kept'").collect()}
    expected, run = [], []
    for key in [*sorted(r["jan_code"] for r in src.collect()), None]:
        if key in again:
            run.append(key)
        elif run:
            expected.append((run[0], run[-1], len(run)))
            run = []
    assert sorted(map(tuple, stock.recopy_ranges(spark, data_dir).collect())) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_digests_find_what_the_diff_finds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert sorted(map(tuple, stock.diff_by_digests(spark, data_dir).collect())) == sorted(map(tuple, stock.diff_tables(spark, data_dir).collect()))


def test_digests_tell_nulls_apart(spark):
    a = spark.createDataFrame([("k", "x", None), ("l", "y", None)], "k string, a string, b string")
    b = spark.createDataFrame([("k", None, "x"), ("l ", "y", None)], "k string, a string, b string")
    assert [tuple(r)[:3] for r in diff_by_digests(a, b, ["k"]).collect()] == [("k", "changed", ["a", "b"])]


def test_csv_keeps_every_value(spark, scratch):
    rng = random.Random(1)
    scraps = ["a", ",", '"', "\n", "\r", "\\N", "\\", " ", "", "é", '""', "'", "\t", "x" * 50]  # made-up text that is hard to tell from CSV's own marks
    rows = [(i, rng.choice([None, "\\N", "", "".join(rng.choices(scraps, k=rng.randint(0, 12)))]), rng.choice([None, b"", b"\x00\n"]), rng.choice([None, 0.1, float("nan"), -0.0, 1e300])) for i in range(2000)]
    table = spark.createDataFrame(rows, 'id long, `a "text"` string, b binary, x double')
    write_copy_files(table.repartition(3), f"{scratch}/whole")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # many parts, whose ends fall into quoted fields
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        back = read_copy_csv(spark, f"{scratch}/whole", table.schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
        assert diff_results(table, back).isEmpty()
        write_copy_files(table, f"{scratch}/shards", files=7, header=False)
        sizes = [r["count"] for r in read_records(spark, f"{scratch}/shards", header=False).groupBy("file").count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(sizes) == [285, 285, 286, 286, 286, 286, 286]


def test_shards_hold_every_row(spark, sf001):
    found = {r["file_no"]: r["rows"] for r in stock.write_csv_shards(spark, sf001).collect()}
    n = spark.read.parquet(f"{sf001}/stock_dst.parquet").count()
    assert found == {k: n // 10 + (k < n % 10) for k in range(10)}
