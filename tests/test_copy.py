import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.encoding import repair_text
from parity.functions.fingerprint import key_hex, row_hash
from parity.operators import copy as copy_ops
from parity.operators import slices
from parity.operators.paging import page_rows
from parity.plans import stock
from parity.sinks import csv as csv_sink


def test_ten_rows_in_four_slices(spark):
    df = spark.range(10).select(F.format_string("k%02d", "id").alias("k"))
    sizes = [r["rows"] for r in slices.balanced_slices(df, "k", 4).collect()]
    assert sizes == [3, 3, 3, 1]
    tagged = slices.assign_slices(df, "k", 4).orderBy("row_no").collect()
    assert [r["row_no"] for r in tagged] == list(range(1, 11))
    assert [r["slice_no"] for r in tagged] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4]


def test_slices_are_disjoint_and_complete(spark, sf001):
    src = spark.read.parquet(f"{sf001}/stock_src.parquet")
    bounds = stock.scan_balanced(spark, sf001).collect()
    assert sum(r["rows"] for r in bounds) == src.count()
    for a, b in zip(bounds, bounds[1:]):
        assert a["last_key"] < b["first_key"]
    preds = slices.slice_predicates([(r["first_key"], r["last_key"]) for r in bounds], "jan_code")
    assert sum(src.where(p).count() for p in preds) == src.count()


def test_slice_conditions_accept_every_text(spark):
    # Made-up keys with quotes and backslashes.
    keys = ["", "a'b", "a\\", "a\\'", "b", "c", "日本", "zz"]
    df = spark.createDataFrame([(k,) for k in keys[1:-1]], "k string")
    bounds = [(r["first_key"], r["last_key"]) for r in slices.balanced_slices(df, "k", 3).collect()]
    reads = slices.read_slices(spark.createDataFrame([(k,) for k in keys], "k string"), slices.slice_predicates(bounds, "k", backslash_escapes=True))
    assert sorted(r["k"] for r in reads.collect()) == sorted(keys)


def test_slice_reads_equal_balanced_scan(spark, sf001):
    reads = {r["slice_no"]: r["rows"] for r in stock.slice_reads(spark, sf001).collect()}
    assert reads == {r["slice_no"]: r["rows"] for r in stock.scan_balanced(spark, sf001).collect()}


def test_ranks_are_gapless_with_unused_columns(spark, scratch):
    path = os.path.join(scratch, "wide")
    spark.range(300_000).select(F.hash("id").alias("k"), "id", F.sha2(F.col("id").cast("string"), 256).alias("extra")).write.parquet(path)
    ranked = slices.rank_by_order(spark.read.parquet(path), ["k", "id"], "n", partitions=16)
    assert tuple(ranked.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()) == (1, 300_000, 300_000)


def test_times_print_alike_in_every_session_zone(spark):
    from parity.functions.text import cut_to_second, ntz_to_micros, timestamp_text
    from parity.operators.pglog import log_time_utc

    # New York skips 02:30 on this day.
    df = spark.sql("select timestamp_ntz'2026-03-08 02:30:00.120000' t, '2026-03-08 02:30:00.12 +00' s")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(timestamp_text(F.col("t"), T.TimestampNTZType()), cut_to_second(F.col("t")), log_time_utc(F.col("s")), ntz_to_micros(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("2026-03-08 02:30:00.120000", dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 2, 30, 0, 120000), 1_772_937_000_120_000)


def test_key_ranges_keep_null_keys(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 10, 11, None, None]], "k bigint")
    got = [tuple(r) for r in slices.key_range_profile(df, "k", 3).orderBy(F.col("range_no").asc_nulls_last()).collect()]
    assert got == [(1, 1, 3, 3), (2, 4, 6, 0), (3, 7, 11, 2), (None, None, None, 2)]


def test_approx_bounds_cover_rows(spark, sf001):
    dst = spark.read.parquet(f"{sf001}/stock_dst.parquet")
    rows = stock.approx_slice_bounds(spark, sf001).orderBy("slice_no").collect()
    n = dst.count()
    assert sum(r["rows"] for r in rows) == n and len(rows) == 10
    assert rows[0]["lo"] is None and rows[-1]["hi"] is None
    for a, b in zip(rows, rows[1:]):
        assert a["hi"] == b["lo"]
    assert all(abs(r["rows"] - n / 10) <= 0.01 * n + 2 for r in rows)


def test_page_rows_numbering(spark):
    df = spark.createDataFrame([(k,) for k in [5, 3, None, 1, 4, 2]], "k int")
    got = [(r["row_no"], r["k"]) for r in page_rows(df, ["k"], 2, 2).collect()]
    assert got == [(3, 2), (4, 3)]


def test_repair_encoding(spark):
    # Made up for the test: two Shift-JIS characters, valid UTF-8, NULL and a cut-off byte pair.
    raw = [bytes([0x82, 0xA0]), bytes([0x87, 0x40]), "ok ü".encode(), None, b"a\x81"]
    df = spark.createDataFrame([(b,) for b in raw], "b binary")
    got = [r[0] for r in df.select(repair_text(F.col("b"))).collect()]
    assert got == ["あ", "①", "ok ü", None, "a\ufffd"]


def test_fold_columns(spark):
    df = spark.createDataFrame([(1, 2)], "ab_c int, `Ünï` int")
    assert copy_ops.fold_columns(df, "upper").columns == ["AB_C", "ÜNï"]
    with pytest.raises(ValueError):
        copy_ops.fold_columns(df, "title")


def test_append_with_rejects_law(spark, sf001, scratch):
    src = spark.read.parquet(f"{sf001}/stock_src.parquet")
    store = copy_ops.TableStore("target", scratch)
    counts = copy_ops.append_with_rejects(src, stock.stock_target_rules(), ["jan_code"], store, "t", "t_rejects")
    written = spark.read.parquet(store.path("t")).count()
    rejected = spark.read.parquet(store.path("t_rejects"))
    assert written == counts["copied_rows"]
    assert written + rejected.select("jan_code").distinct().count() == src.count()
    assert set(r["reason"] for r in rejected.collect()) <= {"too_long", "bad_format"}


def test_copy_refuses_wrong_database_and_reruns_replace(spark, sf001, scratch):
    store = copy_ops.TableStore("target", scratch)
    def read(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    with pytest.raises(ValueError):
        copy_ops.copy_tables(spark, read, [copy_ops.CopyMapping("stock_src", "stock_item")], store, "other")
    mappings = [copy_ops.CopyMapping("stock_src", "stock_item"), copy_ops.CopyMapping("no_such_table", "x")]
    for _ in range(2):
        summary = {r["source_table"]: r for r in copy_ops.copy_tables(spark, read, mappings, store, "target").collect()}
    assert summary["no_such_table"]["status"] == "failed"
    ok = summary["stock_src"]
    assert ok["status"] == "success" and ok["copied_rows"] == ok["source_rows"]
    assert spark.read.parquet(store.path("stock_item")).count() == ok["source_rows"]


def test_copy_csv_round_trip(spark, scratch):
    schema = T.StructType([
        T.StructField("k", T.StringType()), T.StructField("t", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()), T.StructField("b", T.BinaryType()),
        T.StructField("d", T.DecimalType(12, 2)),
    ])
    rows = [
        ("1", 'say "hi", then\nleave', dt.datetime(2026, 3, 5, 10, 11, 12, 5), b"\x00\xff", None),
        ("2", "", None, None, 1.5),
        ("3", None, dt.datetime(2026, 3, 5), b"", -3),
    ]
    from decimal import Decimal

    rows = [(a, b, c, d, None if e is None else Decimal(str(e))) for a, b, c, d, e in rows]
    df = spark.createDataFrame(rows, schema)
    lines = {r["k"]: r["line"] for r in df.select("k", csv_sink.copy_line(df).alias("line")).collect()}
    assert lines["2"] == '2,,\\N,\\N,1.50'
    assert lines["1"].startswith('1,"say ""hi"", then\nleave",2026-03-05 10:11:12.000005,\\x00ff,')
    path = os.path.join(scratch, "out")
    csv_sink.write_copy_csv(df, path)
    back = spark.read.options(header="true", nullValue="\\N", escape='"', multiLine="true").schema(
        "k string, t string, ts string, b string, d string").csv(path)
    got = {r["k"]: tuple(r) for r in back.collect()}
    assert got["1"][1] == 'say "hi", then\nleave' and got["1"][2] == "2026-03-05 10:11:12.000005"
    assert got["2"][1] == "" and got["2"][2] is None
    assert got["3"][1] is None and got["3"][3] == "\\x"


def test_export_times_drop_trailing_zeros(spark, scratch):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 5, 10, 11, 12, 500000),), (dt.datetime(2026, 3, 5, 10, 11, 0),)], "ts timestamp_ntz")
    got = [r[0] for r in csv_sink.export_result_csv(df, os.path.join(scratch, "e")).collect()]
    assert got == ["2026-03-05 10:11:12.5", "2026-03-05 10:11:00"]


def test_fingerprints_and_keys(spark):
    df = spark.createDataFrame([(" a ", 1, None), ("a", 1, None)], "k string, n int, s string")
    hashes = [r[0] for r in df.select(row_hash(df, ["k", "n", "s"])).collect()]
    assert hashes[0] == hashes[1]
    keys = [r[0] for r in df.select(key_hex(df, ["k", "s"])).collect()]
    assert keys[0] == keys[1] == "a|\\N".encode().hex()


def test_reconcile_counts_filter(spark, sf001):
    r = stock.reconcile_counts(spark, sf001).first()
    src = spark.read.parquet(f"{sf001}/stock_src.parquet")
    assert r["source_count"] == src.where("is_active = true").count()
    blank = stock.reconcile_counts(spark, sf001, where=" ").first()
    assert blank["source_count"] == src.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_encoding_equals_python(spark, data_root, folder):
    def repaired(raw):
        if raw is None:
            return None
        try:
            return bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            return bytes(raw).decode("cp932", errors="replace")

    data_dir = f"{data_root}/{folder}"
    src = spark.read.parquet(f"{data_dir}/stock_src.parquet").select("jan_code", "name_raw").collect()
    got = {r["jan_code"]: r["name_text"] for r in stock.repair_encoding(spark, data_dir).collect()}
    assert got == {r["jan_code"]: repaired(r["name_raw"]) for r in src}


def test_rejects_equal_python_rules(spark, sf001):
    import re

    want = set()
    for r in spark.read.parquet(f"{sf001}/stock_src.parquet").collect():
        if r["jan_code"] is None or not re.fullmatch(r"[0-9]{13}", r["jan_code"]):
            want.add((r["jan_code"], "jan_code", "bad_format"))
        for col, n in (("item_name", 200), ("maker", 40), ("note", 4000)):
            if r[col] is not None and len(r[col]) > n:
                want.add((r["jan_code"], col, "too_long"))
        if r["price"] is not None and abs(r["price"]) >= 10**10:
            want.add((r["jan_code"], "price", "too_long"))
    got = {tuple(r) for r in stock.append_with_rejects(spark, sf001).collect()}
    assert got == want
