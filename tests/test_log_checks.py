"""Checks of the change log and timelines against plain replays and small made-up rows."""

import datetime as dt
import json
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from parity.operators import cdc, log_checks
from parity.operators.workloads import tables_used
from parity.plans import statements, streams
from parity.streaming.catch_up import KeyedStore
from parity.streaming.timelines import extend_timelines


def test_lateness_is_judged_against_strictly_earlier_arrivals(spark):
    minute = 60_000_000
    # topic, arrival in microseconds, time of the change in ms, expected lateness
    rows = [("a", 0, 50, 0), ("a", 0, 10, 0), ("a", 1, 20, 30), ("a", minute, 49, 1), ("a", 3 * minute, 60, 0),
            ("a", 3 * minute, 55, 0), ("a", 3 * minute + 1, 58, 2), ("b", 5, 1, 0)]
    found = log_checks.with_lateness(spark.createDataFrame(rows, "topic string, at long, ms long, want long"), "topic", "at", "ms")
    assert found.count() == len(rows) and found.where("late_ms <> want").count() == 0
    many = spark.range(200).select(F.lit("a").alias("topic"), F.when(F.col("id") < 2, F.col("id") + 5).otherwise(0).alias("late_ms"))
    assert log_checks.lateness_profile(many, ["topic"]).collect()[0].asDict() == {
        "topic": "a", "records": 200, "late_records": 2, "p99_late_ms": 0, "max_late_ms": 6}


def test_lost_changes_follow_log_positions(spark):
    def event(offset, position, op, before, after, key="k"):
        value = {"op": op, "before": before, "after": after, "source": {"scn": position and str(position)}, "n": offset}
        return ("t", 0, offset, dt.datetime(2026, 3, 1), key, json.dumps(value))

    # Made-up changes; offsets 1 and 2 arrive in the wrong order, which is no loss.
    log = [event(0, 10, "c", None, {"v": 1}), event(1, 30, "u", {"v": 2, "w": None}, {"v": 3}), event(2, 20, "u", {"v": 1}, {"v": 2}),
           event(3, 40, "u", {"v": 9, "w": 1}, {"v": 4}), event(4, 50, "c", None, {"v": 5}), event(5, 60, "d", {"v": 0}, None),
           event(6, 70, "u", {"v": 5}, {"v": 6}), event(7, 80, "r", None, {"v": 7}), event(8, 90, "u", None, {"v": 8}),
           event(9, None, "d", None, None), event(10, 5, "d", None, None, "other")]
    events = spark.createDataFrame(log, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz, msg_key string, msg_value string")
    found = log_checks.lost_changes(cdc.decoded_records(events)).orderBy("kafka_offset").collect()
    assert [(r["kafka_offset"], r["finding"], r["fields"]) for r in found] == [
        (3, "lost_change", ["v", "w"]), (4, "lost_delete", []), (6, "lost_insert", [])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orphans_equal_a_replay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stock = {r[0] for r in streams.cdc_catch_up(spark, data_dir).select("item_id").collect()}
    decoded = cdc.decoded_records(spark.read.parquet(f"{data_dir}/change_events.parquet"))
    shown = decoded.withColumns({"before": F.transform_values("before_v", lambda k, v: cdc.plain_value_text(v)),
                                 "after": F.transform_values("after_v", lambda k, v: cdc.plain_value_text(v))})
    history, deleted = {}, {}
    for r in shown.where("topic like 'ora.%'").orderBy("kafka_offset").collect():
        image = (r["before"] if r["op"] == "d" else r["after"]) or {}
        if r["topic"].endswith("STOCK_ITEM") and r["op"] == "d":
            deleted[int(image["ID"])] = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["source_ts_ms"])
        elif r["topic"].endswith("PRICE_HISTORY") and image.get("HIST_ID"):
            history[int(image["HIST_ID"])] = None if r["op"] == "d" else image.get("ITEM_ID")
    want = {(h, int(i), deleted.get(int(i))) for h, i in history.items() if i is not None and int(i) not in stock}
    found = [tuple(r) for r in streams.find_orphans(spark, data_dir).collect()]
    assert len(found) == len(want) and set(found) == want


def test_tables_used(spark):
    cases = {
        "SELECT a FROM SHOP.Item i join \"shop\".\"Tag\" t ON x = 'from no.where' WHERE y IN (SELECT 1 FROM item)": ["item", "tag"],
        "insert into a$b#1 select * from (select 1)": ["a$b#1"],
        "UPDATE t SET x = 'it''s from z' WHERE update_from = 1": ["t"],
        "TRUNCATE TABLE a.b": ["b"],
        "truncate c": ["c"],
        "SELECT 'open from x": [],
        "SELECT from_date FROM\n_t FOR UPDATE": ["_t"],
    }
    found = spark.createDataFrame([(s,) for s in cases], "s string").select("s", tables_used(F.col("s"))).collect()
    assert {s: sorted(names) for s, names in found} == cases


def test_workloads_count_every_statement(spark, sf001):
    found = statements.compare_workloads(spark, sf001)
    per_side = found.agg(F.sum("oracle_calls"), F.sum("postgres_calls")).collect()[0]
    want = Counter()
    for side, rows in (("o", statements.audit_sql_monitor_batch(spark, sf001)), ("p", statements.pg_sql_monitor_batch(spark, sf001))):
        for (sql,) in rows.select("sql_text").collect():
            code = re.sub(r"'[^']*'", "''", sql)
            names = re.findall(r"(?i)\b(?:from|join|into)\s+([\w$#.\"]+)", code) + re.findall(r"(?i)^(?:update|truncate(?: table)?)\s+([\w$#.\"]+)", code)
            want[side] += len({n.split(".")[-1].strip('"').lower() for n in names})
    assert tuple(per_side) == (want["o"], want["p"]) and min(per_side) > 0
    assert found.count() == found.select("day", "table_name", "verb").distinct().count()


def test_timelines_are_the_same_for_every_cut(spark, scratch):
    rows = [(f"c{i % 3}", i * 7 % 50, i) for i in range(120)] + [(None, 1, 1)]
    frame = "client string, at long, n long"
    want = {c: sorted({r[1:] for r in rows if r[0] == c}, reverse=True)[:5] for c in ("c0", "c1", "c2", None)}
    for name, cuts in (("one", [0, 121]), ("many", [0, 10, 11, 70, 121])):
        store = KeyedStore(spark, f"{scratch}/{name}", "client", buckets=4)
        for batch, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(2):  # each batch is replayed, and repeats some earlier rows
                extend_timelines(store, spark.createDataFrame(rows[max(0, a - 5):b], frame), batch, ["at", "n"], n=5)
        found = {}
        for r in store.read().orderBy("rank").collect():
            found.setdefault(r["client"], []).append((r["at"], r["n"]))
            assert r["rank"] == len(found[r["client"]])
        assert found == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_client_timelines_hold_the_newest_statements(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    postgres = statements.pg_sql_monitor_batch(spark, data_dir).select("host", "ts", "file_name", "line_no", "sql_text").toPandas()
    oracle = statements.audit_sql_monitor_batch(spark, data_dir).select(F.lower("userhost").alias("host"), "seq", F.expr("ts - interval 7 hours").alias("ts"), "sql_text").toPandas()
    con = duckdb.connect()
    want = con.sql("""
        select 'postgresql', host, row_number() over (partition by host order by ts desc, file_name desc, line_no desc) as n, ts, sql_text from postgres where host <> '' and sql_text <> '' qualify n <= 100
        union all
        select 'oracle', host, row_number() over (partition by host order by seq desc) as n, ts, sql_text from oracle where host <> '' and sql_text <> '' qualify n <= 100
    """).fetchall()
    for _ in range(2):  # the second run finds nothing new
        found = [tuple(r) for r in streams.client_timelines(spark, data_dir).collect()]
        assert sorted(found) == sorted(want)
