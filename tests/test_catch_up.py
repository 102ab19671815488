"""A stored table that follows its change log gives the same rows for every cut of the log."""

import base64
import json
import random

import duckdb
from pyspark.sql import functions as F
from parity.plans import streams
from parity.streaming.catch_up import KeyedStore, catch_up

RECORD = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz, msg_key string, msg_value string"


def _number(x):
    if isinstance(x, dict):
        return int.from_bytes(base64.b64decode(x["value"]), "big", signed=True) // 10 ** x["scale"]
    return int(x)


def _replayed(rows, events):
    """The rule, record by record: item_id and maker of every row, and its name."""
    seen = set()
    for _, key, value in sorted((e for e in events if e[2] is not None), key=lambda e: e[0]):
        if (key, value) in seen:
            continue
        seen.add((key, value))
        try:
            env = json.loads(value)
            env = env["payload"] if isinstance(env.get("payload"), dict) else env
            op, image = env["op"], env.get("after") or env.get("before")
        except (ValueError, KeyError, AttributeError):
            continue
        item = _number({k.upper(): v for k, v in image.items()}["ID"])
        if op == "d":
            rows = [r for r in rows if r[0] != item]
        elif op in ("c", "r", "u"):
            name = image.get("ITEM_NAME")
            found = [r for r in rows if r[0] == item]
            rows = [(*r[:2], name) if r[0] == item else r for r in rows] + ([] if found else [(item, None, name)])
    return sorted(rows, key=str)


def test_a_batch_rewrites_only_its_buckets(spark, scratch):
    store = KeyedStore(spark, scratch, "item_id", buckets=16)
    store.start(spark.range(100).select(F.col("id").alias("item_id"), F.lit("x").alias("item_name")))
    change = spark.createDataFrame([(7, 1, "u", ("new",))], "key long, kafka_offset long, op string, row struct<item_name string>")
    catch_up(store, change, 0)
    assert spark.read.parquet(f"{scratch}/commits").where("batch = 0").count() == 1
    assert spark.read.parquet(f"{scratch}/rows/batch=0").count() < 30
    assert store.table().count() == 100 and store.table().where("item_name = 'new'").collect()[0]["item_id"] == 7


def test_stock_table_catches_up(spark, data_root):
    for folder in ("sf0.01", "odd"):
        found = streams.cdc_catch_up(spark, f"{data_root}/{folder}")
        con = duckdb.connect()
        rows = con.sql(f"select item_id, maker, item_name from '{data_root}/{folder}/stock_src.parquet'").fetchall()
        events = con.sql(f"select kafka_offset, msg_key, msg_value from '{data_root}/{folder}/change_events.parquet' where topic = 'ora.SHOP.STOCK_ITEM'").fetchall()
        got = sorted(map(tuple, found.select("item_id", "maker", "item_name").collect()), key=str)
        assert got == _replayed(rows, events)
        again = streams.cdc_catch_up(spark, f"{data_root}/{folder}")
        assert sorted(map(tuple, again.select("item_id", "maker", "item_name").collect()), key=str) == got
