import base64
import json
from decimal import Decimal

from pyspark.sql import functions as F

from parity.operators import cdc
from parity.plans import changes

EVENT_COLS = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz, msg_key string, msg_value string"


def _events(spark, values):
    import datetime as dt

    rows = [("t", 0, i, dt.datetime(2026, 3, 1, 0, 0, i), "{}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, EVENT_COLS)


def test_decimals(spark):
    df = spark.createDataFrame([(0, "MDk="), (2, "MDk="), (0, "/w=="), (3, "AA=="), (0, "AIAAAAAAAAAAAAA="), (-2, "BQ=="), (-2, "AA=="), (-1, "+w==")], "s int, v string")
    got = [r[0] for r in df.select(cdc.decimal_text(F.col("s"), F.col("v"))).collect()]
    assert got == ["12345", "123.45", "-1", "0.000", str(2**79), "500", "0", "-50"]


def test_times_and_labels(spark):
    env = {"op": "c", "before": None, "after": {"order_date": 1749040065379123, "x_date": 0, "y_date": -1,
                                                "sale_date": "1749040065379123", "qty": 5},
           "source": {"connector": "oracle", "schema": "S", "table": "T"}, "ts_ms": 1}
    wrapped = {"schema": {}, "payload": dict(env, op="x")}
    # Made up for the test: a wrapped envelope, a payload that is none, a numeric op, truncated JSON and a tombstone.
    events = _events(spark, [json.dumps(env), json.dumps(wrapped), '{"op": "u", "payload": 5}', '{"op": 1}', "{bad", None])
    assert [r["op"] for r in cdc.decoded_records(events).orderBy("kafka_offset").collect()] == ["c", "x", "u"]
    assert cdc.undecodable_records(events).count() == 2
    decoded = cdc.decoded_records(events.where("kafka_offset < 2"))
    times = {r["field"]: r["value_text"] for r in cdc.decode_cdc_times(decoded, offset_hours=0).collect()}
    assert times == {"order_date": "2025-06-04 12:27:45.379.123", "x_date": ""}
    labels = sorted(r["operation"] for r in cdc.label_changes(decoded).collect())
    assert labels == ["INSERT", "UNKNOWN"]


def test_resent_values_keep_earliest_offset(spark):
    v = json.dumps({"op": "u", "after": {"a": 1}, "source": {"connector": "c", "schema": "s", "table": "t"}})
    events = _events(spark, [v, v, json.dumps({"op": "d", "before": {"a": 1}})])
    offsets = sorted(r["kafka_offset"] for r in cdc.decode_changes(events).collect())
    assert offsets == [0, 2]


def test_actor_and_changed_fields(spark):
    env = {"op": "u", "before": {"DELETE_USER_ID": "Bob", "v": 1, "s": ""},
           "after": {"update_user_id": "", "v": "1", "o": {"k": 1}}}
    decoded = cdc.decoded_records(_events(spark, [json.dumps(env)]))
    assert cdc.attribute_actor(decoded).first()["actor"] == "bob"
    fields = {r["field"]: (r["before_value"], r["after_value"], r["changed"]) for r in cdc.changed_fields(decoded).collect()}
    assert fields["v"] == ("1", "1", True)
    assert fields["s"] == ("<<EMPTY>>", "<<NULL>>", True)
    assert fields["update_user_id"] == ("<<NULL>>", "<<EMPTY>>", True)
    assert fields["o"][1].replace(" ", "") == '{"k":1}'


def test_apply_changes_is_idempotent(spark):
    rows = [(1, 1, "c", ("a",)), (1, 2, "u", ("b",)), (2, 3, "c", ("x",)), (2, 4, "d", None), (3, 5, "t", ("z",))]
    changes_df = spark.createDataFrame(rows, "key int, kafka_offset bigint, op string, row struct<v:string>")
    once = cdc.apply_changes(None, changes_df, "key")
    assert [r["v"] for r in cdc.live_rows(once).collect()] == ["b"]
    twice = cdc.apply_changes(once, changes_df, "key")
    assert sorted((r["key"], r["_deleted"], r["_applied"]) for r in twice.collect()) == [(1, False, 2), (2, True, 4)]
    # Any part of the log that was applied before changes nothing, also for deleted keys.
    for part in ("kafka_offset = 3", "kafka_offset < 3", "kafka_offset in (1, 3)"):
        again = cdc.apply_changes(once, changes_df.where(part), "key")
        assert [r["v"] for r in cdc.live_rows(again).collect()] == ["b"]


def test_versions_follow_source_time(spark):
    from parity.operators.history import row_versions

    # Made-up changes: key 1 is delivered out of order, deleted and added again at the same time.
    rows = [(1, 30, 5, "d", "eve"), (1, 10, 9, "c", "ann"), (1, 20, 2, "u", "bob"), (1, 30, 6, "c", "ann"), (2, 5, 1, "d", "x"), (3, 7, 3, "r", None)]
    changes_df = spark.createDataFrame(rows, "k int, at int, pos int, op string, actor string")
    got = row_versions(changes_df, "k", "at", ["pos"])
    cols = ["k", "version", "valid_from", "valid_to", "deleted", "deleted_by", "actor"]
    assert sorted((tuple(r) for r in got.select(*cols).collect()), key=lambda r: r[:2]) == [
        (1, 1, 10, 20, False, None, "ann"), (1, 2, 20, 30, True, "eve", "bob"), (1, 3, 30, None, False, None, "ann"), (3, 1, 7, None, False, None, None)]


def test_item_history_covers_every_upsert(spark, sf001):
    got = changes.item_history(spark, sf001).collect()
    decoded = cdc.decoded_records(spark.read.parquet(f"{sf001}/change_events.parquet").where(F.col("topic") == changes.ORACLE_STOCK_TOPIC))
    upserts = decoded.where(F.col("op").isin("c", "r", "u") & cdc.image_key(F.col("after_v"), "ID").isNotNull() & F.col("source_ts_ms").isNotNull())
    assert len(got) == upserts.count() > 0
    by_item = {}
    for r in sorted(got, key=lambda r: (r["item_id"], r["version"])):
        by_item.setdefault(r["item_id"], []).append(r)
    for versions in by_item.values():
        assert [v["version"] for v in versions] == list(range(1, len(versions) + 1))
        for a, b in zip(versions, versions[1:]):
            assert a["valid_from"] <= a["valid_to"] <= b["valid_from"]
            assert a["deleted"] or a["valid_to"] == b["valid_from"]


def test_route_and_latest(spark, sf001):
    routes = changes.route_changes(spark, sf001)
    actors = changes.attribute_actor(spark, sf001)
    n_subs = routes.select("subscriber").distinct().count()
    no_actor = actors.where(F.col("actor").isNull()).count()
    with_actor = actors.where(F.col("actor").isNotNull()).count()
    assert routes.count() == with_actor + no_actor * n_subs
    latest = changes.latest_events(spark, sf001)
    per = latest.groupBy("connector", "source_table").agg(F.max("rank").alias("m"), F.count("*").alias("n")).collect()
    assert all(r["m"] == r["n"] <= 100 for r in per)


def test_compare_changes_statuses(spark, sf001):
    got = changes.compare_changes(spark, sf001)
    assert {r["status"] for r in got.collect()} <= {"field_mismatch", "only_oracle", "only_postgresql"}
    assert got.where(F.col("status") == "field_mismatch").where(F.col("field").isNull()).count() == 0


def _decimal(text):
    if text is None:
        return None
    obj = json.loads(text)
    unscaled = int.from_bytes(base64.b64decode(obj["value"]), "big", signed=True)
    return Decimal(unscaled).scaleb(-obj["scale"])


def test_replication_equals_sequential_replay(spark, sf001):
    import datetime as dt

    from parity.plans import streams

    decoded = changes.decode_changes(spark, sf001).where(F.col("topic") == "ora.SHOP.STOCK_ITEM").collect()
    table = {}
    for r in sorted(decoded, key=lambda r: (r["kafka_offset"], r["kafka_partition"])):
        image = r["after"] if r["op"] in ("c", "r", "u") else r["before"]
        if r["op"] not in ("c", "r", "u", "d") or image is None:
            continue
        key = int(_decimal(image.get("ID")))
        if r["op"] == "d":
            table.pop(key, None)
            continue
        micros = image.get("UPDATED_DATETIME")
        updated = None if micros in (None, "0") else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(micros))
        price = _decimal(image.get("PRICE"))
        table[key] = (key, image.get("JAN_CODE"), image.get("ITEM_NAME"),
                      None if price is None else price.quantize(Decimal("0.01")),
                      None if image.get("QTY") is None else int(image["QTY"]), updated,
                      image.get("UPDATE_USER_ID"), image.get("NOTE"))
    got = {r["item_id"]: tuple(r) for r in streams.cdc_replicate(spark, sf001).collect()}
    assert got == table


def _plain(text):
    if text is None:
        return None
    if text.startswith("{"):
        obj = json.loads(text)
        if isinstance(obj, dict) and "scale" in obj and "value" in obj:
            d = _decimal(text)
            return f"{d:.{obj['scale']}f}"
    return text


def test_compare_changes_equals_pairwise_check(spark, sf001):
    decoded = changes.decode_changes(spark, sf001).collect()

    def side(table):
        recs = [r for r in decoded if r["source_table"] == table]
        by_key = {}
        for r in recs:
            img = {k.lower(): v for k, v in (r["after"] or r["before"] or {}).items()}
            key = int(Decimal(_plain(img["id"])))
            by_key.setdefault(key, []).append(r)
        out = {}
        for key, rs in by_key.items():
            for i, r in enumerate(sorted(rs, key=lambda r: (r["kafka_offset"], r["kafka_partition"], r["topic"])), 1):
                b = {k.lower(): _plain(v) for k, v in (r["before"] or {}).items()}
                a = {k.lower(): _plain(v) for k, v in (r["after"] or {}).items()}
                out[(key, i)] = (r["op"], b, a)
        return out

    left, right = side("SHOP.STOCK_ITEM"), side("shop.stock_item")
    want = set()
    for k in left.keys() | right.keys():
        if k not in right:
            want.add((k[0], k[1], None, "only_oracle"))
        elif k not in left:
            want.add((k[0], k[1], None, "only_postgresql"))
        else:
            (lop, lb, la), (rop, rb, ra) = left[k], right[k]
            if lop != rop:
                want.add((k[0], k[1], "op", "field_mismatch"))
            for f in set(lb) | set(la) | set(rb) | set(ra):
                if lb.get(f) != rb.get(f) or la.get(f) != ra.get(f):
                    want.add((k[0], k[1], f, "field_mismatch"))
    got = {tuple(r) for r in changes.compare_changes(spark, sf001).collect()}
    assert got == want


def test_replica_drift(spark, sf001):
    oracle_side, postgres_side = changes.replicas(spark, sf001)
    from parity.operators import diff

    assert diff.diff_tables(oracle_side, oracle_side, ["item_id"]).count() == 0
    drift = changes.replica_drift(spark, sf001)
    assert drift.columns == ["item_id", "status", "diff_fields", "n_source", "n_target"]
    keys = {r["item_id"] for r in oracle_side.select("item_id").collect()} | {
        r["item_id"] for r in postgres_side.select("item_id").collect()}
    found = drift.collect()
    assert {r["item_id"] for r in found} <= keys
    assert all(r["status"] != "duplicate_key" for r in found)


def test_decimals_equal_python(spark, sf001):
    want = set()
    for r in changes.decode_changes(spark, sf001).where(F.col("topic") == "ora.SHOP.STOCK_ITEM").collect():
        for image in ("before", "after"):
            for field, text in (r[image] or {}).items():
                if text and text.startswith("{"):
                    obj = json.loads(text)
                    if isinstance(obj, dict) and "scale" in obj and "value" in obj:
                        want.add((r["kafka_partition"], r["kafka_offset"], image, field,
                                  _decimal(text).quantize(Decimal("0.01"))))
    got = {(r["kafka_partition"], r["kafka_offset"], r["image"], r["field"], r["value"])
           for r in changes.decode_cdc_decimals(spark, sf001).collect()}
    assert got == want


def test_timeline_equals_python(spark, sf001):
    from parity.plans import streams

    events = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["kafka_ts"]
              for r in spark.read.parquet(f"{sf001}/change_events.parquet").collect()}
    labels = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT"}
    actors = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["actor"]
              for r in changes.attribute_actor(spark, sf001).collect()}
    per = {}
    for r in changes.decode_changes(spark, sf001).collect():
        coords = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        per.setdefault(r["connector"], []).append((events[coords], r["kafka_offset"], r["topic"], r["kafka_partition"], r))
    want = set()
    for connector, rows in per.items():
        for rank, (_, _, _, _, r) in enumerate(sorted(rows, key=lambda x: x[:4], reverse=True)[:100], 1):
            coords = (r["topic"], r["kafka_partition"], r["kafka_offset"])
            want.add((connector, rank, *coords, labels.get(r["op"], "UNKNOWN"), r["source_table"], actors[coords]))
    got = {tuple(r) for r in streams.cdc_timeline(spark, sf001).collect()}
    assert got == want


def test_routes_equal_python(spark, sf001):
    actors = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["actor"]
              for r in changes.attribute_actor(spark, sf001).collect()}
    subscribers = {a for a in actors.values() if a is not None} | {"viewer_a", "viewer_b"}
    want = set()
    for coords, actor in actors.items():
        for s in ([actor] if actor is not None else subscribers):
            want.add((*coords, s))
    got = [tuple(r) for r in changes.route_changes(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == want
