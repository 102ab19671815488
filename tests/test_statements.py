import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from parity.operators import audit, pglog
from parity.plans import statements
from parity.streaming.audit import AuditPoller

AUDIT_COLS = "event_time timestamp_ntz, scn bigint, userhost string, username string, owner string, action_name string, sql_text string, sql_bind string"


def test_extract_statements(spark):
    # Made-up log messages for the test.
    msgs = ["duration: 0.412 ms  execute S_3: SELECT 1", "  bind <unnamed>: uPDATE t SET a = $1 ",
            "parse S_10: select x", "statement: DELETE FROM t", "duration: 1.0 ms  execute S_1:  INSERT INTO t"]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = [r[0] for r in df.select(pglog.extract_sql(F.col("m"))).collect()]
    # Without the duration part the protocol words are not a prefix, so the text is only trimmed.
    assert got == ["SELECT 1", "bind <unnamed>: uPDATE t SET a = $1", "parse S_10: select x",
                   "statement: DELETE FROM t", "INSERT INTO t"]


@pytest.mark.parametrize(
    "sql,detail,expected",
    [
        ("a=$1 AND b=$10", "parameters: $1 = 'O''Neil'", "a='O''Neil' AND b=NULL"),
        ("a=$1 AND b='$1'", "parameters: $1 = '$2', $2 = NULL", "a='$2' AND b='$1'"),
        ("a=$1", "", "a=$1"),
        ("a=$1", None, "a=$1"),
        ("a=$2", "parameters: $1 = '1', $2 = NULL", "a=NULL"),
        ("SELECT $1, $2", "parameters: $1 = 'a\nb', $2 = 'x'", "SELECT 'a\nb', 'x'"),
    ],
)
def test_bind_pg(spark, sql, detail, expected):
    df = spark.createDataFrame([(sql, detail)], "s string, d string")
    assert df.select(pglog.bind_pg(F.col("s"), F.col("d"))).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-05 10:11:12.345 +07", dt.datetime(2026, 3, 5, 3, 11, 12, 345000)),
        ("2026-03-05 10:11:12 -03:30", dt.datetime(2026, 3, 5, 13, 41, 12)),
        ("2026-03-05 10:11:12.123456 +00", dt.datetime(2026, 3, 5, 10, 11, 12, 123456)),
        ("2026-03-05 10:11:12 UTC", None),
        ("garbage", None),
        (None, None),
    ],
)
def test_log_times(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(pglog.log_time_utc(F.col("t"))).first()[0] == expected


def test_dedupe_rules(spark):
    base = dt.datetime(2026, 3, 5, 10, 0, 0)
    rows = [("f", i, ps, base + dt.timedelta(milliseconds=ms), "s1", 1, "SELECT 1", "1/1")
            for i, (ps, ms) in enumerate([("SELECT", 0), ("SELECT", 60), ("SELECT", 120), ("BIND", 130), ("SELECT", 400),
                                          ("SELECT", 3000)])]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, ps string, ts_utc timestamp_ntz, session_id string, pid int, sql string, vxid string")
    got = sorted(r["line_no"] for r in pglog.dedupe_statements(df).collect())
    # 0 emits; 60 is a repeat; 120 is 120 ms after the stored time; BIND wins; then
    # the stored BIND drops 400; 3000 is past the state's time-to-live.
    assert got == [0, 2, 3, 5]


def test_statement_jobs_agree(spark, sf001):
    monitor = statements.pg_sql_monitor_batch(spark, sf001)
    deduped = statements.dedupe_statements(spark, sf001)
    assert monitor.count() <= deduped.count()
    assert monitor.where(F.lower("sql_text").contains("pg_")).count() == 0
    routes = statements.route_statements(spark, sf001)
    events = statements.statement_events(spark, sf001)
    with_host = events.where(F.col("host").isNotNull()).count()
    assert routes.count() == events.count() + with_host


def test_bind_oracle(spark):
    # Made-up audited statements and bind lists for the test.
    rows = [("a=:x OR b=:x OR c=:y", " #1(1):7 #2(0):"),
            ("d=:1 AND e=':x' AND f=:z", " #1(31):04-JUN-25 07.27.45.379000000 PM"),
            ("g=:n", " #1(6):it's # #2(1):x"),
            ("h=:n", None)]
    df = spark.createDataFrame(rows, "s string, b string")
    got = [r[0] for r in df.select(audit.bind_oracle(F.col("s"), F.col("b"))).collect()]
    assert got == ["a='7' OR b='7' OR c=NULL", "d='2025-06-04 19:27:45.379' AND e=':x' AND f=:z", "g='it's #'", "h=:n"]


def test_datetime_binds(spark):
    vals = ["01-JAN-26 12.00.00.000000000 AM", "15-dec-25 12.30.01.500000000 PM", "not a date", ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(audit.bind_literal(F.col("v"))).collect()]
    assert got == ["'2026-01-01 00:00:00'", "'2025-12-15 12:30:01.5'", "'not a date'", "NULL"]


def test_audit_filter_and_order(spark, sf001):
    kept = statements.filter_audit_rows(spark, sf001)
    assert kept.where(F.lower("sql_text").contains("v$") | (F.col("owner") != "SHOP")).count() == 0
    seq = [r["seq"] for r in statements.order_audit(spark, sf001).orderBy("seq").collect()]
    assert seq == list(range(1, kept.count() + 1))


def _audit_rows(n0, n1):
    base = dt.datetime(2026, 3, 1, 7, 0, 0)
    rows = []
    for i in range(n0, n1):
        t = base + dt.timedelta(seconds=i // 3, microseconds=(7 - i % 3) * 1000)
        rows.append((t, 100 + i, "HOST", "U", "SHOP", "SELECT", f"SELECT {i % 4}", None))
    return rows


def test_polling_delivers_every_row_once(spark, scratch):
    src = os.path.join(scratch, "audit")
    spark.createDataFrame(_audit_rows(0, 10), AUDIT_COLS).write.parquet(src)
    state = os.path.join(scratch, "state")

    def make():
        return AuditPoller(spark, lambda: spark.read.parquet(src), ["SHOP"], state, interval_seconds=0)

    make().run()
    # Growth: a late row repeating an earlier one, a row of the mark's SCN, and new rows.
    late = _audit_rows(9, 10) + _audit_rows(10, 16)
    spark.createDataFrame(late, AUDIT_COLS).write.mode("append").parquet(src)
    make().run()  # a new poller object resumes from the stored mark
    make().run()
    # A truly new row at the mark's own SCN, which no later poll may report again.
    t, scn, *rest = _audit_rows(15, 16)[0]
    spark.createDataFrame([(t, scn, "OTHER", *rest[1:])], AUDIT_COLS).write.mode("append").parquet(src)
    assert [make().poll() for _ in range(3)] == [1, 0, 0]
    got = make().all_rows()
    expected = audit.distinct_audit_rows(audit.filter_audit_rows(spark.read.parquet(src), ["SHOP"]))
    assert got.count() == expected.count() == 17
    assert got.exceptAll(expected).count() == 0


def _py_bind(sql, detail):
    import re

    if detail is None or detail == "":
        return sql
    values = {}
    for n, v in re.findall(r"\$([0-9]+) = (NULL|'(?:[^']|'')*')", detail):
        values.setdefault(n, v)
    out, i = [], 0
    while i < len(sql):
        ch = sql[i]
        if ch == "'":
            j = i + 1
            while j < len(sql):
                if sql[j] == "'" and j + 1 < len(sql) and sql[j + 1] == "'":
                    j += 2
                elif sql[j] == "'":
                    break
                else:
                    j += 1
            if j < len(sql):
                out.append(sql[i:j + 1])
                i = j + 1
                continue
            out.append(ch)
            i += 1
            continue
        m = re.match(r"\$([0-9]+)", sql[i:])
        if m:
            out.append(values.get(m.group(1), "NULL"))
            i += len(m.group(0))
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def test_bind_and_dedupe_equal_python_replays(spark, sf001):
    import datetime as dt

    parsed = pglog.parse_log_lines(spark.read.parquet(f"{sf001}/pg_log_lines.parquet"))
    stmts = pglog.extract_statements(parsed).collect()
    bound = {(r["file_name"], r["line_no"]): r["bound_sql"] for r in statements.bind_pg_parameters(spark, sf001).collect()}
    assert bound == {(r["file_name"], r["line_no"]): _py_bind(r["sql"], r["detail"]) for r in stmts}

    import hashlib

    timed = {(r["file_name"], r["line_no"]): (r["ts_utc"], r["ok"]) for r in statements.parse_log_times(spark, sf001).collect()}
    groups = {}
    for r in stmts:
        ts, ok = timed[(r["file_name"], r["line_no"])]
        if r["application_name"] != "PostgreSQL JDBC Driver" or not ok:
            continue
        key = (r["session_id"], r["pid"], hashlib.md5(r["sql"].encode()).hexdigest(), r["vxid"])
        groups.setdefault(key, []).append((ts, r["file_name"], r["line_no"], r["ps"]))
    want = set()
    for rows in groups.values():
        state = None
        for ts, f, n, ps in sorted(rows):
            us = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
            if state is not None and us - state[1] > 1_000_000:
                state = None
            if state is None or (state[0] != "BIND" and (ps == "BIND" or not (ps == state[0] and us - state[1] < 100_000))):
                state = (ps, us)
                want.add((f, n))
    got = {(r["file_name"], r["line_no"]) for r in statements.dedupe_statements(spark, sf001).collect()}
    assert got == want


def _py_oracle_bind(sql, binds):
    import re

    if binds is None:
        return sql
    data, values, pos = binds.encode(), {}, 0
    for m in re.finditer(rb"#([0-9]+)\(([0-9]+)\):", data):
        if m.start() < pos:
            continue
        k, n = int(m.group(1)), int(m.group(2))
        values.setdefault(k, data[m.end():m.end() + n].decode("utf-8", "replace"))
        pos = m.end() + n
    months = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

    def literal(v):
        if v == "":
            return "NULL"
        m = re.match(r"^(\d{2})-([A-Za-z]{3})-(\d{2}) (\d{2})\.(\d{2})\.(\d{2})\.(\d{1,9}) (AM|PM)$", v)
        if m and m.group(2).upper() in months:
            hour = int(m.group(4)) % 12 + (12 if m.group(8).upper() == "PM" else 0)
            frac = m.group(7).rstrip("0")
            text = f"20{m.group(3)}-{months.index(m.group(2).upper()) + 1:02d}-{m.group(1)} {hour:02d}:{m.group(5)}:{m.group(6)}"
            return "'" + text + ("." + frac if frac else "") + "'"
        return "'" + v + "'"

    tokens = re.findall(r"('(?:[^']|'')*'|:[A-Za-z][A-Za-z0-9_]*|:[0-9]+|[^':]+|:|')", sql)
    names = []
    for t in tokens:
        if re.match(r"^:[A-Za-z0-9]", t) and t not in names:
            names.append(t)
    out = []
    for t in tokens:
        if re.match(r"^:[A-Za-z0-9]", t) and values.get(names.index(t) + 1) is not None:
            out.append(literal(values[names.index(t) + 1]))
        else:
            out.append(t)
    return "".join(out)


def test_oracle_binds_equal_python_replay(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/audit_trail.parquet").where("sql_text is not null").collect()
    want = sorted((r["scn"], _py_oracle_bind(r["sql_text"], r["sql_bind"])) for r in rows)
    got = sorted((r["scn"], r["bound_sql"]) for r in statements.bind_oracle_parameters(spark, sf001).collect())
    assert got == want


def test_audit_monitor_equals_python(spark, sf001):
    from parity.plans import streams

    rows = spark.read.parquet(f"{sf001}/audit_trail.parquet").collect()
    kept = {}
    for r in rows:
        text = (r["sql_text"] or "").lower()
        if r["action_name"] in ("SELECT", "INSERT", "UPDATE", "DELETE") and r["owner"] == "SHOP" \
                and "v$" not in text and "dba_" not in text:
            ts = r["event_time"].replace(microsecond=0)
            kept[(ts, r["userhost"], r["username"], r["action_name"], r["sql_text"], r["sql_bind"], r["scn"])] = r

    def order(k):
        ts, host, user, action, sql, binds, scn = k
        return (scn, ts, *[(v is not None, v or "") for v in (host, user, action, sql, binds)])

    want = [(i, k[0], k[6], k[1], k[2], k[3], _py_oracle_bind(k[4], k[5]))
            for i, k in enumerate(sorted(kept, key=order), 1)]
    got = sorted(tuple(r) for r in streams.audit_sql_monitor(spark, sf001).collect())
    assert got == want


def test_pg_monitor_equals_python(spark, sf001):
    import datetime as dt
    import hashlib

    parsed = pglog.parse_log_lines(spark.read.parquet(f"{sf001}/pg_log_lines.parquet"))
    stmts = pglog.extract_statements(parsed).collect()
    timed = {(r["file_name"], r["line_no"]): (r["ts_utc"], r["ok"]) for r in statements.parse_log_times(spark, sf001).collect()}
    groups = {}
    for r in stmts:
        ts, ok = timed[(r["file_name"], r["line_no"])]
        if r["application_name"] != "PostgreSQL JDBC Driver" or not ok:
            continue
        key = (r["session_id"], r["pid"], hashlib.md5(r["sql"].encode()).hexdigest(), r["vxid"])
        groups.setdefault(key, []).append((ts, r["file_name"], r["line_no"], r))
    want = set()
    for rows in groups.values():
        state = None
        for ts, f, n, r in sorted(rows, key=lambda x: x[:3]):
            ps = r["ps"]
            us = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
            if state is not None and us - state[1] > 1_000_000:
                state = None
            if state is None or (state[0] != "BIND" and (ps == "BIND" or not (ps == state[0] and us - state[1] < 100_000))):
                state = (ps, us)
                sql = r["sql"]
                if "pg_" not in sql.lower() and sql.upper().startswith(("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE")):
                    host = None if r["remote_host"] is None else r["remote_host"].lower()
                    want.add((f, n, ts, host, r["user_name"], r["session_id"], ps, _py_bind(sql, r["detail"])))
    got = {tuple(r) for r in statements.pg_sql_monitor_batch(spark, sf001).collect()}
    assert got == want


def test_statement_times_equal_python_replay(spark, sf001):
    import re

    rows = pglog.extract_statements(pglog.parse_log_lines(spark.read.parquet(f"{sf001}/pg_log_lines.parquet"))).collect()
    times = {}
    for r in rows:
        m = re.match(r"\s*duration: ([0-9]+\.[0-9]+) ms\s+execute\s+(?:<unnamed>|S_[0-9]+):\s", r["message"] or "", re.I)
        if m:
            times.setdefault(r["sql"], []).append((float(m.group(1)), (r["remote_host"] or "").lower()))
    want = {}
    for sql, found in times.items():
        ms = sorted(t for t, _ in found)
        want[sql] = (len(ms), len({h for _, h in found if h}), round(sum(ms), 6), ms[-(-95 * len(ms) // 100) - 1], ms[-1])
    got = {r["sql"]: (r["calls"], r["hosts"], round(r["total_ms"], 6), r["p95_ms"], r["max_ms"]) for r in statements.statement_times(spark, sf001).collect()}
    assert got == want and want


def test_slow_log_file_keeps_its_state(spark):
    from parity.streaming.logs import _STATE_SCHEMA, live_states

    second = 1_000_000
    rows = [("s", "1", "h", "v", "SELECT", 5 * second, "slow"), ("t", "1", "h", "v", "SELECT", 90 * second, "fast"), ("u", "1", "h", "v", "SELECT", 50 * second, "fast")]
    kept = live_states(spark.createDataFrame(rows, _STATE_SCHEMA))
    assert {r["_k0"] for r in kept.collect()} == {"s", "t"}
