"""PostgreSQL JSON log lines turned into application statements.

A log line is one JSON object with the fields of PostgreSQL's ``jsonlog`` format.
Statements are taken out of messages such as ``duration: 0.412 ms  execute S_3:
SELECT ...``, their ``$n`` placeholders are filled from the ``detail`` field, and
repeats of one statement are dropped by a small per-key state machine.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.text import ntz_to_micros, trim_ws

LOG_FILE_PATTERN = r"^postgresql-.*\.json\.json$"

LOG_FIELDS = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("dbname", T.StringType()),
        T.StructField("pid", T.IntegerType()),
        T.StructField("remote_host", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("line_num", T.IntegerType()),
        T.StructField("ps", T.StringType()),
        T.StructField("vxid", T.StringType()),
        T.StructField("error_severity", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("application_name", T.StringType()),
        T.StructField("query_id", T.LongType()),
    ]
)

STATEMENT_PS = ["BIND", "SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE"]
DML_VERBS = ["SELECT", "INSERT", "UPDATE", "DELETE"]
JDBC_APPLICATION = "PostgreSQL JDBC Driver"
ERROR_SEVERITIES = ["ERROR", "FATAL", "PANIC"]


def is_json_object(line: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(line)).startswith("OBJECT"), F.lit(False))


def log_files(lines: DataFrame, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    return lines.where(F.col("file_name").rlike(pattern))


def parse_log_lines(lines: DataFrame, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """One row per line that is a JSON object, with typed log fields; other lines give none."""
    kept = log_files(lines, pattern).where(is_json_object(F.col("line")))
    parsed = kept.select("file_name", "line_no", F.from_json("line", LOG_FIELDS).alias("j"))
    return parsed.select(
        "file_name",
        "line_no",
        F.col("j.timestamp").alias("log_time"),
        F.col("j.user").alias("user_name"),
        *[F.col(f"j.{c}").alias(c) for c in (
            "dbname", "pid", "remote_host", "session_id", "line_num", "ps", "vxid",
            "error_severity", "message", "detail", "application_name", "query_id")],
    )


def bad_log_lines(lines: DataFrame, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    return log_files(lines, pattern).where(~is_json_object(F.col("line")) | F.col("line").isNull())


def latest_file(lines: DataFrame, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Lines of the most recently modified matching file (ties to the greatest name)."""
    files = log_files(lines, pattern)
    newest = files.groupBy().agg(F.max(F.struct("file_mtime", "file_name")).alias("m"))
    return files.join(newest.select(F.col("m.file_name").alias("file_name")), "file_name", "left_semi")


# Optional duration/protocol prefix, then the statement from its verb on.
_PREFIXED = (
    r"(?is)^\s*(?:duration: [0-9]+\.[0-9]+ ms\s+(?:bind|execute|parse)\s+(?:<unnamed>|S_[0-9]+):\s+)?"
    r"((?:SELECT|INSERT|UPDATE|DELETE|TRUNCATE)\b.*)$"
)


def extract_sql(message: Column) -> Column:
    """SQL text without the log prefix; text that does not match is only trimmed."""
    body = F.regexp_extract(message, _PREFIXED, 1)
    return F.when(body != "", trim_ws(body)).otherwise(trim_ws(message))


def extract_statements(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ps").isin(*STATEMENT_PS)).withColumn("sql", extract_sql(F.col("message")))


# Milliseconds of an executed statement's log entry.
_EXECUTED_MS = r"(?is)^\s*duration: ([0-9]+\.[0-9]+) ms\s+execute\s+(?:<unnamed>|S_[0-9]+):\s"


def statement_times(parsed: DataFrame) -> DataFrame:
    """Calls, client hosts and execution times in ms of each logged SQL text.

    The 95th percentile is an entry's own time: the smallest that covers 95 % of the
    entries. It is read from running counts over distinct times, so a text that fills the
    log is reduced before the shuffle and sorted with spilling."""
    timed = extract_statements(parsed).select(
        "sql", F.lower("remote_host").alias("host"), F.regexp_extract("message", _EXECUTED_MS, 1).try_cast("double").alias("ms")
    ).where(F.col("ms").isNotNull())
    totals = timed.groupBy("sql").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("host").alias("hosts"),
        F.sum("ms").alias("total_ms"), F.avg("ms").alias("mean_ms"), F.max("ms").alias("max_ms"),
    )
    per_time = timed.groupBy("sql", "ms").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("sql").orderBy("ms"))
    covering = per_time.withColumn("so_far", so_far).join(totals, "sql").where(F.col("so_far") * 100 >= F.col("calls") * 95)
    return covering.groupBy("sql", "calls", "hosts", "total_ms", "mean_ms", "max_ms").agg(F.min("ms").alias("p95_ms")).select(
        "sql", "calls", "hosts", "total_ms", "mean_ms", "p95_ms", "max_ms"
    )


def basic_sql(message: Column) -> Column:
    """Message after its first ``': '`` (else after ``'・ '``), trimmed."""
    colon = F.locate(": ", message)
    mark = F.locate("・ ", message)
    return trim_ws(
        F.when(colon > 0, F.substring(message, colon + 2, 1 << 30))
        .when(mark > 0, F.substring(message, mark + 2, 1 << 30))
        .otherwise(message)
    )


def filter_basic(parsed: DataFrame) -> DataFrame:
    """Basic profile: application DML only, without catalog, replication or capture-tool traffic."""
    sql = basic_sql(F.col("message"))
    low, up = F.lower(sql), F.upper(sql)
    starts = F.lit(False)
    for v in DML_VERBS:
        starts = starts | up.startswith(v)
    keep = (
        ~low.contains("pg_catalog")
        & ~low.contains("pg_replication_slots")
        & starts
        & ~F.coalesce(F.col("application_name"), F.lit("")).contains("Debezium")
    )
    return parsed.withColumn("sql", sql).where(keep)


# Detail items: $n = NULL or $n = 'text' where '' stands for a quote.
_DETAIL_ITEM = r"\$([0-9]+) = (NULL|'[^']*+(?:''[^']*+)*+')"
# SQL tokens: quoted literals, $n placeholders, and everything else.
_PG_TOKENS = r"('[^']*+(?:''[^']*+)*+'|\$[0-9]+|[^'$]+|\$|')"


def bind_pg(sql: Column, detail: Column) -> Column:
    """Fill ``$n`` placeholders outside literals with the detail's values, in one pass."""
    items = F.regexp_extract_all(detail, F.lit(_DETAIL_ITEM), 0)
    pairs = F.transform(
        items,
        lambda x: F.struct(
            F.regexp_extract(x, r"^\$([0-9]+)", 1).alias("n"),
            F.regexp_extract(x, r"(?s)^\$[0-9]+ = (.*)$", 1).alias("v"),
        ),
    )
    tokens = F.regexp_extract_all(sql, F.lit(_PG_TOKENS), 1)

    def fill(t: Column) -> Column:
        n = F.substring(t, 2, 1 << 20)
        hit = F.filter(pairs, lambda p: p["n"] == n)
        return F.when(t.rlike(r"^\$[0-9]+$"), F.coalesce(F.try_element_at(hit, F.lit(1))["v"], F.lit("NULL"))).otherwise(t)

    bound = F.array_join(F.transform(tokens, fill), "")
    return F.when(detail.isNull() | (detail == ""), sql).otherwise(bound)


_LOG_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))? ([+-])([0-9]{2})(?::([0-9]{2}))?$"


def log_time_utc(text: Column) -> Column:
    """Zoned log time text to a zone-less UTC time; NULL when the text has another form."""
    ok = text.rlike(_LOG_TIME)
    base = F.regexp_extract(text, _LOG_TIME, 1).try_cast("timestamp_ntz")
    frac = F.rpad(F.regexp_extract(text, _LOG_TIME, 2), 6, "0")
    frac_micros = F.when(frac == "000000", F.lit(0)).otherwise(frac.cast("bigint"))
    sign = F.when(F.regexp_extract(text, _LOG_TIME, 3) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.regexp_extract(text, _LOG_TIME, 4).cast("bigint")
    mm = F.coalesce(F.nullif(F.regexp_extract(text, _LOG_TIME, 5), F.lit("")).cast("bigint"), F.lit(0))
    offset_micros = sign * (hh * 3600 + mm * 60) * 1_000_000
    return F.when(ok, F.timestamp_add("MICROSECOND", frac_micros - offset_micros, base))


def parse_log_times(parsed: DataFrame) -> DataFrame:
    ts = log_time_utc(F.col("log_time"))
    return parsed.withColumn("ts_utc", ts).withColumn("ok", F.col("ts_utc").isNotNull())


# --- de-duplication of repeated statements -------------------------------------------------

DEDUPE_KEY = ["session_id", "pid", "sql_hash", "vxid"]
DEDUPE_GAP_MICROS = 100_000
STATE_TTL_MICROS = 1_000_000


def dedupe_step(state: tuple[str, int] | None, ps: str, ts: int, gap: int = DEDUPE_GAP_MICROS,
                ttl: int = STATE_TTL_MICROS) -> tuple[bool, tuple[str, int] | None]:
    """One row of the de-duplication rules; ``state`` is the last emitted (ps, ts in µs).

    The first matching rule applies: no (fresh) state, emit; stored BIND, drop; incoming
    BIND, emit; same ps under ``gap`` after the stored time, drop; else emit. Emitting
    replaces the state; a state older than ``ttl`` counts as none."""
    if state is not None and ts - state[1] > ttl:
        state = None
    if state is None:
        emit = True
    elif state[0] == "BIND":
        emit = False
    elif ps == "BIND":
        emit = True
    elif ps == state[0] and ts - state[1] < gap:
        emit = False
    else:
        emit = True
    return emit, ((ps, ts) if emit else state)


KEY_COLUMNS = [f"_k{i}" for i in range(len(DEDUPE_KEY))]


def dedupe_sorted(batches, carry: list[str]):
    """De-duplicate rows sorted by key, then time (``mapInPandas`` over a partition).

    Rows with ``_is_state`` true are stored states from an earlier run: they set the
    key's state and are not emitted. Yields emitted rows (``_kind`` 'emit') and, per
    key, its final state (``_kind`` 'state'), so a stream can carry state forward."""
    last_key = None
    state = None
    pending_state = None
    for pdf in batches:
        keys = list(zip(*[pdf[k] for k in KEY_COLUMNS]))
        emit_mask = []
        state_rows = []
        for i, (key, ps, ts, is_state) in enumerate(zip(keys, pdf["ps"], pdf["ts_us"], pdf["_is_state"])):
            if key != last_key:
                if pending_state is not None:
                    state_rows.append(pending_state)
                last_key, state, pending_state = key, None, None
            if is_state:
                state = (ps, int(ts))
                emit_mask.append(False)
            else:
                emit, state = dedupe_step(state, ps, int(ts))
                emit_mask.append(emit)
            if state is not None:
                pending_state = (i, key, state, pdf)
        emitted = pdf[emit_mask].assign(_kind="emit")
        states = _state_frame(state_rows, carry)
        yield pd.concat([emitted, states], ignore_index=True)[KEY_COLUMNS + ["ps", "ts_us", "_is_state", "_kind"] + carry]
    if pending_state is not None:
        yield _state_frame([pending_state], carry)[KEY_COLUMNS + ["ps", "ts_us", "_is_state", "_kind"] + carry]


def _state_frame(entries, carry: list[str]) -> pd.DataFrame:
    rows = []
    for i, key, (ps, ts), pdf in entries:
        row = dict(zip(KEY_COLUMNS, key))
        row.update({"ps": ps, "ts_us": ts, "_is_state": True, "_kind": "state"})
        row.update({c: pdf["file_name"].iloc[i] if c == "file_name" else None for c in carry})
        rows.append(row)
    return pd.DataFrame(rows, columns=KEY_COLUMNS + ["ps", "ts_us", "_is_state", "_kind"] + carry)


def keyed_statements(stmts: DataFrame) -> DataFrame:
    """Statements with the de-duplication key columns and the time in microseconds."""
    key_parts = {
        "session_id": F.coalesce(F.col("session_id"), F.lit("\u0000")),
        "pid": F.coalesce(F.col("pid").cast("string"), F.lit("\u0000")),
        "sql_hash": F.md5("sql"),
        "vxid": F.coalesce(F.col("vxid"), F.lit("\u0000")),
    }
    return stmts.select(
        "*",
        ntz_to_micros(F.col("ts_utc")).alias("ts_us"),
        F.lit(False).alias("_is_state"),
        *[key_parts[c].alias(k) for c, k in zip(DEDUPE_KEY, KEY_COLUMNS)],
    )


def run_dedupe(keyed: DataFrame, carry: list[str], schema_ddl: str) -> DataFrame:
    """Partition by key, sort by key and time, and run :func:`dedupe_sorted` per partition."""
    cols = KEY_COLUMNS + ["ps", "ts_us", "_is_state"] + carry
    ordered = keyed.select(*cols).repartition(*KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS, F.col("_is_state").desc(), "ts_us", *[c for c in ("file_name", "line_no") if c in carry]
    )
    out = (
        ", ".join(f"{k} string" for k in KEY_COLUMNS)
        + ", ps string, ts_us bigint, _is_state boolean, _kind string, "
        + schema_ddl
    )
    return ordered.mapInPandas(lambda it: dedupe_sorted(it, carry), out)


def dedupe_statements(stmts: DataFrame) -> DataFrame:
    """Drop repeats of one statement: per (session_id, pid, md5(sql), vxid), in time
    order (ties by file and line), with the rules of :func:`dedupe_step`. Each key is
    handled in one sorted pass inside its partition, with no per-key call."""
    carry = ["file_name", "line_no", "ts"]
    keyed = keyed_statements(stmts.withColumn("ts", F.col("ts_utc")))
    out = run_dedupe(keyed, carry, "file_name string, line_no bigint, ts timestamp_ntz")
    return out.where(F.col("_kind") == "emit").select("file_name", "line_no", "ps", "ts")


def strict_statements(parsed: DataFrame) -> DataFrame:
    """Statements of the JDBC application with parsed times, before de-duplication."""
    timed = parse_log_times(parsed).where(F.col("ok"))
    stmts = extract_statements(timed.where(F.col("application_name") == JDBC_APPLICATION))
    return stmts


def statement_events_pg(parsed: DataFrame) -> DataFrame:
    timed = parse_log_times(parsed).where(F.col("ok"))
    return timed.select(
        F.lit("postgresql").alias("source"),
        F.col("ts_utc").alias("ts"),
        F.lower("remote_host").alias("host"),
        "user_name",
        F.col("ps").alias("action"),
        F.col("message").alias("sql_text"),
        F.when(F.col("error_severity").isin(*ERROR_SEVERITIES), F.col("message")).alias("error"),
        F.lit(None).cast("bigint").alias("scn"),
    )


def route_by_host(events: DataFrame, all_viewer: str = "all_hosts") -> DataFrame:
    """Each event to the viewer named by its lower-cased host and to ``all_viewer``."""
    viewers = F.array_compact(F.array(F.lower("host"), F.lit(all_viewer)))
    return events.select(F.explode(viewers).alias("viewer"), "*")
