"""PostgreSQL log lines as a stream: parse every new line, set bad lines aside, and
emit each application statement once with the stateful de-duplication rules.

The de-duplication keeps, per (session, process, statement hash, transaction), the
last emitted (ps, time) and carries it from one micro-batch to the next in a small
state table, using the same sorted pass and rules as the batch form. Results agree
with the batch form as long as one key's lines do not arrive out of time order
across micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.operators import pglog
from parity.streaming.landing import read_landed, run_to_end

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_mtime", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("log_time", T.StringType()), T.StructField("user_name", T.StringType())]
    + [f for f in pglog.LOG_FIELDS.fields if f.name not in ("timestamp", "user")]
)
BAD_LINE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
)


def land_log_lines(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Parse each micro-batch of lines; parsed rows and bad lines land in two tables."""

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        parsed = pglog.parse_log_lines(batch)
        bad = pglog.bad_log_lines(batch).select(
            "file_name", "line_no", "line", F.lit("bad_json").alias("reason")
        )
        return {"parsed": parsed, "bad": bad}

    run_to_end(stream, outputs, root, checkpoint)


def landed_log_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "parsed", PARSED_SCHEMA)


def landed_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "bad", BAD_LINE_SCHEMA)


MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()), T.StructField("host", T.StringType()),
        T.StructField("user_name", T.StringType()), T.StructField("session_id", T.StringType()),
        T.StructField("ps", T.StringType()), T.StructField("sql_text", T.StringType()),
    ]
)
_CARRY = ["file_name", "line_no", "ts", "host", "user_name", "session_id", "sql", "detail"]
_CARRY_DDL = (
    "file_name string, line_no bigint, ts timestamp_ntz, host string, user_name string, "
    "session_id string, sql string, detail string"
)
_STATE_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in pglog.KEY_COLUMNS]
    + [T.StructField("ps", T.StringType()), T.StructField("ts_us", T.LongType()), T.StructField("file_name", T.StringType())]
)


def application_statements(deduped: DataFrame) -> DataFrame:
    """De-duplicated rows without ``pg_`` text that start with a verb."""
    up = F.upper("sql")
    verb = F.lit(False)
    for v in pglog.STATEMENT_PS[1:]:
        verb = verb | up.startswith(v)
    return deduped.where(~F.lower("sql").contains("pg_") & verb)


def emitted_statements(deduped: DataFrame) -> DataFrame:
    """Strict-profile output of de-duplicated rows, with parameters bound."""
    return application_statements(deduped).select(
        "file_name", "line_no", "ts", "host", "user_name", "session_id", "ps",
        pglog.bind_pg(F.col("sql"), F.col("detail")).alias("sql_text"),
    )


def dedupe_with_carried_state(stmts: DataFrame, prior_state: DataFrame | None) -> DataFrame:
    """De-duplicate one micro-batch of keyed statements, starting from the states the
    previous batch left; returns emitted rows and new states (``_kind``)."""
    keyed = pglog.keyed_statements(stmts).select(
        *pglog.KEY_COLUMNS, "ps", "ts_us", "_is_state", *_CARRY
    )
    if prior_state is not None:
        carried = prior_state.select(
            *pglog.KEY_COLUMNS, "ps", "ts_us", F.lit(True).alias("_is_state"),
            "file_name",
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in keyed.schema.fields if f.name in _CARRY[1:]],
        )
        keyed = keyed.unionByName(carried)
    return pglog.run_dedupe(keyed, _CARRY, _CARRY_DDL)


def live_states(states: DataFrame) -> DataFrame:
    """States that a later line can still meet: those within the time-to-live of the newest
    state of their own log file. Files are read at their own pace, so one that is ahead says
    nothing about the others."""
    newest = states.groupBy("file_name").agg(F.max("ts_us").alias("_newest"))
    return states.join(newest, "file_name").where(F.col("ts_us") >= F.col("_newest") - pglog.STATE_TTL_MICROS).drop("_newest")


def run_statement_monitor(
    lines: DataFrame, root: str, checkpoint: str, then: Callable[[DataFrame, int], None] | None = None
) -> None:
    """Stream of log lines to emitted statements, their deliveries per host viewer, and
    the bad lines (for dead letters). ``then`` gets the written statements of each batch and
    its id; it runs again if the batch is replayed.

    Each micro-batch is de-duplicated in one sorted pass, seeded with the per-key states
    of the previous batch (see :func:`live_states`). Outputs and states are written per
    batch id, so a replayed batch rewrites the same folders."""
    spark = lines.sparkSession

    def prior(batch_id: int) -> DataFrame | None:
        if batch_id == 0:
            return None
        try:
            return spark.read.schema(_STATE_SCHEMA).parquet(f"{root}/state/batch={batch_id - 1}")
        except AnalysisException:
            return None

    def process(batch: DataFrame, batch_id: int) -> None:
        pglog.bad_log_lines(batch).select(
            "file_name", "line_no", "line", F.lit("bad_json").alias("reason")
        ).write.mode("overwrite").parquet(f"{root}/bad/batch={batch_id}")
        stmts = pglog.strict_statements(pglog.parse_log_lines(batch)).select(
            "*", F.col("ts_utc").alias("ts"), F.lower("remote_host").alias("host")
        )
        result = dedupe_with_carried_state(stmts, prior(batch_id)).persist()
        try:
            emitted = emitted_statements(result.where(F.col("_kind") == "emit"))
            emitted.write.mode("overwrite").parquet(f"{root}/statements/batch={batch_id}")
            pglog.route_by_host(emitted.select("host", "ts", "sql_text", "file_name", "line_no")).write.mode(
                "overwrite"
            ).parquet(f"{root}/deliveries/batch={batch_id}")
            states = result.where(F.col("_kind") == "state").select(*_STATE_SCHEMA.names)
            live_states(states).write.mode("overwrite").parquet(f"{root}/state/batch={batch_id}")
            if then:
                then(spark.read.schema(MONITOR_SCHEMA).parquet(f"{root}/statements/batch={batch_id}"), batch_id)
        finally:
            result.unpersist()

    query = (
        lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
