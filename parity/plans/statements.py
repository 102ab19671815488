"""Jobs over PostgreSQL JSON log lines (``pg_log_lines``) and the Oracle audit trail
(``audit_trail``): statements with parameters filled in, repeats removed, merged and
routed to viewers by client host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators import audit, pglog
from parity.operators.feeds import merge_feeds
from parity.operators.slices import rank_by_order
from parity.operators.workloads import compare_workloads as workloads_by_day
from parity.streaming.logs import application_statements, dedupe_with_carried_state, emitted_statements
from parity.tables import read_table
from parity.workspace import job_path

AUDIT_OWNERS = ["SHOP"]
AUDIT_ZONE_HOURS = 7
AUDIT_ORDER = ["scn", "event_time", "userhost", "username", "action_name", "sql_text", "sql_bind"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pg_log_lines")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return pglog.parse_log_lines(_lines(spark, data_dir))


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_trail")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines parsed into typed fields (the batch form of the log stream)."""
    return _parsed(spark, data_dir)


def read_latest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return pglog.parse_log_lines(pglog.latest_file(_lines(spark, data_dir)))


def filter_pg_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return pglog.filter_basic(_parsed(spark, data_dir)).select("file_name", "line_no", "sql")


def extract_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return pglog.extract_statements(_parsed(spark, data_dir)).select("file_name", "line_no", "sql")


def statement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which SQL texts cost the database most time."""
    return pglog.statement_times(_parsed(spark, data_dir))


def bind_pg_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    stmts = pglog.extract_statements(_parsed(spark, data_dir))
    return stmts.select("file_name", "line_no", pglog.bind_pg(F.col("sql"), F.col("detail")).alias("bound_sql"))


def parse_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log times in UTC; rows without a readable time are written to dead letters."""
    timed = pglog.parse_log_times(_parsed(spark, data_dir))
    timed.where(~F.col("ok")).write.mode("overwrite").parquet(job_path(spark, data_dir, "parse_log_times", "dead_letters"))
    return timed.select("file_name", "line_no", "ts_utc", "ok")


def fingerprint_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    stmts = pglog.extract_statements(_parsed(spark, data_dir))
    return stmts.select("file_name", "line_no", F.md5("sql").alias("sql_hash"))


def dedupe_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return pglog.dedupe_statements(pglog.strict_statements(_parsed(spark, data_dir)))


def _deduped(parsed: DataFrame) -> DataFrame:
    stmts = pglog.strict_statements(parsed).select(
        "*", F.col("ts_utc").alias("ts"), F.lower("remote_host").alias("host")
    )
    return dedupe_with_carried_state(stmts, None).where(F.col("_kind") == "emit")


def pg_statements(parsed: DataFrame) -> DataFrame:
    """Strict profile: JDBC statements, de-duplicated, without ``pg_`` text, starting with
    a verb, with parameters bound."""
    return emitted_statements(_deduped(parsed))


def pg_sql_monitor_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg_statements(_parsed(spark, data_dir))


def oracle_statement_events(audit_rows: DataFrame, zone_hours: int = AUDIT_ZONE_HOURS) -> DataFrame:
    return audit_rows.select(
        F.lit("oracle").alias("source"),
        F.timestamp_add("HOUR", F.lit(-zone_hours), F.col("event_time")).alias("ts"),
        F.col("userhost").alias("host"),
        F.col("username").alias("user_name"),
        F.col("action_name").alias("action"),
        "sql_text",
        F.lit(None).cast("string").alias("error"),
        "scn",
    )


def statement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    pg = pglog.statement_events_pg(_parsed(spark, data_dir))
    return merge_feeds({"postgresql": pg, "oracle": oracle_statement_events(_audit(spark, data_dir))})


def route_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = pglog.route_by_host(statement_events(spark, data_dir))
    return routed.select("viewer", "source", "ts", "host", "sql_text")


def filter_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.filter_audit_rows(_audit(spark, data_dir), AUDIT_OWNERS)


def distinct_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.distinct_audit_rows(_audit(spark, data_dir))


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = audit.filter_audit_rows(_audit(spark, data_dir), AUDIT_OWNERS)
    ranked = rank_by_order(rows.select(*AUDIT_ORDER), AUDIT_ORDER, "seq")
    return ranked.select("seq", "scn", "event_time", "sql_text")


def bind_oracle_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _audit(spark, data_dir).where(F.col("sql_text").isNotNull())
    return rows.select("scn", "event_time", audit.bind_oracle(F.col("sql_text"), F.col("sql_bind")).alias("bound_sql"))


def audit_statements(distinct_rows: DataFrame) -> DataFrame:
    """Distinct audit rows numbered by SCN order with binds filled in."""
    order = ["scn", "ts", "userhost", "username", "action_name", "sql_text", "sql_bind"]
    ranked = rank_by_order(distinct_rows, order, "seq")
    return ranked.select(
        "seq", "ts", "scn", "userhost", "username", "action_name",
        audit.bind_oracle(F.col("sql_text"), F.col("sql_bind")).alias("sql_text"),
    )


def audit_sql_monitor_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = audit.filter_audit_rows(_audit(spark, data_dir), AUDIT_OWNERS)
    return audit_statements(audit.distinct_audit_rows(rows))


def compare_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tables the applications still use on each database, by day: to follow a switch from
    Oracle to PostgreSQL."""
    audited = audit.distinct_audit_rows(audit.filter_audit_rows(_audit(spark, data_dir), AUDIT_OWNERS))
    oracle = audited.select(F.timestamp_add("HOUR", F.lit(-AUDIT_ZONE_HOURS), F.col("ts")).alias("ts"), F.col("sql_text").alias("sql"))
    postgres = application_statements(_deduped(_parsed(spark, data_dir))).select("ts", "sql")
    return workloads_by_day(merge_feeds({"oracle": oracle, "postgresql": postgres}))
