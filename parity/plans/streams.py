"""Streaming jobs over a data folder: the change topics and log lines are read as
Structured Streaming sources from the folder's Parquet files, the audit trail is
polled. Checkpoints and landed tables live in the shared folder, keyed by the data
folder, so running a job again resumes where it stopped instead of repeating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parity.functions.text import micros_to_utc_ntz, utc_wall_clock
from parity.operators import audit, cdc, pglog
from parity.operators.log_checks import orphans
from parity.plans.changes import STAND_IN_VIEWERS, subscribers_of
from parity.plans.statements import AUDIT_OWNERS, AUDIT_ZONE_HOURS, audit_statements
from parity.streaming import changes as change_streams
from parity.streaming import logs as log_streams
from parity.streaming.audit import AuditPoller
from parity.streaming.catch_up import KeyedStore, catch_up, unseen
from parity.streaming.landing import read_landed
from parity.streaming.sources import CHANGE_RECORD_SCHEMA, parquet_stream
from parity.streaming.timelines import extend_timelines
from parity.tables import is_folder, read_table, table_path
from parity.workspace import job_path, written

CHANGE_TOPICS = r"ora\..*|pg\.shop\..*"
ALL_TOPICS = r".*"
ORACLE_STOCK_TOPIC = r"ora\.SHOP\.STOCK_ITEM"
# Layout version of checkpoints and landed tables: a change that a stored checkpoint
# cannot resume from gets a new version, so it starts fresh instead of failing.
STREAM_LAYOUT = "v5"


def _home(spark: SparkSession, data_dir: str, job: str) -> str:
    return job_path(spark, data_dir, "streams", STREAM_LAYOUT, job)


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """A table as a stream, whether it is one file or a folder of part files."""
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return parquet_stream(spark, path, schema)
    return parquet_stream(spark, data_dir, schema, f"{name}.parquet")


def _landed_changes(spark: SparkSession, data_dir: str, job: str, pattern: str) -> DataFrame:
    home = _home(spark, data_dir, job)
    stream = _table_stream(spark, data_dir, "change_events", CHANGE_RECORD_SCHEMA)
    change_streams.land_change_records(stream, pattern, f"{home}/landed", f"{home}/checkpoint")
    return change_streams.landed_records(spark, f"{home}/landed")


def read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the change topics, each (topic, partition, offset) once."""
    return _landed_changes(spark, data_dir, "change_records", CHANGE_TOPICS)


def cdc_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 100 decoded records per connector; also writes converted times, deliveries
    to subscribers and dead letters of the landed records."""
    landed = _landed_changes(spark, data_dir, "timeline", ALL_TOPICS)
    home = _home(spark, data_dir, "timeline")
    # Repeats are found once, in a shuffle of all values; good and bad records are both read from the result.
    cdc.distinct_records(landed).write.mode("overwrite").parquet(f"{home}/distinct")
    records = spark.read.parquet(f"{home}/distinct")
    # Decoded once; the times, deliveries and timeline all read the written records.
    cdc.decode_distinct(records).write.mode("overwrite").parquet(f"{home}/decoded")
    decoded = spark.read.parquet(f"{home}/decoded")
    cdc.decode_cdc_times(decoded).write.mode("overwrite").parquet(f"{home}/times")
    with_actor = cdc.attribute_actor(decoded)
    cdc.route_changes(with_actor, subscribers_of(with_actor, STAND_IN_VIEWERS)).write.mode("overwrite").parquet(
        f"{home}/deliveries"
    )
    cdc.undecodable_distinct(records).write.mode("overwrite").parquet(f"{home}/dead_letters")
    change_streams.timeline(decoded).write.mode("overwrite").parquet(f"{home}/latest")
    return spark.read.parquet(f"{home}/latest")


def cdc_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Oracle stock table rebuilt from its change stream, by key and offset."""
    records = _landed_changes(spark, data_dir, "replicate", ORACLE_STOCK_TOPIC)
    home = _home(spark, data_dir, "replicate")
    cdc.undecodable_records(records).write.mode("overwrite").parquet(f"{home}/dead_letters")
    changes = change_streams.replicated_rows(cdc.decoded_records(records))
    snapshot = cdc.apply_changes(None, changes, "key", "kafka_offset")
    snapshot.write.mode("overwrite").parquet(f"{home}/stock_item")
    return cdc.live_rows(spark.read.parquet(f"{home}/stock_item"))


def stock_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copied stock table, with times in UTC."""
    src = read_table(spark, data_dir, "stock_src")
    return src.select(
        "item_id", "jan_code", "item_name", "maker", "category", "price", F.col("qty").cast("bigint").alias("qty"),
        utc_wall_clock(F.col("updated_at"), src.schema["updated_at"].dataType).alias("updated_at"), "note",
    )


def cdc_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copied stock table, brought up to date from the Oracle change stream. Each batch rewrites
    only the buckets it touches; records that can't be decoded are written to dead letters."""
    home = _home(spark, data_dir, "catch_up")
    store = KeyedStore(spark, f"{home}/stock_item", "item_id")
    store.start(stock_table(spark, data_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(store, batch.where(F.col("topic").rlike(f"^(?:{ORACLE_STOCK_TOPIC})$")), batch_id)
        cdc.undecodable_records(fresh).write.mode("overwrite").parquet(f"{home}/dead_letters/batch={batch_id}")
        catch_up(store, change_streams.replicated_rows(cdc.decoded_records(fresh)), batch_id)

    stream = _table_stream(spark, data_dir, "change_events", CHANGE_RECORD_SCHEMA)
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{home}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return store.table()


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history rows whose stock item is missing from the caught-up stock table, with the
    time of the item's deletion if there was one."""
    stock = cdc_catch_up(spark, data_dir).select("item_id")
    events = read_table(spark, data_dir, "change_events").where(F.col("topic").isin("ora.SHOP.PRICE_HISTORY", "ora.SHOP.STOCK_ITEM"))
    image = F.when(F.col("op") == "d", F.col("before_v")).otherwise(F.col("after_v"))
    records = written(cdc.decoded_records(events).select(
        "topic", "kafka_offset", "op", "source_ts_ms",
        cdc.image_key(image, "HIST_ID").alias("hist_id"),
        F.when(F.col("topic").endswith("STOCK_ITEM"), cdc.image_key(image, "ID")).otherwise(cdc.image_key(image, "ITEM_ID")).alias("item_id"),
    ), "orphans")
    history = records.where("topic LIKE '%PRICE_HISTORY' AND hist_id IS NOT NULL")
    changes = history.select("hist_id", "kafka_offset", "op", F.struct("hist_id", "item_id").alias("row"))
    deleted = records.where("topic LIKE '%STOCK_ITEM' AND op = 'd'").groupBy("item_id").agg(
        micros_to_utc_ntz(F.max_by("source_ts_ms", "kafka_offset") * 1000).alias("deleted_at")
    )
    rows = cdc.live_rows(cdc.apply_changes(None, changes, "hist_id"))
    return orphans(rows, stock, deleted, "item_id").select("hist_id", "item_id", "deleted_at")


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, "pg_log_lines", log_streams.LOG_LINE_SCHEMA)


def read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed log lines landed by the stream (bad lines land beside them)."""
    home = _home(spark, data_dir, "log_lines")
    log_streams.land_log_lines(_log_stream(spark, data_dir), f"{home}/landed", f"{home}/checkpoint")
    return log_streams.landed_log_rows(spark, f"{home}/landed")


def pg_sql_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application statements emitted once by the stateful stream, with deliveries per
    host viewer and bad lines landed beside them."""
    home = _home(spark, data_dir, "pg_monitor")
    log_streams.run_statement_monitor(_log_stream(spark, data_dir), f"{home}/out", f"{home}/checkpoint")
    return read_landed(spark, f"{home}/out", "statements", log_streams.MONITOR_SCHEMA)


def _poller(spark: SparkSession, data_dir: str, job: str) -> AuditPoller:
    return AuditPoller(
        spark,
        lambda: read_table(spark, data_dir, "audit_trail"),
        AUDIT_OWNERS,
        _home(spark, data_dir, job),
        interval_seconds=0.0,
    )


def read_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct audited DML row, delivered once across polls and restarts."""
    poller = _poller(spark, data_dir, "audit_rows")
    poller.run()
    return poller.all_rows().select("ts", "scn", "userhost", "username", "action_name", "sql_text", "sql_bind")


def audit_sql_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polled audit statements in SCN order with binds filled in; deliveries per host."""
    poller = _poller(spark, data_dir, "audit_monitor")
    poller.run()
    statements = audit_statements(poller.all_rows())
    home = _home(spark, data_dir, "audit_monitor")
    statements.write.mode("overwrite").parquet(f"{home}/statements")
    written = spark.read.parquet(f"{home}/statements")
    pglog.route_by_host(written.withColumn("host", F.col("userhost"))).drop("host").write.mode("overwrite").parquet(
        f"{home}/deliveries"
    )
    return written


def client_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 100 statements of each client on each database, side by side. Both logs are
    followed as streams, and each batch updates only the timelines that it touches."""
    home = _home(spark, data_dir, "client_timelines")
    postgres = KeyedStore(spark, f"{home}/postgresql", "client")
    oracle = KeyedStore(spark, f"{home}/oracle", "client")

    def extend_postgres(statements: DataFrame, batch_id: int) -> None:
        rows = statements.select(F.col("host").alias("client"), "ts", "file_name", "line_no", "sql_text")
        extend_timelines(postgres, rows.where("client <> '' AND sql_text <> ''"), batch_id, ["ts", "file_name", "line_no"])

    def extend_oracle(batch: DataFrame, batch_id: int) -> None:
        rows = audit.distinct_audit_rows(audit.filter_audit_rows(batch, AUDIT_OWNERS)).withColumn("client", F.lower("userhost"))
        order = ["scn", "ts", "userhost", "username", "action_name", "sql_text", "sql_bind"]
        extend_timelines(oracle, rows.where("client <> '' AND sql_text <> ''"), batch_id, order)

    log_streams.run_statement_monitor(_log_stream(spark, data_dir), f"{home}/out", f"{home}/checkpoint", extend_postgres)
    trail = _table_stream(spark, data_dir, "audit_trail", read_table(spark, data_dir, "audit_trail").schema)
    query = trail.writeStream.foreachBatch(extend_oracle).option("checkpointLocation", f"{home}/audit_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    on_oracle = oracle.read().select(
        F.lit("oracle").alias("source"), "client", "rank", F.timestamp_add("HOUR", F.lit(-AUDIT_ZONE_HOURS), F.col("ts")).alias("ts"),
        audit.bind_oracle(F.col("sql_text"), F.col("sql_bind")).alias("sql_text"),
    )
    return postgres.read().select(F.lit("postgresql").alias("source"), "client", "rank", "ts", "sql_text").unionByName(on_oracle)
