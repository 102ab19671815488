"""Jobs over captured change records (``change_events``) of both databases.

The same stock changes are captured from Oracle (topics ``ora.*``, upper-case fields,
variable-scale decimals, wrapped envelopes) and from PostgreSQL (topics ``pg.*``,
lower-case fields, bare envelopes).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.text import micros_to_utc_ntz, ntz_to_micros
from parity.operators import cdc, diff, log_checks
from parity.operators.history import row_versions
from parity.streaming.changes import replicated_rows, stock_row
from parity.tables import read_table
from parity.workspace import job_path

ORACLE_STOCK_TOPIC = "ora.SHOP.STOCK_ITEM"
POSTGRES_STOCK_TOPIC = "pg.shop.stock_item"
STAND_IN_VIEWERS = ["viewer_a", "viewer_b"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_events")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.decoded_records(_events(spark, data_dir))


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records; those that can't be decoded are written to dead letters."""
    events = _events(spark, data_dir)
    cdc.undecodable_records(events).write.mode("overwrite").parquet(job_path(spark, data_dir, "decode_changes", "dead_letters"))
    return cdc.decode_changes(events)


def filter_cdc_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cdc.filter_cdc_tables(_decoded(spark, data_dir), [r"SHOP\..*"], [r".*\.PRICE_HISTORY"])
    return kept.select(*cdc.COORDS, "source_table")


def decode_cdc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.decode_cdc_times(_decoded(spark, data_dir), offset_hours=7)


def attribute_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.attribute_actor(_decoded(spark, data_dir))


def decode_cdc_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = _decoded(spark, data_dir).where(F.col("topic") == ORACLE_STOCK_TOPIC)
    return cdc.decode_cdc_decimals(decoded)


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.label_changes(_decoded(spark, data_dir))


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.changed_fields(_decoded(spark, data_dir))


def _written(spark: SparkSession, df: DataFrame, data_dir: str, job: str) -> DataFrame:
    """Write ``df`` once under a fresh folder of this run and read it back: later steps that
    read it several times then scan Parquet instead of decoding JSON again. A folder per
    run keeps DataFrames returned by earlier runs readable."""
    path = job_path(spark, data_dir, job, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def compare_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oracle against PostgreSQL capture of the stock table, paired per row key and ordinal."""
    stock_tables = ["SHOP.STOCK_ITEM", "shop.stock_item"]
    decoded = _written(
        spark, _decoded(spark, data_dir).where(F.col("source_table").isin(*stock_tables)), data_dir, "compare_changes"
    )
    left = decoded.where(F.col("source_table") == "SHOP.STOCK_ITEM")
    right = decoded.where(F.col("source_table") == "shop.stock_item")
    return cdc.compare_changes(left, right, key_field="ID")


def subscribers_of(with_actor: DataFrame, extra: list[str]) -> DataFrame:
    """Every distinct actor plus the given viewers, as the ``subscriber`` column."""
    spark = with_actor.sparkSession
    actors = with_actor.where(F.col("actor").isNotNull()).select(F.col("actor").alias("subscriber"))
    fixed = spark.createDataFrame([(v,) for v in extra], "subscriber string")
    return actors.unionByName(fixed).distinct()


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    with_actor = _written(spark, cdc.attribute_actor(_decoded(spark, data_dir)), data_dir, "route_changes")
    return cdc.route_changes(with_actor, subscribers_of(with_actor, STAND_IN_VIEWERS))


def latest_events(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    order = [F.col(c).desc_nulls_last() for c in ("ts_ms", "kafka_offset", "topic", "kafka_partition")]
    top = cdc.latest_events(_decoded(spark, data_dir), ["connector", "source_table"], order, n)
    return top.select("connector", "source_table", "rank", *cdc.COORDS)


def replicas(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stock table rebuilt by key from the Oracle capture and from the PostgreSQL capture."""
    decoded = _written(
        spark,
        _decoded(spark, data_dir).where(F.col("source_table").isin("SHOP.STOCK_ITEM", "shop.stock_item")),
        data_dir,
        "replica_drift",
    )

    def rebuilt(table: str) -> DataFrame:
        rows = replicated_rows(decoded.where(F.col("source_table") == table))
        return cdc.live_rows(cdc.apply_changes(None, rows, "key", "kafka_offset"))

    return rebuilt("SHOP.STOCK_ITEM"), rebuilt("shop.stock_item")


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed diff of the two rebuilt replicas: item_ids whose final state differs between
    what the Oracle connector and the PostgreSQL connector delivered."""
    oracle_side, postgres_side = replicas(spark, data_dir)
    return diff.diff_tables(oracle_side, postgres_side, ["item_id"])


def item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each stock item with its validity and who made and ended it, by the
    time of the change in the source database, so late delivery alters nothing. Records that
    don't decode or lack an item or a time are written as dead letters."""
    events = _events(spark, data_dir).where(F.col("topic") == ORACLE_STOCK_TOPIC)
    image = F.when(F.col("op") == "d", F.col("before_v")).otherwise(F.col("after_v"))
    changes = cdc.decoded_records(events).where(F.col("op").isin("c", "r", "u", "d")).select(
        *cdc.COORDS, "op", cdc.label(F.col("op")).alias("operation"),
        cdc.image_key(image, "ID").alias("item_id"),
        micros_to_utc_ntz(F.col("source_ts_ms") * 1000).alias("at"),
        cdc.actor(F.col("before_v"), F.col("after_v")).alias("actor"),
        stock_row().alias("row"),
    )
    changes = _written(spark, changes, data_dir, "item_history")
    placed = F.col("item_id").isNotNull() & F.col("at").isNotNull()
    dead = cdc.undecodable_records(events).select(*cdc.COORDS, F.lit("undecodable").alias("reason")).unionByName(
        changes.where(~placed).select(*cdc.COORDS, F.lit("no item or time").alias("reason"))
    )
    dead.write.mode("overwrite").parquet(job_path(spark, data_dir, "item_history_dead_letters"))
    kept = changes.where(placed).select(
        "item_id", "at", "kafka_offset", "kafka_partition", "op", "operation", "actor", "row.item_name", "row.price", "row.qty"
    )
    return row_versions(kept, "item_id", "at", ["kafka_offset", "kafka_partition"]).select(
        "item_id", "version", "valid_from", "valid_to", "deleted", "deleted_by", "operation", "actor", "item_name", "price", "qty"
    )


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late change records arrive behind newer ones of their topic, by day of arrival: the
    delay that streaming jobs must allow."""
    records = _decoded(spark, data_dir).where(F.col("source_ts_ms").isNotNull())
    records = records.select("topic", ntz_to_micros(F.col("kafka_ts")).alias("arrived_us"), "source_ts_ms")
    records = _written(spark, records, data_dir, "event_lateness")
    late = log_checks.with_lateness(records, "topic", "arrived_us", "source_ts_ms")
    by_day = late.select("topic", F.to_date(micros_to_utc_ntz(F.col("arrived_us"))).alias("day"), "late_ms")
    return log_checks.lateness_profile(by_day, ["topic", "day"]).select(
        "topic", "day", "records", "late_records", "p99_late_ms", "max_late_ms"
    )


def find_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the captured log of either database must lack a change to a stock item. Records that
    don't decode or lack a log position are written as dead letters."""
    events = _events(spark, data_dir).where(F.col("topic").isin(ORACLE_STOCK_TOPIC, POSTGRES_STOCK_TOPIC))
    decoded = _written(spark, cdc.decoded_records(events), data_dir, "find_lost_changes")
    dead = cdc.undecodable_records(events).select(*cdc.COORDS, F.lit("undecodable").alias("reason")).unionByName(
        decoded.where(F.col("log_position").isNull()).select(*cdc.COORDS, F.lit("no log position").alias("reason"))
    )
    dead.write.mode("overwrite").parquet(job_path(spark, data_dir, "find_lost_changes_dead_letters"))
    return log_checks.lost_changes(decoded)
