"""Dead letters: inputs of every source that failed to parse or validate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators import cdc, csvlines, pglog
from parity.tables import read_table


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failure with its source table, locator, reason and raw text."""
    lines = read_table(spark, data_dir, "pg_log_lines")
    bad_json = pglog.bad_log_lines(lines).select(
        F.lit("pg_log_lines").alias("source"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("locator"),
        F.lit("bad_json").alias("reason"),
        F.col("line").alias("raw"),
    )
    parsed = pglog.parse_log_times(pglog.parse_log_lines(lines)).where(~F.col("ok"))
    bad_time = parsed.join(lines.select("file_name", "line_no", "line"), ["file_name", "line_no"]).select(
        F.lit("pg_log_lines").alias("source"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("locator"),
        F.lit("bad_time").alias("reason"),
        F.col("line").alias("raw"),
    )
    events = read_table(spark, data_dir, "change_events")
    bad_events = cdc.undecodable_records(events).select(
        F.lit("change_events").alias("source"),
        F.concat_ws("/", "topic", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias(
            "locator"
        ),
        F.lit("bad_json").alias("reason"),
        F.col("msg_value").alias("raw"),
    )
    bad_csv = csvlines.bad_width_lines(read_table(spark, data_dir, "trade_csv")).select(
        F.lit("trade_csv").alias("source"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("locator"),
        F.lit("bad_field_count").alias("reason"),
        F.col("line").alias("raw"),
    )
    return bad_json.unionByName(bad_time).unionByName(bad_events).unionByName(bad_csv)
