"""Jobs over ingested files and API answers: sales CSV lines (``trade_csv``) and the
responses of a paged book API (``api_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.operators import csvlines, pages
from parity.sinks.csv import write_csv
from parity.tables import read_table
from parity.workspace import job_path

ORDER_KEY = "order_id"
KEEP_LATEST = ["file_name", "line_no"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_csv")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def read_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows; lines of the wrong width are written to dead letters."""
    lines = _lines(spark, data_dir)
    csvlines.bad_width_lines(lines).write.mode("overwrite").parquet(job_path(spark, data_dir, "read_typed_csv", "dead_letters"))
    return csvlines.read_typed_csv(lines)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = csvlines.read_typed_csv(_lines(spark, data_dir)).select(ORDER_KEY, *KEEP_LATEST)
    return csvlines.dedupe_by_key(rows, ORDER_KEY, KEEP_LATEST)


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return csvlines.rows_to_json(csvlines.read_typed_csv(_lines(spark, data_dir)), csvlines.COLUMNS)


def ingest_trade_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows, one per order (the latest line wins); bad lines and the JSON lines of
    the kept rows are written as tables."""
    lines = _lines(spark, data_dir)
    base = job_path(spark, data_dir, "ingest_trade_csv")
    csvlines.bad_width_lines(lines).write.mode("overwrite").parquet(f"{base}/dead_letters")
    kept = csvlines.dedupe_by_key(csvlines.read_typed_csv(lines), ORDER_KEY, KEEP_LATEST).drop("n")
    kept.write.mode("overwrite").parquet(f"{base}/orders")
    written = spark.read.parquet(f"{base}/orders")
    written.select(*csvlines.COLUMNS).write.mode("overwrite").json(f"{base}/json")
    cols = [ORDER_KEY, *KEEP_LATEST] + [c for c in csvlines.COLUMNS if c != ORDER_KEY]
    return written.select(*cols)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.read_pages(_responses(spark, data_dir))


def read_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.read_offsets(_responses(spark, data_dir))


def ingest_book_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page flattened into book rows, also written as headerless CSV files."""
    books = pages.read_pages(_responses(spark, data_dir))
    base = job_path(spark, data_dir, "ingest_book_api")
    books.write.mode("overwrite").parquet(f"{base}/books")
    written = spark.read.parquet(f"{base}/books")
    write_csv(written, f"{base}/csv")
    return written
