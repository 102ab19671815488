"""Files as rows: text lines with their file and line number, the most recently
modified file of a folder, and JSON log files.

Each file's lines are numbered inside the task that reads the file, so a file is the
unit of work; rotated logs and exported CSV files are split into many files upstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, folder: str, file_glob: str = "*") -> DataFrame:
    """(file_name, line_no, line) for every line of the matching files; line_no from 1."""
    whole = (
        spark.read.option("pathGlobFilter", file_glob).text(folder, wholetext=True)
        .select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"), "value")
    )
    parts = whole.select(
        "file_name",
        F.split(F.col("value"), "\n").alias("parts"),
        F.col("value").endswith("\n").alias("_trailing"),
    )
    lines = parts.select(
        "file_name", "_trailing", F.size("parts").alias("_n"), F.posexplode("parts").alias("pos", "line")
    )
    # A final newline leaves one empty piece after it, which is not a line.
    return lines.where(~(F.col("_trailing") & (F.col("pos") == F.col("_n") - 1))).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def latest_file(spark: SparkSession, folder: str, file_glob: str) -> str | None:
    """Path of the most recently modified matching file (ties to the greatest path).
    Only file metadata is listed; contents are not read."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
        .select("path", "modificationTime")
    )
    top = listing.agg(F.max(F.struct("modificationTime", "path")).alias("m")).first()["m"]
    return None if top is None else top["path"]


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a fixed schema; lines that do not parse keep their text in
    ``_corrupt_record`` for the dead-letter table."""
    with_corrupt = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    return spark.read.schema(with_corrupt).option("mode", "PERMISSIVE").json(path)
