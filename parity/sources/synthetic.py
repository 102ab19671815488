"""Bulk synthetic rows for load tests, derived from ``spark.range`` so a run is
repeatable and every task generates its own share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_YEAR = 365 * 24 * 3600


def generate_rows(spark: SparkSession, n: int, seed: int = 0, now_epoch_seconds: int = 1767225600,
                  partitions: int | None = None) -> DataFrame:
    """n rows of (uuid, an integer 0-255, two times within the year before ``now``).

    Values come from hashes of the row number and ``seed``, not from a random generator,
    so recomputing a lost partition gives the same rows."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)

    def h(i: int):
        return F.xxhash64(F.col("id"), F.lit(seed), F.lit(i))

    hex_id = F.lower(F.concat(F.lpad(F.hex(h(1)), 16, "0"), F.lpad(F.hex(h(2)), 16, "0")))
    uuid = F.concat_ws(
        "-", hex_id.substr(1, 8), hex_id.substr(9, 4), F.concat(F.lit("4"), hex_id.substr(14, 3)),
        hex_id.substr(17, 4), hex_id.substr(21, 12),
    )
    start = F.lit(now_epoch_seconds - SECONDS_PER_YEAR)
    return ids.select(
        uuid.alias("id"),
        F.pmod(h(3), F.lit(256)).cast("int").alias("value"),
        F.timestamp_seconds(start + F.pmod(h(4), F.lit(SECONDS_PER_YEAR))).cast("timestamp_ntz").alias("created_at"),
        F.timestamp_seconds(start + F.pmod(h(5), F.lit(SECONDS_PER_YEAR))).cast("timestamp_ntz").alias("updated_at"),
    )
