import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from parity.plans import statements, streams


def _split(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order``, one file per call of the returned function."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))

    def write(i):
        ranked.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("append").parquet(folder)

    return write


def test_registered_monitor_stream_equals_batch(spark, sf001):
    from parity.plans import streams

    streamed = {tuple(r) for r in streams.pg_sql_monitor(spark, sf001).collect()}
    batch = {tuple(r) for r in statements.pg_sql_monitor_batch(spark, sf001).collect()}
    assert streamed == batch
