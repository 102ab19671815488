"""Inputs of unusual form: long literals, odd numbers, late records, tables of part files."""

import os

from pyspark.sql import functions as F

from parity.operators import audit, csvlines, pglog, slices
from parity.plans import streams


def test_long_literals_and_fields(spark):
    long = "x''" * 50_000
    row = spark.range(1).select(
        pglog.bind_pg(F.lit(f"SELECT '{long}', $1"), F.lit(f"parameters: $1 = '{long}'")).alias("pg"),
        audit.bind_oracle(F.lit(f"SELECT '{long}'"), F.lit("")).alias("ora"),
        csvlines.split_fields(F.lit(',"' + 'y""' * 50_000 + '",z')).alias("csv"),
    ).first()
    assert row.pg == f"SELECT '{long}', '{long}'"
    assert row.ora == f"SELECT '{long}'"
    assert row.csv == ["", 'y"' * 50_000, "z"]


def test_numbers_too_large_for_a_long(spark):
    assert spark.range(1).select(csvlines._number(F.lit("9" * 20), "bigint")).first()[0] == 0


def test_json_after_other_white_space(spark):
    lines = spark.createDataFrame([("\t\n{\"a\": 1}",), ("[1]",), ("{",), (None,)], "line string")
    assert [r[0] for r in lines.select(pglog.is_json_object(F.col("line"))).collect()] == [True, False, False, False]


def test_wide_key_ranges_are_exact(spark):
    keys = spark.createDataFrame([(0,), (10**17 - 1,), (10**17,), (10**18 - 1,)], "key long")
    found = {r.range_no: r.rows for r in slices.key_range_profile(keys, "key", 10).collect()}
    assert (found[1], found[2], found[10]) == (2, 1, 1)


def test_streams_read_tables_of_part_files_in_any_order(spark, sf001, scratch):
    events = spark.read.parquet(os.path.join(sf001, "change_events.parquet"))
    newest = events.select(F.expr("percentile_approx(kafka_ts, 0.5)")).first()[0]
    path = os.path.join(scratch, "change_events.parquet")
    events.where(F.col("kafka_ts") >= newest).coalesce(1).write.parquet(path)
    assert streams.read_change_stream(spark, scratch).count() > 0
    events.where(F.col("kafka_ts") < newest).coalesce(1).write.mode("append").parquet(path)  # late records
    assert streams.read_change_stream(spark, scratch).count() == streams.read_change_stream(spark, sf001).count()
