"""Jobs over the stock item table and its faulty copy in the target database.

``stock_src`` is the source snapshot (primary key ``jan_code``); ``stock_dst`` is the
same table after a copy that lost, added, repeated and altered rows. Each function
takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parity.functions.encoding import repair_text
from parity.functions.fingerprint import key_hex, row_hash
from parity.operators import copy as copy_ops
from parity.operators import diff, repair, slices
from parity.operators.digests import diff_by_digests as digest_diff
from parity.operators.paging import page_rows as page_op
from parity.sinks import csv as csv_sink
from parity.sources.csv_records import read_copy_csv, read_records
from parity.tables import read_table
from parity.workspace import job_path, output_path, written

KEY = "jan_code"


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stock_src"), read_table(spark, data_dir, "stock_dst")


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys missing on either side, repeated on either side, or holding other values."""
    src, dst = _sides(spark, data_dir)
    return diff.diff_tables(src, dst, [KEY])


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows whose trimmed key has no target row."""
    src, dst = _sides(spark, data_dir)
    return diff.missing_rows(src, dst, [KEY])


def diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per differing cell of changed keys, with both real values."""
    src, dst = _sides(spark, data_dir)
    return diff.diff_cells(src, dst, [KEY])


def diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    src, dst = _sides(spark, data_dir)
    return diff.diff_summary(src, dst, [KEY])


def select_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns a diff with ignored ``NOTE`` and ``attrs`` would compare."""
    src, dst = _sides(spark, data_dir)
    chosen = diff.select_compared(src, dst, [KEY], compare=None, ignore=["NOTE", "attrs"])
    return diff.compared_columns_frame(spark, chosen)


def flag_unequal(spark: SparkSession, data_dir: str) -> DataFrame:
    src, dst = _sides(spark, data_dir)
    return diff.flag_unequal(src, dst, [KEY])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff.duplicate_keys(read_table(spark, data_dir, "stock_dst"), [KEY])


def diff_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiset diff of the (jan_code, price, qty) projections of both sides."""
    src, dst = _sides(spark, data_dir)
    cols = ["jan_code", "price", "qty"]
    return diff.diff_results(src.select(*cols), dst.select(*cols))


def reconcile_counts(spark: SparkSession, data_dir: str, where: str = "is_active = true") -> DataFrame:
    src, dst = _sides(spark, data_dir)
    return copy_ops.reconcile_counts([("stock_src", src, "stock_dst", dst)], where)


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, then a keyed diff; writes the findings and differing cells as tables and
    returns one verdict row. Everything is computed in one pass over the grouped keys."""
    src, dst = _sides(spark, data_dir)
    p = diff.pair_by_key(src, dst, [KEY])
    graded = diff.findings_with_all_keys(p)
    obs = Observation(f"reconcile_{uuid.uuid4().hex}")
    observed = graded.observe(
        obs,
        F.coalesce(F.sum("n_source"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("n_target"), F.lit(0)).cast("bigint").alias("target_rows"),
        *[
            F.count_if(F.col("status") == s).alias(s)
            for s in (
                diff.STATUS_MISSING_IN_TARGET,
                diff.STATUS_MISSING_IN_SOURCE,
                diff.STATUS_CHANGED,
                diff.STATUS_DUPLICATE,
            )
        ],
    )
    base = job_path(spark, data_dir, "reconcile", "stock_src__stock_dst")
    # The graded keys with findings are few; writing them once cuts the lineage and
    # fills the observed counts in the same pass.
    observed.where(F.col("status").isNotNull()).write.mode("overwrite").parquet(f"{base}/graded")
    got = obs.get
    found = spark.read.parquet(f"{base}/graded")
    found.select(*p.keys, "status", "diff_fields", "n_source", "n_target").write.mode(
        "overwrite"
    ).parquet(f"{base}/findings")
    diff.cells_of_findings(p, found).write.mode("overwrite").parquet(f"{base}/cells")
    counts = [int(got[s]) for s in (
        diff.STATUS_MISSING_IN_TARGET, diff.STATUS_MISSING_IN_SOURCE,
        diff.STATUS_CHANGED, diff.STATUS_DUPLICATE)]
    s_rows, t_rows = int(got["source_rows"]), int(got["target_rows"])
    identical = sum(counts) == 0 and s_rows == t_rows
    return spark.createDataFrame(
        [("stock_src", "stock_dst", s_rows, t_rows, *counts, identical)],
        "source_table string, target_table string, source_rows bigint, target_rows bigint, "
        "missing_in_target bigint, missing_in_source bigint, changed bigint, "
        "duplicate_key bigint, identical boolean",
    )


def fingerprint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_table(spark, data_dir, "stock_src")
    return src.select(KEY, row_hash(src, [c for c in src.columns if c != KEY]).alias("row_hash"))


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    dst = read_table(spark, data_dir, "stock_dst")
    return dst.select(KEY, "item_id", key_hex(dst, [KEY, "item_id"]).alias("key_hex"))


def page_rows(spark: SparkSession, data_dir: str, page: int = 3, size: int = 100) -> DataFrame:
    dst = read_table(spark, data_dir, "stock_dst")
    return page_op(dst, ["jan_code", "item_id", "updated_at", "qty", "price"], page, size)


def fold_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return copy_ops.fold_columns(read_table(spark, data_dir, "stock_src"), "upper")


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_table(spark, data_dir, "stock_src")
    return src.select(KEY, repair_text(F.col("name_raw")).alias("name_text"))


def scan_balanced(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return slices.balanced_slices(read_table(spark, data_dir, "stock_src"), KEY, n)


def slice_reads(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Read stock_src through the conditions of its balanced slices; return each condition with
    the rows it read. Fails if the reads together are not the table."""
    src = read_table(spark, data_dir, "stock_src")
    bounds = [(r["first_key"], r["last_key"]) for r in slices.balanced_slices(src, KEY, n).collect()]
    predicates = slices.slice_predicates(bounds, KEY, backslash_escapes=True)
    found = spark.createDataFrame(list(enumerate(predicates, 1)), "slice_no int, predicate string")
    if not predicates:
        return found.withColumn("rows", F.lit(0).cast("bigint"))
    reads = written(slices.read_slices(src, predicates), "slice_reads")
    if not diff.diff_results(src, reads.drop("slice_no")).isEmpty():
        raise ValueError("the slices of stock_src do not add up to the table")
    counts = reads.groupBy("slice_no").agg(F.count(F.lit(1)).alias("rows"))
    return found.join(counts, "slice_no", "left").select("slice_no", "predicate", F.coalesce("rows", F.lit(0)).alias("rows"))


def assign_slices(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    ranked = slices.assign_slices(read_table(spark, data_dir, "stock_src").select(KEY), KEY, n)
    return ranked.select(KEY, "row_no", "slice_no")


def key_range_profile(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return slices.key_range_profile(read_table(spark, data_dir, "stock_dst").select("item_id"),
                                    "item_id", n)


def approx_slice_bounds(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return slices.approx_slice_bounds(
        read_table(spark, data_dir, "stock_dst").select("item_id"), "item_id", n
    )


def stock_target_rules() -> list[copy_ops.Rule]:
    """Constraints of the target stock table."""
    return [
        copy_ops.matches("jan_code", r"^[0-9]{13}$"),
        copy_ops.max_length("item_name", 200),
        copy_ops.max_length("maker", 40),
        copy_ops.max_length("note", 4000),
        copy_ops.max_integer_digits("price", 10),
    ]


def append_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source rows into a fresh constrained target; return the rejects written."""
    src = read_table(spark, data_dir, "stock_src")
    store = copy_ops.TableStore("target", output_path(spark, "append", uuid.uuid4().hex))
    copy_ops.append_with_rejects(src, stock_target_rules(), [KEY], store, "stock_item",
                                 "stock_item_rejects")
    return spark.read.parquet(store.path("stock_item_rejects"))


def copy_tables(spark: SparkSession, data_dir: str, expect_database: str = "target") -> DataFrame:
    """Copy stock_src to stock_item with lower-case names and repaired ``name_raw``."""
    store = copy_ops.TableStore("target", job_path(spark, data_dir, "copy", "target"))

    def prepare(df: DataFrame) -> DataFrame:
        return copy_ops.fold_columns(df, "lower").withColumn("name_raw", repair_text(F.col("name_raw")))

    return copy_ops.copy_tables(
        spark,
        lambda name: read_table(spark, data_dir, name),
        [copy_ops.CopyMapping("stock_src", "stock_item")],
        store,
        expect_database,
        prepare=prepare,
        rules_for=lambda name: [copy_ops.max_length("item_name", 200)],
        key_for=lambda name: [KEY],
    )


def write_copy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bulk-load CSV files of stock_src and return each row's line."""
    src = read_table(spark, data_dir, "stock_src")
    csv_sink.write_copy_csv(src, job_path(spark, data_dir, "copy_csv", "stock_src"))
    return src.select(KEY, csv_sink.copy_line(src).alias("line"))


def export_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the FOOD rows of stock_dst as all-text CSV with a lower-case header."""
    dst = read_table(spark, data_dir, "stock_dst").where(F.col("category") == "FOOD")
    return csv_sink.export_result_csv(dst, job_path(spark, data_dir, "export", "stock_dst_food"))


def copy_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """stock_src as read back from its bulk-load CSV files; rows that the files lose or change
    are written as findings."""
    src = read_table(spark, data_dir, "stock_src")
    home = job_path(spark, data_dir, "copy_round_trip")
    csv_sink.write_copy_files(src, f"{home}/csv")
    reloaded = read_copy_csv(spark, f"{home}/csv", src.schema)
    diff.diff_results(src, reloaded).write.mode("overwrite").parquet(f"{home}/findings")
    return reloaded


def write_csv_shards(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """stock_dst in ``n`` headerless CSV files of equal size, with the records found in each."""
    path = job_path(spark, data_dir, "csv_shards", str(n))
    csv_sink.write_copy_files(read_table(spark, data_dir, "stock_dst"), path, files=n, header=False)
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("int")
    found = read_records(spark, path, header=False).groupBy(number.alias("file_no")).agg(F.count(F.lit(1)).alias("rows"))
    every = spark.range(n).select(F.col("id").cast("int").alias("file_no"))  # Spark writes no file without rows
    return every.join(found, "file_no", "left").select("file_no", F.coalesce("rows", F.lit(0)).alias("rows"))


def diff_by_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The findings of diff_tables, without shuffling rows that are equal on both sides."""
    return digest_diff(*_sides(spark, data_dir), [KEY])


def repair_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target with only its faulty rows replaced. The actions, the removed rows and what still
    differs after the repair are written beside it."""
    src, dst = _sides(spark, data_dir)
    home = job_path(spark, data_dir, "repair", "stock_dst")
    repair.repair_actions(src, dst, KEY).write.mode("overwrite").parquet(f"{home}/actions")
    repaired, removed = repair.apply_repair(src, dst, KEY, spark.read.parquet(f"{home}/actions"))
    removed.write.mode("overwrite").parquet(f"{home}/removed")
    repaired.write.mode("overwrite").parquet(f"{home}/repaired")
    table = spark.read.parquet(f"{home}/repaired")
    repair.repair_actions(src, table.drop("action"), KEY).write.mode("overwrite").parquet(f"{home}/left")
    return table.select(KEY, "action", *(c for c in src.columns if c != KEY))


def recopy_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest key ranges of stock_src that must be copied again."""
    src, dst = _sides(spark, data_dir)
    actions = written(repair.repair_actions(src, dst, KEY), "recopy_ranges")
    return repair.recopy_ranges(src, actions, KEY)
