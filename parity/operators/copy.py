"""Copying tables: column folding, constraint checks with a rejects table, counts.

A copy is one stage without a shuffle: read, fold names, repair text, check the
target's constraints and write. Rows that the target would refuse are split off
by the same expressions that check them, so every input row lands either in the
target or in the rejects table, whatever the batch size.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

REASON_TOO_LONG = "too_long"
REASON_BAD_FORMAT = "bad_format"
REASON_NULL = "not_null"


def fold_columns(df: DataFrame, case: str) -> DataFrame:
    """Rename every column to the target's case: ``upper`` (Oracle) or ``lower`` (PostgreSQL).

    Only ASCII letters change; values, types and order stay."""
    if case not in ("upper", "lower"):
        raise ValueError("case must be 'upper' or 'lower'")

    def fold(name: str) -> str:
        return "".join(
            (ch.upper() if case == "upper" else ch.lower()) if ch.isascii() else ch for ch in name
        )

    return df.toDF(*[fold(c) for c in df.columns])


def filter_rows(df: DataFrame, where: str | None) -> DataFrame:
    """Apply one user predicate; a blank predicate keeps all rows."""
    return df.where(where) if where and where.strip() else df


@dataclass(frozen=True)
class Rule:
    """One target constraint on one column, as a Spark predicate that holds for good values."""

    column: str
    reason: str
    ok: Column


def max_length(column: str, n: int) -> Rule:
    c = F.col(column)
    return Rule(column, REASON_TOO_LONG, c.isNull() | (F.char_length(c) <= n))


def matches(column: str, pattern: str) -> Rule:
    c = F.col(column)
    return Rule(column, REASON_BAD_FORMAT, c.isNotNull() & c.rlike(f"\\A(?:{pattern})\\z"))


def max_integer_digits(column: str, n: int) -> Rule:
    c = F.col(column)
    return Rule(column, REASON_TOO_LONG, c.isNull() | (F.abs(c) < F.lit(10**n)))


def not_null(column: str) -> Rule:
    return Rule(column, REASON_NULL, F.col(column).isNotNull())


def violations(rules: Sequence[Rule]) -> Column:
    """Array of (column_name, reason) for the rules a row breaks; empty when it is good."""
    if not rules:
        return F.array().cast("array<struct<column_name:string,reason:string>>")
    items = [
        F.when(~r.ok, F.struct(F.lit(r.column).alias("column_name"), F.lit(r.reason).alias("reason")))
        for r in rules
    ]
    return F.array_compact(F.array(*items))


@dataclass
class TableStore:
    """A target database of Parquet tables under one folder, with a database name."""

    database: str
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.mode(mode).parquet(self.path(table))


@dataclass
class JdbcStore:
    """A target database reached by JDBC (``batchsize`` rows per insert batch)."""

    database: str
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 10000

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        opts = dict(self.properties)
        opts["batchsize"] = str(self.batch_size)
        df.write.mode(mode).jdbc(self.url, table, properties=opts)


def append_with_rejects(
    df: DataFrame,
    rules: Sequence[Rule],
    key: Sequence[str],
    store,
    table: str,
    rejects_table: str,
    mode: str = "append",
) -> dict[str, int]:
    """Land every good row in ``table`` and every bad row, once per broken rule, in
    ``rejects_table``. Returns written and rejected row counts, taken while writing."""
    checked = df.withColumn("_violations", violations(rules))
    obs = Observation(f"append_{uuid.uuid4().hex}")
    observed = checked.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("_violations") == 0).alias("written"),
    )
    store.write(observed.where(F.size("_violations") == 0).drop("_violations"), table, mode)
    rejects = checked.where(F.size("_violations") > 0).select(
        *[F.col(k) for k in key], F.inline("_violations")
    )
    store.write(rejects, rejects_table, mode)
    got = obs.get
    return {"source_rows": int(got["rows"]), "copied_rows": int(got["written"]),
            "rejected_rows": int(got["rows"]) - int(got["written"])}


@dataclass(frozen=True)
class CopyMapping:
    source_table: str
    target_table: str


def copy_tables(
    spark: SparkSession,
    read_source,
    mappings: Sequence[CopyMapping],
    store,
    expect_database: str,
    prepare=None,
    rules_for=None,
    key_for=None,
    where: str | None = None,
) -> DataFrame:
    """Copy tables in order under new names and report per-table counts and status.

    ``read_source(name)`` gives the source DataFrame; ``prepare(df)`` turns it into the
    target's shape (folded names, repaired text). Rows breaking ``rules_for(name)`` go
    to ``<target>_rejects``. A target whose database name is not ``expect_database``
    is refused. A rerun replaces the target, and one failed table does not stop the rest.
    Status is ``success`` only when every source row was copied.
    """
    if store.database != expect_database:
        raise ValueError(
            f"target database {store.database!r} is not the expected {expect_database!r}"
        )
    results = []
    for m in mappings:
        try:
            src = filter_rows(read_source(m.source_table), where)
            if prepare is not None:
                src = prepare(src)
            rules = rules_for(m.source_table) if rules_for else []
            key = key_for(m.source_table) if key_for else []
            counts = append_with_rejects(
                src, rules, key, store, m.target_table, f"{m.target_table}_rejects", mode="overwrite"
            )
            status = "success" if counts["source_rows"] == counts["copied_rows"] else "incomplete"
            results.append((m.source_table, m.target_table, counts["source_rows"],
                            counts["copied_rows"], counts["rejected_rows"], status))
        except Exception:  # a failed table is reported and the next one is copied
            log.exception("copying %s to %s failed", m.source_table, m.target_table)
            results.append((m.source_table, m.target_table, None, None, None, "failed"))
    return spark.createDataFrame(
        results,
        "source_table string, target_table string, source_rows bigint, copied_rows bigint, "
        "rejected_rows bigint, status string",
    )


def reconcile_counts(
    pairs: Sequence[tuple[str, DataFrame, str, DataFrame]], where: str | None = None
) -> DataFrame:
    """Filtered row counts of each (source, target) pair, with ``match``/``mismatch``."""
    frames = []
    for s_name, s_df, t_name, t_df in pairs:
        sides = (
            filter_rows(s_df, where).select(F.lit(1).alias("_s"), F.lit(0).alias("_t"))
            .unionByName(filter_rows(t_df, where).select(F.lit(0).alias("_s"), F.lit(1).alias("_t")))
        )
        counts = sides.agg(
            F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_count"),
            F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("target_count"),
        )
        frames.append(
            counts.select(
                F.lit(s_name).alias("source_table"),
                F.lit(t_name).alias("target_table"),
                "source_count",
                "target_count",
                F.when(F.col("source_count") == F.col("target_count"), F.lit("match"))
                .otherwise(F.lit("mismatch"))
                .alias("status"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
