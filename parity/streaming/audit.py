"""Polling a growing audit trail past a stored high-water mark.

An audit table is read through a plain (JDBC or Parquet) source, so it is polled:
each poll reads rows with ``scn >= mark`` (the filter reaches the source), keeps
the audited DML, removes repeats, drops rows already delivered at the mark's SCN,
and writes the new rows to a folder with the poll's number. The mark is appended to a
small mark table after the write, one row for each poll that delivered something, so
their count numbers the next poll. All state lives in Spark tables, so the folder may be
on any file system Spark reads. A poll replayed after a crash has the same number and
replaces its own folder, so rows are neither lost nor delivered twice, and late rows of
an already seen second are still picked up.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators import audit
from parity.tables import path_exists


@dataclass
class AuditPoller:
    spark: SparkSession
    read_source: Callable[[], DataFrame]
    owners: list[str]
    root: str
    interval_seconds: float = 5.0

    def load_mark(self) -> tuple[int | None, int]:
        """The stored high-water mark (the greatest SCN in the mark table) and the number of
        polls that have delivered rows."""
        if not path_exists(self.spark, f"{self.root}/marks"):
            return None, 0
        marks = self.spark.read.parquet(f"{self.root}/marks")
        top, polls = marks.agg(F.max("scn"), F.count(F.lit(1))).first()
        return top, polls

    def _store_mark(self, scn: int | None) -> None:
        # Marks are appended, never replaced, so a crash cannot lose the stored one.
        mark = self.spark.range(1).select(F.lit(scn).cast("bigint").alias("scn"))
        mark.write.mode("append").parquet(f"{self.root}/marks")

    def delivered(self, exclude: str | None = None) -> DataFrame | None:
        """Rows delivered by earlier polls (all poll folders but ``exclude``)."""
        if not path_exists(self.spark, f"{self.root}/rows"):
            return None
        rows = self.spark.read.parquet(f"{self.root}/rows")
        if exclude is not None:
            rows = rows.where(F.col("poll") != F.lit(exclude))
        return rows.drop("poll")

    def poll(self) -> int:
        """One poll; returns the number of new rows delivered."""
        mark, polls = self.load_mark()
        src = self.read_source()
        if mark is not None:
            src = src.where(F.col("scn") >= F.lit(mark))
        rows = audit.distinct_audit_rows(audit.filter_audit_rows(src, self.owners))
        name = f"p{polls}"
        seen = self.delivered(exclude=name)
        if seen is not None:
            at_mark = seen if mark is None else seen.where(F.col("scn") == F.lit(mark))
            cond = [rows[c].eqNullSafe(at_mark[c]) for c in audit.DISTINCT_FIELDS]
            rows = rows.join(at_mark, cond, "left_anti")
        folder = f"{self.root}/rows/poll={name}"
        rows.write.mode("overwrite").parquet(folder)
        stats = self.spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("n"), F.max("scn").alias("top")).first()
        if stats["n"]:
            self._store_mark(stats["top"])
        return int(stats["n"])

    def run(self, max_polls: int | None = None, stop_when_idle: bool = True) -> None:
        """Poll every ``interval_seconds`` until a poll finds nothing (or ``max_polls``)."""
        done = 0
        while max_polls is None or done < max_polls:
            got = self.poll()
            done += 1
            if got == 0 and stop_when_idle:
                return
            time.sleep(self.interval_seconds if max_polls is None or done < max_polls else 0)

    def all_rows(self) -> DataFrame:
        """Every delivered row so far."""
        seen = self.delivered()
        if seen is None:
            schema = audit.distinct_audit_rows(self.read_source()).schema
            return self.spark.createDataFrame([], schema)
        return seen
