"""A stored table that follows a change log batch by batch without being rebuilt.

The table lies in buckets of its key. A batch of changes writes a new version of the buckets it
touches and then a commit that names them; all others stay as they are. A batch that is repeated
after a failure starts from the versions before it and replaces its own, so nothing is lost or
applied twice. Every key keeps the offset up to which it has been applied, deleted keys included,
and the digests of applied records show which later ones are mere repeats. Versions that newer
ones replace stay on disk until the folder's retention removes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.tables import path_exists
from parity.workspace import written

UPSERTS, DELETES = ("c", "r", "u"), ("d",)
_FIRST = -1  # the version that holds the copied table


@dataclass
class KeyedStore:
    """A table in buckets of ``key`` under ``root``; all its columns but the last two are the table's.
    ``applied`` is the offset up to which a row's key is up to date, ``deleted`` marks a key without rows."""

    spark: SparkSession
    root: str
    key: str
    buckets: int = 64

    def bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast("string")), F.lit(self.buckets)).cast("int")

    def start(self, table: DataFrame) -> None:
        """Begin with a copy of ``table``, unless the store has begun already."""
        self.begin(table.withColumns({"applied": F.lit(None).cast("long"), "deleted": F.lit(False)}))

    def begin(self, rows: DataFrame) -> None:
        """Begin with ``rows`` as they are, unless the store has begun already."""
        if not path_exists(self.spark, f"{self.root}/schema"):
            self.write(rows, _FIRST)
            rows.limit(0).write.mode("overwrite").parquet(f"{self.root}/schema")

    def write(self, rows: DataFrame, batch: int) -> None:
        """Store new versions of all buckets that ``rows`` fill, then commit them."""
        path = f"{self.root}/rows/batch={batch}"
        placed = rows.withColumn("bucket", self.bucket_of(F.col(self.key)))
        placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        if not rows.isEmpty():
            filled = self.spark.read.parquet(path).select("bucket").distinct()
            filled.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/batch={batch}")

    def read(self, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        """The stored rows as of the batches before ``before``, from the buckets ``only``."""
        schema, latest = self.spark.read.parquet(f"{self.root}/schema").schema, []
        if path_exists(self.spark, f"{self.root}/commits"):
            commits = self.spark.read.parquet(f"{self.root}/commits").where("true" if before is None else F.col("batch") < before)
            latest = commits.groupBy("bucket").agg(F.max("batch").alias("batch")).collect()  # one row a bucket
        paths = [f"{self.root}/rows/batch={r['batch']}/bucket={r['bucket']}" for r in latest if only is None or r["bucket"] in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def table(self) -> DataFrame:
        """The table as it stands."""
        return self.read().where("NOT deleted").drop("applied", "deleted")


def unseen(store: KeyedStore, records: DataFrame, batch: int) -> DataFrame:
    """``records`` (topic, msg_key, msg_value and more) without those that an earlier batch held at
    an earlier offset. Remembers the digests of this batch, by buckets of ``msg_key``."""
    digest = F.unhex(F.sha2(F.to_json(F.struct("topic", "msg_key", "msg_value")), 256))
    records = records.where("msg_value IS NOT NULL").withColumns({"digest": digest, "bucket": store.bucket_of(F.coalesce("msg_key", F.lit("")))})
    records = written(records, "catch_up")
    fresh = records
    if path_exists(store.spark, f"{store.root}/seen"):
        touched = [r["bucket"] for r in records.select("bucket").distinct().collect()]  # at most one a bucket
        seen = store.spark.read.parquet(f"{store.root}/seen").where((F.col("batch") < batch) & F.col("bucket").isin(touched))
        fresh = records.join(seen.select("digest").distinct(), "digest", "left_anti")
    news = fresh.select("digest", "bucket").distinct().repartition("bucket")
    news.write.mode("overwrite").partitionBy("bucket").parquet(f"{store.root}/seen/batch={batch}")
    return fresh.drop("digest", "bucket")


def catch_up(store: KeyedStore, changes: DataFrame, batch: int) -> None:
    """Apply a batch of changes (key, kafka_offset, op, row) to the stored table.

    Per key they apply in order of offset. An upsert writes the fields of ``row`` that the table
    has into all rows with the key, which keep their other columns, or adds a row if there is none;
    a delete removes the key's rows. Changes up to the offset that a key has reached are ignored,
    as are other ops and changes without a key.
    """
    is_delete = F.col("op").isin(*DELETES)
    last = changes.where(F.col("key").isNotNull() & F.col("op").isin(*UPSERTS, *DELETES)).groupBy("key").agg(
        F.max("kafka_offset").alias("offset"), F.max_by(F.struct("op", "row"), "kafka_offset").alias("last"), F.max(F.when(is_delete, F.col("kafka_offset"))).alias("deleted_at")
    )
    last = written(last.select("key", "offset", "last.op", "last.row", "deleted_at", store.bucket_of(F.col("key")).alias("bucket")), "catch_up")
    touched = [r["bucket"] for r in last.select("bucket").distinct().collect()]  # at most one a bucket
    if not touched:
        return
    stored = store.read(before=batch, only=touched)
    reached = stored.groupBy(F.col(store.key).alias("key")).agg(F.max("applied").alias("reached"), F.count_if(~F.col("deleted")).alias("live"))
    due = last.drop("bucket").join(reached, "key", "left").where(F.col("reached").isNull() | (F.col("offset") > F.col("reached")))
    emptied = F.col("deleted_at").isNotNull() & (F.col("reached").isNull() | (F.col("deleted_at") > F.col("reached")))
    due = due.withColumn("new", emptied | (F.coalesce("live", F.lit(0)) == 0))
    due = due.select("key", "offset", "row", "new", F.col("op").isin(*DELETES).alias("gone"))

    fields = set(changes.schema["row"].dataType.names) - {store.key}

    def columns(own: Column | None, gone: Column) -> list[Column]:
        """The table's columns after a change; ``own`` tells rows without one."""
        found = []
        for f in stored.schema:
            old = F.lit(None).cast(f.dataType) if own is None else F.col(f.name)
            if f.name == store.key:
                found.append((F.col("key") if own is None else old).cast(f.dataType).alias(f.name))
            elif f.name in ("applied", "deleted"):
                value = F.col("offset") if f.name == "applied" else gone
                found.append((value if own is None else F.when(own, old).otherwise(value)).alias(f.name))
            elif f.name in fields:
                value = F.when(~gone, F.col(f"row.{f.name}").cast(f.dataType))
                found.append((value if own is None else F.when(own, old).otherwise(value)).alias(f.name))
            else:
                found.append(old.alias(f.name))
        return found

    joined = stored.join(due, stored[store.key] == due["key"], "left")
    kept = joined.where("key IS NULL OR NOT (new OR gone OR deleted)").select(columns(F.col("offset").isNull(), F.lit(False)))
    added = due.where("new OR gone").select(columns(None, F.col("gone")))
    store.write(kept.unionByName(added), batch)
