"""A keyed diff that shuffles little more than the rows that differ.

Both tables are dealt into buckets by key, and each bucket is summed up to a few numbers where its
rows lie. Only buckets whose sums disagree are split further, and only the rows of small buckets
that still disagree meet in the diff itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.text import trim_ws, value_text
from parity.operators.diff import diff_tables, key_column, select_compared

#: Buckets of the first level; their numbers are broadcast, which takes a few MB at most.
_BUCKETS = 1 << 17
#: Parts into which a bucket is split. With 11 million rows a part holds less than one on average.
_SPLIT = 1 << 12


def diff_by_digests(src: DataFrame, dst: DataFrame, keys: Sequence[str], compare: Sequence[str] | None = None, ignore: Sequence[str] = ()) -> DataFrame:
    """The findings of :func:`parity.operators.diff.diff_tables`, for a source whose keys are unique.

    Each table is read three times, but what is shuffled grows with the number of buckets and of
    differences, not with the rows. Rows that are equal only within a tolerance count as
    different until the diff itself compares them.
    """
    chosen = select_compared(src, dst, keys, compare, ignore)
    types = [{f.name.lower(): f for f in df.schema} for df in (src, dst)]

    def value(df: DataFrame, fields: dict[str, T.StructField], name: str) -> Column:
        field = fields[name.lower()]
        c = F.col(f"`{field.name}`")
        if len({type(t[name.lower()].dataType) for t in types}) > 1 or isinstance(field.dataType, T.DecimalType):
            return value_text(c, field.dataType, trim_strings=True)
        return trim_ws(c) if isinstance(field.dataType, T.StringType) else c

    def side(df: DataFrame, fields: dict[str, T.StructField], sign: int) -> DataFrame:
        key = [key_column(df, c.name).cast("string") for c in chosen if c.is_key]
        key = F.to_json(F.array(*key))
        values = [value(df, fields, c.name) for c in chosen]
        nulls = F.concat(*(F.when(v.isNull(), "1").otherwise("0") for v in values))  # hashes pass over nulls
        digest = F.xxhash64(*values, nulls)
        bucket = F.pmod(F.xxhash64(key), F.lit(_BUCKETS))
        part = F.pmod(F.xxhash64(F.lit(1), key), F.lit(_SPLIT))
        return df.select("*", bucket.alias("_bucket"), part.alias("_part"), digest.alias("_digest"), F.lit(sign).cast("long").alias("_sign"))

    sides = side(src, types[0], 1), side(dst, types[1], -1)

    def unequal(by: list[str], sides: Sequence[DataFrame]) -> DataFrame:
        rows = sides[0].select(*by, "_digest", "_sign").unionByName(sides[1].select(*by, "_digest", "_sign"))
        half = F.lit(1 << 32)
        sums = [F.sum("_sign"), F.sum(F.col("_sign") * F.pmod("_digest", half)), F.sum(F.col("_sign") * F.shiftright("_digest", 32))]
        sums = rows.groupBy(*by).agg(*(s.alias(f"_sum{i}") for i, s in enumerate(sums)))
        return sums.where("_sum0 <> 0 OR _sum1 <> 0 OR _sum2 <> 0").select(*by)

    buckets = F.broadcast(unequal(["_bucket"], sides))  # at most _BUCKETS numbers
    near = [s.join(buckets, "_bucket", "left_semi") for s in sides]
    parts = unequal(["_bucket", "_part"], near)
    left = [s.join(parts, ["_bucket", "_part"], "left_semi").select(df.columns) for s, df in zip(near, (src, dst))]
    return diff_tables(*left, keys, compare, ignore)
