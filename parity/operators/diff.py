"""Keyed and keyless diffs between a source table and its copy.

The keyed diff groups both sides on the normalized key in one shuffle. Each key
carries its row count per side and one row per side, so a hot key that holds a
large share of the rows is collapsed map-side by partial aggregation and never
fans out into row pairs. Only keys present once on each side are compared column
by column, with the type-aware rules of :mod:`parity.functions.equality`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.equality import values_equal
from parity.functions.text import trim_ws, value_text

STATUS_DUPLICATE = "duplicate_key"
STATUS_MISSING_IN_TARGET = "missing_in_target"
STATUS_MISSING_IN_SOURCE = "missing_in_source"
STATUS_CHANGED = "changed"


@dataclass(frozen=True)
class ComparedColumn:
    position: int
    name: str
    is_key: bool


def _field_map(df: DataFrame) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in df.schema.fields}


def select_compared(
    src: DataFrame,
    dst: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
) -> list[ComparedColumn]:
    """Columns a diff compares: keys first, then the given list (or all columns common
    to both sides) in source order, minus keys and ignored names. Names match without
    regard to case and use the source spelling."""
    if not keys:
        raise ValueError("a keyed diff needs at least one key column")
    src_fields = _field_map(src)
    dst_fields = _field_map(dst)
    for k in keys:
        if k.lower() not in src_fields or k.lower() not in dst_fields:
            raise ValueError(f"key column {k!r} is missing on one side")
    key_set = {k.lower() for k in keys}
    ignored = {c.lower() for c in ignore}
    wanted = {c.lower() for c in compare} if compare else None
    chosen = [ComparedColumn(i + 1, src_fields[k.lower()].name, True) for i, k in enumerate(keys)]
    for f in src.schema.fields:
        low = f.name.lower()
        if low in key_set or low in ignored or low not in dst_fields:
            continue
        if wanted is not None and low not in wanted:
            continue
        chosen.append(ComparedColumn(len(chosen) + 1, f.name, False))
    return chosen


def compared_columns_frame(spark, chosen: Sequence[ComparedColumn]) -> DataFrame:
    """The column choice as a small table (one row per column of the schema)."""
    return spark.createDataFrame(
        [(c.position, c.name, c.is_key) for c in chosen],
        "position int, column_name string, is_key boolean",
    )


def key_column(df: DataFrame, name: str) -> Column:
    """A key column normalized for matching: strings are trimmed of white space."""
    f = _field_map(df)[name.lower()]
    c = F.col(f"`{f.name}`")
    return trim_ws(c) if isinstance(f.dataType, T.StringType) else c


@dataclass(frozen=True)
class KeyedPairs:
    """Both sides grouped by key: ``n_source``, ``n_target`` and one row ``s``/``t`` per side."""

    frame: DataFrame
    keys: list[str]
    columns: list[str]
    src_types: dict[str, T.DataType]
    dst_types: dict[str, T.DataType]


_LONGEST_PLAIN = 64


def _digest_of_long(c: Column, data_type: T.DataType) -> Column:
    """A trimmed text or a binary that is equal to another exactly when the originals are, with
    long values as SHA-256 digests (which are longer than any value left as it is)."""
    value = trim_ws(c) if isinstance(data_type, T.StringType) else c
    digest = F.concat(F.lit("sha256:"), F.sha2(value.cast("binary"), 256)).cast(data_type)
    return F.when(F.length(value) > _LONGEST_PLAIN, digest).otherwise(value)


def pair_by_key(
    src: DataFrame,
    dst: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
    keep_values: bool = True,
) -> KeyedPairs:
    """Both sides grouped by key. Without ``keep_values``, long texts and binaries are
    replaced by digests, which is enough to tell whether they are equal."""
    chosen = select_compared(src, dst, keys, compare, ignore)
    key_names = [c.name for c in chosen if c.is_key]
    cols = [c.name for c in chosen if not c.is_key]
    sf, df_ = _field_map(src), _field_map(dst)
    src_names = {c: sf[c.lower()].name for c in cols}
    dst_names = {c: df_[c.lower()].name for c in cols}

    def row_type(df: DataFrame, names: dict[str, str]) -> T.StructType:
        fm = _field_map(df)
        return T.StructType([T.StructField(c, fm[names[c].lower()].dataType) for c in cols])

    src_row_type = row_type(src, src_names)
    dst_row_type = row_type(dst, dst_names)

    def value(name: str, c: str) -> Column:
        types = {type(src_row_type[c].dataType), type(dst_row_type[c].dataType)}
        if keep_values or types not in ({T.StringType}, {T.BinaryType}):
            return F.col(f"`{name}`")
        return _digest_of_long(F.col(f"`{name}`"), src_row_type[c].dataType)

    s_side = src.select(
        *[key_column(src, k).alias(k) for k in key_names],
        F.lit(True).alias("_is_source"),
        F.struct(*[value(src_names[c], c).alias(c) for c in cols]).alias("s"),
        F.lit(None).cast(dst_row_type).alias("t"),
    )
    t_side = dst.select(
        *[key_column(dst, k).alias(k) for k in key_names],
        F.lit(False).alias("_is_source"),
        F.lit(None).cast(src_row_type).alias("s"),
        F.struct(*[value(dst_names[c], c).alias(c) for c in cols]).alias("t"),
    )
    grouped = (
        s_side.unionByName(t_side)
        .groupBy(*key_names)
        .agg(
            F.count_if(F.col("_is_source")).alias("n_source"),
            F.count_if(~F.col("_is_source")).alias("n_target"),
            F.first("s", ignorenulls=True).alias("s"),
            F.first("t", ignorenulls=True).alias("t"),
        )
    )
    return KeyedPairs(
        grouped,
        key_names,
        cols,
        {f.name: f.dataType for f in src_row_type.fields},
        {f.name: f.dataType for f in dst_row_type.fields},
    )


def _equal_exprs(p: KeyedPairs) -> list[tuple[str, Column]]:
    return [
        (c, values_equal(F.col(f"s.`{c}`"), F.col(f"t.`{c}`"), p.src_types[c], p.dst_types[c]))
        for c in p.columns
    ]


def _status(p: KeyedPairs, diff_fields: Column) -> Column:
    n_s, n_t = F.col("n_source"), F.col("n_target")
    return (
        F.when((n_s > 1) | (n_t > 1), F.lit(STATUS_DUPLICATE))
        .when(n_t == 0, F.lit(STATUS_MISSING_IN_TARGET))
        .when(n_s == 0, F.lit(STATUS_MISSING_IN_SOURCE))
        .when(F.size(diff_fields) > 0, F.lit(STATUS_CHANGED))
    )


def _diff_fields(p: KeyedPairs) -> Column:
    names = [F.when(~eq, F.lit(c)) for c, eq in _equal_exprs(p)]
    if not names:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*names))


def findings_with_all_keys(p: KeyedPairs) -> DataFrame:
    """Every key with its status (NULL when it has no finding), diff_fields, counts and rows."""
    single = (F.col("n_source") == 1) & (F.col("n_target") == 1)
    fields = F.when(single, _diff_fields(p)).otherwise(F.array().cast("array<string>"))
    out = p.frame.select(*p.keys, fields.alias("diff_fields"), "n_source", "n_target", "s", "t")
    return out.withColumn("status", _status(p, F.col("diff_fields")))


def findings(p: KeyedPairs) -> DataFrame:
    """One row per key with a finding: key columns, status, diff_fields, n_source, n_target."""
    return findings_with_all_keys(p).where(F.col("status").isNotNull())


def diff_tables(
    src: DataFrame,
    dst: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
    where: str | None = None,
) -> DataFrame:
    """Keyed diff: ``missing_in_target``, ``missing_in_source``, ``duplicate_key`` or
    ``changed`` per key, with the unequal columns in source order. A table diffed with
    itself gives no rows. ``where`` is one predicate applied to both sides."""
    if where and where.strip():
        src, dst = src.where(where), dst.where(where)
    p = pair_by_key(src, dst, keys, compare, ignore, keep_values=False)
    return findings(p).select(*p.keys, "status", "diff_fields", "n_source", "n_target")


def cells_of_findings(p: KeyedPairs, found: DataFrame) -> DataFrame:
    """One row per differing cell of ``changed`` keys, with both sides' printed values."""
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                value_text(F.col(f"s.`{c}`"), p.src_types[c]).alias("source_value"),
                value_text(F.col(f"t.`{c}`"), p.dst_types[c]).alias("target_value"),
            )
            for c in p.columns
        ]
    )
    changed = found.where(F.col("status") == STATUS_CHANGED)
    # Build the cells in a projection (whose code is split into small methods), then inline.
    with_cells = changed.select(*p.keys, "diff_fields", cells.alias("_cells"))
    exploded = with_cells.select(*p.keys, "diff_fields", F.inline("_cells"))
    return exploded.where(F.array_contains(F.col("diff_fields"), F.col("column_name"))).select(
        *p.keys, "column_name", "source_value", "target_value"
    )


def diff_cells(
    src: DataFrame,
    dst: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """One row per differing cell of each ``changed`` key, values printed as text."""
    p = pair_by_key(src, dst, keys, compare, ignore)
    return cells_of_findings(p, findings(p))


def flag_unequal(
    src: DataFrame,
    dst: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Equality of every compared column, for keys present exactly once on each side."""
    p = pair_by_key(src, dst, keys, compare, ignore, keep_values=False)
    flags = F.array(
        *[F.struct(F.lit(c).alias("column_name"), eq.alias("equal")) for c, eq in _equal_exprs(p)]
    )
    single = p.frame.where((F.col("n_source") == 1) & (F.col("n_target") == 1))
    return single.select(*p.keys, F.inline(flags))


def diff_summary(
    src: DataFrame,
    dst: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """One row: source rows, keys with any finding, and whether the tables are identical."""
    p = pair_by_key(src, dst, keys, compare, ignore, keep_values=False)
    single = (F.col("n_source") == 1) & (F.col("n_target") == 1)
    fields = F.when(single, _diff_fields(p)).otherwise(F.array().cast("array<string>"))
    flagged = p.frame.select("n_source", _status(p, fields).isNotNull().alias("found"))
    return flagged.agg(
        F.coalesce(F.sum("n_source"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.count_if("found").alias("differing_keys"),
    ).withColumn("identical", F.col("differing_keys") == 0)


def missing_rows(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose normalized key matches no target row, all columns unchanged."""
    names = [f"_k{i}" for i in range(len(keys))]
    s = src.select("*", *[key_column(src, k).alias(n) for k, n in zip(keys, names)])
    # Distinct target keys: repeated keys collapse map-side before the shuffle.
    d = dst.select(*[key_column(dst, k).alias(n) for k, n in zip(keys, names)]).distinct()
    cond = [s[n].eqNullSafe(d[n]) for n in names]
    return s.join(d, cond, "left_anti").drop(*names)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their count and whether all copies agree
    in every column (NULL equals NULL, NaN equals NaN, strings untrimmed)."""
    names = list(keys)
    normalized = df.select(
        *[key_column(df, k).alias(f"_k_{k}") for k in names],
        *[F.col(f"`{c}`") for c in df.columns],
    )
    per_row = normalized.groupBy(*normalized.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*[f"_k_{k}" for k in names]).agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_key.where(F.col("n") > 1).select(
        *[F.col(f"_k_{k}").alias(k) for k in names],
        F.col("n").cast("bigint").alias("n"),
        (F.col("_distinct") == 1).alias("identical"),
    )


def diff_results(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keyless multiset diff: each distinct row seen more often on one side, with the surplus.

    NULL equals NULL; values compare exactly. One shuffle of the union, pre-aggregated."""
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_l").alias("_left_rows"), F.sum("_r").alias("_right_rows"))
    return counts.where(F.col("_left_rows") != F.col("_right_rows")).select(
        F.when(F.col("_left_rows") > F.col("_right_rows"), F.lit("left_only")).otherwise(F.lit("right_only")).alias(
            "side"
        ),
        *cols,
        F.abs(F.col("_left_rows") - F.col("_right_rows")).cast("bigint").alias("n"),
    )
