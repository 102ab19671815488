"""Change-data-capture records: decoding, labelling, comparing, routing and applying.

Records arrive as Kafka rows ``(topic, kafka_partition, kafka_offset, kafka_ts,
msg_key, msg_value)``. The value is a change envelope ``{before, after, source, op,
ts_ms}``, either bare or wrapped as ``{"schema": ..., "payload": {...}}``. Images
are parsed into ``map<string, variant>`` so that JSON types survive (a number and a
string holding digits stay different) and are shown as ``map<string, string>``.
Everything runs as built-in expressions over the whole record set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.exprs import let
from parity.functions.text import micros_to_utc_ntz, timestamp_text
from parity.operators.ranking import rank_in_group, top_k_per_group

COORDS = ["topic", "kafka_partition", "kafka_offset"]
OP_LABELS = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT"}

# Name parts that mark a field as an epoch-microsecond time (matched ignoring case).
TIME_FIELD_PARTS = ["DATETIME", "TIMESTAMP", "DATE", "ALLOCATED_YMD", "POST_TERM_TO", "POST_TERM_FROM"]
MAX_EPOCH_MICROS = 2147483647000000

_IMAGE_TYPE = "map<string,variant>"


def distinct_records(events: DataFrame) -> DataFrame:
    """Drop re-read records (same coordinates) and re-sent values (same topic, key and
    value at a later offset): the earliest offset of each value is kept. Tombstones
    (NULL values) are left out."""
    earliest = (
        events.where(F.col("msg_value").isNotNull())
        .groupBy("topic", "msg_key", "msg_value")
        .agg(F.min(F.struct("kafka_offset", "kafka_partition", "kafka_ts")).alias("_first"))
    )
    return earliest.select(
        "topic",
        F.col("_first.kafka_partition").alias("kafka_partition"),
        F.col("_first.kafka_offset").alias("kafka_offset"),
        F.col("_first.kafka_ts").alias("kafka_ts"),
        "msg_key",
        "msg_value",
    )


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Add ``_env`` (the envelope as a variant, NULL when the record is not decodable).

    Parsed values come out of generators, so each JSON text is parsed once and later
    filters are not pushed below (and re-evaluated inside) the parse.
    """
    parsed = records.select(
        *records.columns, F.inline(F.array(F.struct(F.try_parse_json("msg_value").alias("_v"))))
    )
    v = F.col("_v")
    payload = F.try_variant_get(v, "$.payload", "variant")
    with_payload = parsed.select(
        *records.columns, "_v", F.inline(F.array(F.struct(payload.alias("_p"))))
    )
    p = F.col("_p")
    # A document that is not an object has no op field, so the op test also rejects it.
    env = F.when(F.schema_of_variant(p).startswith("OBJECT"), p).otherwise(v)
    op = F.try_variant_get(env, "$.op", "variant")
    good = (
        v.isNotNull()
        & op.isNotNull()
        & (F.schema_of_variant(op) == "STRING")
    )
    return with_payload.select(
        *records.columns, F.inline(F.array(F.struct(F.when(good, env).alias("_env"))))
    )


def decoded_records(events: DataFrame) -> DataFrame:
    """Decodable records with op, connector, source_table, ts_ms, source_ts_ms, log_position (the
    change's place in its database's log) and typed images ``before_v`` / ``after_v``
    (``map<string, variant>``)."""
    return decode_distinct(distinct_records(events))


def decode_distinct(records: DataFrame) -> DataFrame:
    """:func:`decoded_records` of records without repeats."""
    parsed = parse_envelopes(records).where(F.col("_env").isNotNull())
    env = F.col("_env")
    fields = F.struct(
        F.try_variant_get(env, "$.op", "string").alias("op"),
        F.try_variant_get(env, "$.source.connector", "string").alias("connector"),
        F.concat(
            F.try_variant_get(env, "$.source.schema", "string"),
            F.lit("."),
            F.try_variant_get(env, "$.source.table", "string"),
        ).alias("source_table"),
        F.try_variant_get(env, "$.ts_ms", "bigint").alias("ts_ms"),
        F.try_variant_get(env, "$.source.ts_ms", "bigint").alias("source_ts_ms"),
        F.coalesce(
            F.try_variant_get(env, "$.source.scn", "bigint"), F.try_variant_get(env, "$.source.lsn", "bigint")
        ).alias("log_position"),
        F.try_variant_get(env, "$.before", _IMAGE_TYPE).alias("before_v"),
        F.try_variant_get(env, "$.after", _IMAGE_TYPE).alias("after_v"),
    )
    return parsed.select(*COORDS, "kafka_ts", "msg_key", F.inline(F.array(fields)))


def image_text(image: Column) -> Column:
    """An image as ``map<string,string>``: strings as is, JSON null as NULL, numbers and
    objects as JSON text."""
    return F.transform_values(image, lambda k, x: x.cast("string"))


def decode_changes(events: DataFrame) -> DataFrame:
    """Decoded records with their coordinates, op, connector, source_table, ts_ms, before, after."""
    d = decoded_records(events)
    return d.select(
        *COORDS, "op", "connector", "source_table", "ts_ms",
        image_text(F.col("before_v")).alias("before"),
        image_text(F.col("after_v")).alias("after"),
    )


def undecodable_records(events: DataFrame) -> DataFrame:
    """Non-null values that are not a JSON object with a string op (after repeats are removed)."""
    return undecodable_distinct(distinct_records(events))


def undecodable_distinct(records: DataFrame) -> DataFrame:
    """:func:`undecodable_records` of records without repeats."""
    return parse_envelopes(records).where(F.col("_env").isNull()).select(*COORDS, "msg_value")


def filter_cdc_tables(decoded: DataFrame, include: Sequence[str], exclude: Sequence[str] = ()) -> DataFrame:
    """Records whose ``schema.table`` fully matches an include pattern and no exclude
    pattern, ignoring case."""
    def any_match(patterns: Sequence[str]) -> Column:
        if not patterns:
            return F.lit(False)
        cond = F.lit(False)
        for p in patterns:
            cond = cond | F.col("source_table").rlike(f"(?i)^(?:{p})$")
        return cond

    return decoded.where(any_match(include) & ~any_match(exclude))


def label(op: Column) -> Column:
    """Readable operation name of a change op."""
    expr = None
    for code, name in OP_LABELS.items():
        expr = F.when(op == code, F.lit(name)) if expr is None else expr.when(op == code, F.lit(name))
    return expr.otherwise(F.lit("UNKNOWN"))


def _is_number(x: Column) -> Column:
    t = F.schema_of_variant(x)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _time_name(k: Column) -> Column:
    up = F.upper(k)
    cond = F.lit(False)
    for part in TIME_FIELD_PARTS:
        cond = cond | up.contains(part)
    return cond


def micros_local_text(micros: Column, offset_hours: int) -> Column:
    """Epoch microseconds as ``yyyy-MM-dd HH:mm:ss.SSS.uuu`` at a fixed UTC offset."""
    local = micros_to_utc_ntz(micros + F.lit(offset_hours * 3_600_000_000))
    return F.regexp_replace(timestamp_text(local, T.TimestampNTZType()), "([0-9]{3})$", ".$1")


def decode_cdc_times(decoded: DataFrame, offset_hours: int = 7) -> DataFrame:
    """One row per converted time field: epoch-microsecond numbers in fields whose name
    marks a time, for both images of c and u and the before image of d. Zero gives ''."""
    images = F.array(
        F.when(F.col("op").isin("c", "u", "d"), F.struct(F.lit("before").alias("image"), F.col("before_v").alias("m"))),
        F.when(F.col("op").isin("c", "u"), F.struct(F.lit("after").alias("image"), F.col("after_v").alias("m"))),
    )
    per_image = decoded.select(*COORDS, F.inline(F.array_compact(images)))
    fields = per_image.select(*COORDS, "image", F.explode("m").alias("field", "v"))
    micros = F.try_variant_get(F.col("v"), "$", "bigint")
    num = F.try_variant_get(F.col("v"), "$", "decimal(38,6)")
    keep = _time_name(F.col("field")) & _is_number(F.col("v")) & (num >= 0) & (num <= F.lit(MAX_EPOCH_MICROS))
    return fields.where(keep).select(
        *COORDS,
        "image",
        "field",
        F.when(micros == 0, F.lit("")).otherwise(micros_local_text(micros, offset_hours)).alias("value_text"),
    )


def _field_ignoring_case(image: Column, name: str) -> Column:
    matches = F.map_values(F.map_filter(image, lambda k, v: F.lower(k) == name.lower()))
    return F.try_element_at(matches, F.lit(1))


def actor(before_v: Column, after_v: Column) -> Column:
    """First non-empty string among update_user_id and delete_user_id of after, then of
    before (names ignoring case), lower-cased."""
    cands = []
    for image in (after_v, before_v):
        for name in ("update_user_id", "delete_user_id"):
            cands.append(
                let(
                    _field_ignoring_case(image, name),
                    lambda x: F.when(
                        (F.schema_of_variant(x) == "STRING") & (x.cast("string") != ""),
                        F.lower(x.cast("string")),
                    ),
                )
            )
    return F.coalesce(*cands)


def attribute_actor(decoded: DataFrame) -> DataFrame:
    return decoded.select(*COORDS, actor(F.col("before_v"), F.col("after_v")).alias("actor"))


def label_changes(decoded: DataFrame) -> DataFrame:
    return decoded.select(*COORDS, "op", label(F.col("op")).alias("operation"))


def _display(x: Column) -> Column:
    text = x.cast("string")
    return F.when(text.isNull(), F.lit("<<NULL>>")).when(text == "", F.lit("<<EMPTY>>")).otherwise(text)


def _typed_text(x: Column) -> Column:
    """JSON text of a value, NULL for absent or JSON null (so that they compare equal)."""
    return F.when(x.isNull() | F.is_variant_null(x), F.lit(None)).otherwise(F.to_json(x))


def changed_fields(decoded: DataFrame) -> DataFrame:
    """One row per field of either image with displayed before and after values."""
    empty = F.create_map().cast(_IMAGE_TYPE)
    b = F.coalesce(F.col("before_v"), empty)
    a = F.coalesce(F.col("after_v"), empty)
    names = F.array_union(F.map_keys(b), F.map_keys(a))
    exploded = decoded.select(*COORDS, b.alias("_b"), a.alias("_a"), F.explode(names).alias("field"))
    bv = F.try_element_at(F.col("_b"), F.col("field"))
    av = F.try_element_at(F.col("_a"), F.col("field"))
    return exploded.select(
        *COORDS,
        "field",
        _display(bv).alias("before_value"),
        _display(av).alias("after_value"),
        (~_typed_text(bv).eqNullSafe(_typed_text(av))).alias("changed"),
    )


def decimal_text(scale: Column, b64: Column) -> Column:
    """Plain-digit text of a variable-scale decimal: base64 big-endian two's complement
    integer u, shown as u / 10^scale with ``scale`` fraction digits."""
    parts = F.struct(scale.alias("s"), F.lower(F.hex(F.unbase64(b64))).alias("h"))
    return let(parts, lambda p: _decimal_from_hex(p["s"], p["h"]))


def _decimal_from_hex(scale: Column, h: Column) -> Column:
    negative = F.substring(h, 1, 1).isin("8", "9", "a", "b", "c", "d", "e", "f")
    # Negative values are read through their one's complement: u = -(~bits + 1).
    bits = F.when(negative, F.translate(h, "0123456789abcdef", "fedcba9876543210")).otherwise(h)

    def magnitude(b: Column) -> Column:
        n = F.length(b)
        low = F.conv(F.when(n > 16, F.substring(b, -16, 16)).otherwise(b), 16, 10).cast("decimal(38,0)")
        high = F.coalesce(
            F.conv(F.when(n > 16, F.substring(b, F.lit(1), n - 16)), 16, 10).cast("decimal(38,0)"),
            F.lit(0).cast("decimal(38,0)"),
        )
        return F.try_add(F.try_multiply(high, F.lit("18446744073709551616").cast("decimal(38,0)")), low)

    def text(q: Column) -> Column:
        mag = F.when(q["neg"], F.try_add(q["mag"], F.lit(1))).otherwise(q["mag"]).cast("decimal(38,0)")
        return let(mag.cast("string"), lambda m: _with_scale(m, scale, q["neg"]))

    parts = F.struct(negative.alias("neg"), magnitude(bits).alias("mag"))
    return F.when(h.isNull(), F.lit(None).cast("string")).otherwise(let(parts, text))


def _with_scale(mag_text: Column, scale: Column, negative: Column) -> Column:
    # Zeros for a negative scale; numbers of over 38 digits are none of Spark's decimals anyway.
    zeros = F.when((scale < 0) & (mag_text != "0"), F.repeat(F.lit("0"), F.least(-scale, F.lit(40)))).otherwise(F.lit(""))
    digits = F.when(F.length(mag_text) < scale + 1, F.lpad(mag_text, scale + 1, "0")).otherwise(mag_text)
    body = F.when(
        scale > 0,
        F.concat(
            F.substring(digits, F.lit(1), F.length(digits) - scale),
            F.lit("."),
            F.substring(digits, F.length(digits) - scale + 1, 1000),
        ),
    ).otherwise(F.concat(digits, zeros))
    return F.when(mag_text.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)
    )


def _decimal_parts(x: Column) -> tuple[Column, Column, Column]:
    """(is a variable-scale decimal, scale, base64 value); only objects have these paths."""
    scale = F.try_variant_get(x, "$.scale", "int")
    value = F.try_variant_get(x, "$.value", "string")
    return scale.isNotNull() & value.isNotNull(), scale, value


def plain_value_text(x: Column) -> Column:
    """Text of an image value for comparison: variable-scale decimals as plain digits."""

    def body(v: Column) -> Column:
        is_dec, scale, value = _decimal_parts(v)
        return F.when(is_dec, decimal_text(scale, value)).otherwise(v.cast("string"))

    return let(x, body)


def decode_cdc_decimals(decoded: DataFrame, result_type: str = "decimal(38,2)") -> DataFrame:
    """One row per variable-scale decimal field of each non-null image, as a number."""
    images = F.array(
        F.struct(F.lit("before").alias("image"), F.col("before_v").alias("m")),
        F.struct(F.lit("after").alias("image"), F.col("after_v").alias("m")),
    )
    per_image = decoded.select(*COORDS, F.inline(images)).where(F.col("m").isNotNull())
    fields = per_image.select(*COORDS, "image", F.explode("m").alias("field", "v"))
    is_dec, scale, value = _decimal_parts(F.col("v"))
    return fields.where(is_dec).select(
        *COORDS, "image", "field", decimal_text(scale, value).cast(result_type).alias("value")
    )


def image_key(image: Column, key_field: str) -> Column:
    """The integer key in an image, NULL where it has none."""
    return plain_value_text(_field_ignoring_case(image, key_field)).try_cast("decimal(38,0)").try_cast("bigint")


def _row_key(decoded: DataFrame, key_field: str) -> Column:
    def key_of(image: str) -> Column:
        return plain_value_text(_field_ignoring_case(F.col(image), key_field))

    return F.coalesce(key_of("after_v"), key_of("before_v")).try_cast("decimal(38,0)").try_cast("bigint")


def compare_changes(
    left: DataFrame,
    right: DataFrame,
    key_field: str = "ID",
    left_name: str = "oracle",
    right_name: str = "postgresql",
    materialize=None,
) -> DataFrame:
    """Pair the same change seen by two captures on (row key, ordinal by offset) and
    report per pair the fields whose before or after text differs (field ``op`` when the
    ops differ), and records seen on one side only. ``materialize(df, name)`` may write
    each keyed side once, since numbering a side reads it twice."""

    def side(df: DataFrame, p: str) -> DataFrame:
        keyed = df.select(
            *COORDS, "op",
            _row_key(df, key_field).alias("row_key"),
            F.transform_keys("before_v", lambda k, v: F.lower(k)).alias("b"),
            F.transform_keys("after_v", lambda k, v: F.lower(k)).alias("a"),
        )
        if materialize is not None:
            keyed = materialize(keyed, p)
        ranked = rank_in_group(keyed, ["row_key"], "kafka_offset", ["kafka_partition", "topic"])
        texts = ranked.select(
            "row_key", "ordinal", F.col("op").alias(f"{p}_op"),
            F.transform_values("b", lambda k, v: plain_value_text(v)).alias(f"{p}_b"),
            F.transform_values("a", lambda k, v: plain_value_text(v)).alias(f"{p}_a"),
        )
        return texts

    lt, rt = side(left, "l"), side(right, "r")
    pairs = lt.join(rt, ["row_key", "ordinal"], "full_outer")
    empty = F.create_map().cast("map<string,string>")
    lb, la = F.coalesce(F.col("l_b"), empty), F.coalesce(F.col("l_a"), empty)
    rb, ra = F.coalesce(F.col("r_b"), empty), F.coalesce(F.col("r_a"), empty)
    names = F.array_distinct(F.concat(F.map_keys(lb), F.map_keys(la), F.map_keys(rb), F.map_keys(ra)))
    both = F.col("l_op").isNotNull() & F.col("r_op").isNotNull()

    def differs(f: Column) -> Column:
        return ~F.try_element_at(lb, f).eqNullSafe(F.try_element_at(rb, f)) | ~F.try_element_at(la, f).eqNullSafe(
            F.try_element_at(ra, f)
        )

    mismatched = F.filter(names, differs)
    with_op = F.when(~F.col("l_op").eqNullSafe(F.col("r_op")), F.array_union(F.array(F.lit("op")), mismatched)).otherwise(
        mismatched
    )
    mismatch_rows = F.transform(
        with_op, lambda f: F.struct(f.alias("field"), F.lit("field_mismatch").alias("status"))
    )
    lone = F.array(
        F.struct(
            F.lit(None).cast("string").alias("field"),
            F.when(F.col("l_op").isNotNull(), F.lit(f"only_{left_name}"))
            .otherwise(F.lit(f"only_{right_name}"))
            .alias("status"),
        )
    )
    rows = F.when(both, mismatch_rows).otherwise(lone)
    return pairs.select("row_key", "ordinal", F.inline(rows))


# Subscribers in one list; records without an actor meet whole lists, not single names.
_SUBSCRIBERS_PER_LIST = 10_000


def route_changes(with_actor: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Deliver each record to the subscriber named as its actor, or to every subscriber
    when it has none. ``subscribers`` has one column ``subscriber``, of any length."""
    names = subscribers.where(F.col("subscriber").isNotNull()).distinct()
    n_lists = names.count() // _SUBSCRIBERS_PER_LIST + 1
    named = with_actor.join(names, F.col("actor") == F.col("subscriber")).select(*COORDS, "subscriber")
    lists = names.groupBy(F.pmod(F.hash("subscriber"), F.lit(n_lists)).alias("_list")).agg(F.collect_list("subscriber").alias("_names"))
    unnamed = with_actor.where(F.col("actor").isNull()).select(*COORDS, F.explode(F.sequence(F.lit(0), F.lit(n_lists - 1))).alias("_list"))
    return named.unionByName(unnamed.join(lists, "_list").select(*COORDS, F.explode("_names").alias("subscriber")))


def latest_events(decoded: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 100) -> DataFrame:
    """The newest ``n`` records of each timeline, ranked from 1; hot timelines are
    pre-ranked in salted parts before the final ranking."""
    return top_k_per_group(decoded, by, order, n, rank_col="rank", salt_cols=COORDS)


def apply_changes(
    target: DataFrame | None,
    changes: DataFrame,
    key: str,
    order: str = "kafka_offset",
    upsert_ops: Sequence[str] = ("c", "r", "u"),
    delete_ops: Sequence[str] = ("d",),
) -> DataFrame:
    """Apply keyed changes to a target snapshot, idempotently.

    ``changes`` has ``key``, ``order``, ``op`` and ``row`` (the after image as columns of a
    struct). Per key the change with the greatest ``order`` wins: upserts write ``row``,
    deletes mark the key ``_deleted``, other ops are skipped. The snapshot keeps the applied
    ``order`` of every key, deleted ones included (``_applied``), so a replayed change, at
    or before it, is ignored and revives nothing. :func:`live_rows` gives the table itself.
    """
    relevant = changes.where(F.col("op").isin(*upsert_ops, *delete_ops))
    last = relevant.groupBy(key).agg(F.max_by(F.struct(order, "op", "row"), F.col(order)).alias("_last"))
    last = last.select(
        key, F.col(f"_last.{order}").alias("_applied"), F.col("_last.op").alias("_op"), F.col("_last.row").alias("row")
    )
    if target is None:
        newer = last
        kept = None
    else:
        t = target.alias("t")
        joined = last.join(target.select(key, F.col("_applied").alias("_old")), key, "left")
        newer = joined.where(F.col("_old").isNull() | (F.col("_applied") > F.col("_old"))).drop("_old")
        kept = t.join(newer.select(key), key, "left_anti")
    deleted = F.col("_op").isin(*delete_ops)
    applied = newer.select(key, "_applied", deleted.alias("_deleted"), F.when(~deleted, F.col("row")).alias("row"))
    return applied if kept is None else kept.unionByName(applied)


def live_rows(snapshot: DataFrame) -> DataFrame:
    """The rows of a snapshot of :func:`apply_changes`, without its deleted keys."""
    return snapshot.where(~F.col("_deleted")).select("row.*")
