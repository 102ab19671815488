"""Chats as training text: turns marked by a template, with typed content parts.

A turn becomes ``<s>role\\ntext</s>``. Its content is text, or a list of parts that a visitor
flattens in order: text stays text, an image, audio clip or document leaves a placeholder and
a record of what it refers to and how many tokens take its place later. Control strings that
a text holds by itself get a backslash after their first character (one more if they have
some already), so reading back is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Placeholders of attachments, and how many tokens stand for one unit of each
#: (an image tile, a second of audio, a document page).
ATTACHMENTS = {"image": ("<image>", 256), "audio": ("<audio>", 25), "document": ("<document>", 512)}
#: What no text may hold unescaped: the template's own marks and those of common chat formats.
_CONTROL = r"(?=/?s>|/?INST\]|/?SYS>|image>|audio>|document>)"
PARTS = "array<struct<type string, text string, ref string, units long>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _CONTROL, "$1$2")


def format_turns(turns: DataFrame, content_col: str = "text", conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", learn: str = "assistant") -> DataFrame:
    """One row per turn: conv_id, turn, formatted, loss_start and loss_chars (the stretch of
    ``formatted`` to learn from: the content of ``learn`` turns), attachments (type, ref, place
    among the turn's placeholders, n_tokens) and attachment_tokens.

    ``content_col`` is a string or an array of parts (``PARTS``). A conversation's text is its
    turns' ``formatted`` in order of turn. Null texts, parts and roles count as empty; unknown
    part types raise an error; equal rows stay separate turns.
    """
    content = F.col(content_col)
    if turns.schema[content_col].dataType.typeName() == "string":
        content = F.array(F.struct(F.lit("text").alias("type"), content.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))).cast(PARTS)
    parts = F.filter(F.coalesce(content, F.array().cast(PARTS)), lambda p: p.isNotNull())
    text = F.array_join(F.transform(parts, _visit), "")
    attachments = F.transform(F.filter(parts, lambda p: p["type"] != "text"), _record).cast("array<struct<type string, ref string, place int, n_tokens long>>")
    role = F.coalesce(F.col(role_col), F.lit(""))
    line = F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit("<s>"), line, F.lit("\n"))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), head.alias("head"), text.alias("body"), attachments.alias("attachments"))
    return rows.select(
        "conv_id",
        "turn",
        F.concat("head", "body", F.lit("</s>")).alias("formatted"),
        F.length("head").alias("loss_start"),
        F.when(F.col("role") == learn, F.length("body")).otherwise(0).alias("loss_chars"),
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"]).alias("attachment_tokens"),
    )


def _visit(part: Column) -> Column:
    visited = F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
    for kind, (placeholder, _) in ATTACHMENTS.items():
        visited = visited.when(part["type"] == kind, F.lit(placeholder))
    return visited.otherwise(F.raise_error(F.concat(F.lit("unknown content part: "), F.coalesce(part["type"], F.lit("null")))))


def _record(part: Column, place: Column) -> Column:
    tokens = F.lit(None)
    for kind, (_, per_unit) in ATTACHMENTS.items():
        tokens = F.when(part["type"] == kind, per_unit * F.coalesce(part["units"], F.lit(1))).otherwise(tokens)
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), place.alias("place"), tokens.alias("n_tokens"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns of formatted text: conv_id, turn, role, text and learned (the part of the
    text under the loss mask). Attachments stay placeholders."""
    line = F.substring_index("formatted", "\n", 1)
    role = F.replace(F.substr(line, F.lit(4)), F.lit("\\\\"), F.lit("\x00"))
    role = unescape(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\x00"), F.lit("\\")))
    start = F.length(line) + 2
    body = F.substr("formatted", start, F.length("formatted") - start - F.lit(3))
    learned = F.substr("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    return formatted.select(
        "conv_id", "turn", role.alias("role"), unescape(body).alias("text"), unescape(learned).alias("learned"), F.length("formatted").alias("formatted_chars")
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from the formatted text: n_turns, turns_sha256 (role, line
    break, text, line break for each turn), loss_chars, loss_sha256 (all learned text) and
    formatted_chars.

    A digest runs over a conversation's turns in order, so one task streams through each
    conversation, a batch at a time, however long it is. Turns with equal numbers go by role
    and text; null numbers come first; rows without a conversation id form one conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n = None, None
        for batch in batches:
            done = []
            for conv, role, text, learned, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if n is None or conv != current:
                    if n is not None:
                        done.append((current, *n[:2], n[2].hexdigest(), n[3].hexdigest(), n[4]))
                    current, n = conv, [0, 0, hashlib.sha256(), hashlib.sha256(), 0]
                n[0] += 1
                n[1] += len(learned)
                n[2].update(f"{role}\n{text}\n".encode())
                n[3].update(learned.encode())
                n[4] += chars
            if done:
                yield _digests(done, batch.schema.field(0).type)
        if n is not None:
            yield _digests([(current, *n[:2], n[2].hexdigest(), n[3].hexdigest(), n[4])], batch.schema.field(0).type)

    turns = read_turns(formatted)
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    found = ordered.mapInArrow(digest, f"conv_id {conv_type}, n_turns long, loss_chars long, turns_sha256 string, loss_sha256 string, formatted_chars long")
    return found.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def _digests(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    kinds = [conv_type, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
