"""Row fingerprints and printable composite keys.

A fingerprint is the SHA-256 of a row's values printed and joined with ``|``; rows
that print the same share a hash, so it is a cheap first check across databases
(sub-second changes are invisible to it by design). A composite key prints the
trimmed key parts joined with ``|`` and hex-codes the UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.text import shortest_float_text, timestamp_text, trim_ws

NULL_KEY_PART = "\\N"


def fingerprint_text(c: Column, data_type: T.DataType) -> Column:
    """One value as fingerprint text: NULL as ``NULL``, strings trimmed, times in RFC 3339
    UTC to whole seconds, binary as lower-case hex, floats in shortest round-trip form."""
    if isinstance(data_type, T.StringType):
        text = trim_ws(c)
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        seconds = F.substring_index(timestamp_text(c, data_type), ".", 1)
        text = F.concat(F.replace(seconds, F.lit(" "), F.lit("T")), F.lit("Z"))
    elif isinstance(data_type, T.BinaryType):
        text = F.lower(F.hex(c))
    elif isinstance(data_type, (T.FloatType, T.DoubleType)):
        text = shortest_float_text(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the pipe-joined fingerprint texts of ``columns``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [fingerprint_text(F.col(f"`{c}`"), types[c]) for c in columns]
    return F.sha2(F.concat_ws("|", *parts), 256)


def key_hex(df: DataFrame, keys: Sequence[str]) -> Column:
    """Lower-case hex of the UTF-8 text of the trimmed key parts joined by ``|``, NULL as ``\\N``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for k in keys:
        c = F.col(f"`{k}`")
        text = trim_ws(c) if isinstance(types[k], T.StringType) else c.cast("string")
        parts.append(F.coalesce(text, F.lit(NULL_KEY_PART)))
    return F.lower(F.hex(F.concat_ws("|", *parts)))
