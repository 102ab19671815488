"""CSV outputs: bulk-load files, query exports and headerless shards.

Values are turned into text by Spark expressions first, so the files and the
``line`` previews agree and nothing runs row by row in Python. The CSV writer is
told not to trim values and to double quotes, so NULL, the empty string, quotes,
separators and microseconds survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.text import shortest_float_text, timestamp_text
from parity.operators.slices import rank_by_order

COPY_NULL = "\\N"

_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def copy_field_text(c: Column, data_type: T.DataType) -> Column:
    """Text of one field of a bulk-load file; NULL stays NULL (written as ``\\N``)."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c, data_type)
    if isinstance(data_type, T.BinaryType):
        return F.concat(F.lit("\\x"), F.lower(F.hex(c)))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return shortest_float_text(c)
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _quoted(text: Column, null_text: str | None = None) -> Column:
    needs = text.rlike('[,"\r\n]')
    if null_text is not None:
        needs |= text == null_text
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def copy_text_frame(df: DataFrame) -> DataFrame:
    """All columns as bulk-load text, names and order unchanged."""
    return df.select(
        *[copy_field_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def copy_line(df: DataFrame, null_text: str | None = None) -> Column:
    """The CSV line of each row: fields in column order, quoted when they hold a comma,
    quote or line break (or read ``null_text``), quotes doubled, NULL as an unquoted ``\\N``."""
    parts = [
        F.coalesce(_quoted(copy_field_text(F.col(f"`{f.name}`"), f.dataType), null_text), F.lit(COPY_NULL))
        for f in df.schema.fields
    ]
    return F.concat_ws(",", *parts)


def write_copy_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write files for a bulk load: one header line per file, ``\\N`` for NULL."""
    (
        copy_text_frame(df)
        .write.mode(mode)
        .options(header="true", nullValue=COPY_NULL, emptyValue='""', **_WRITE_OPTIONS)
        .csv(path)
    )


def write_copy_files(df: DataFrame, path: str, files: int | None = None, header: bool = True) -> None:
    """Bulk-load CSV that reads back to the same rows (:mod:`parity.sources.csv_records`): as
    :func:`write_copy_csv`, with texts that read ``\\N`` in quotes.

    With ``files``, the rows are dealt out to so many files, numbered from 0, whose sizes differ
    by one row at most; each row's turn is its place in the table as it was written once.
    """
    lines = df.select(copy_line(df, COPY_NULL).alias("line"))
    if files:
        turn = rank_by_order(lines.withColumn("spread", F.xxhash64("line")), ["spread", "line"], "turn")
        lines = turn.repartitionById(files, ((F.col("turn") - 1) % files).cast("int")).select("line")
    if header:
        names = ",".join(f'"{f.name.replace(chr(34), chr(34) * 2)}"' if set(f.name) & set(',"\r\n') else f.name for f in df.schema)
        first = F.monotonically_increasing_id() % (1 << 33) == 0  # of a partition, and so of its file
        lines = lines.select(F.when(first, F.concat(F.lit(f"{names}\n"), "line")).otherwise(F.col("line")).alias("line"))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def trimmed_time_text(c: Column, data_type: T.DataType) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` with trailing zero digits (and a bare dot) dropped."""
    full = timestamp_text(c, data_type)
    return F.regexp_replace(F.regexp_replace(full, "0+$", ""), r"\.$", "")


def export_text_frame(df: DataFrame) -> DataFrame:
    """Every value as text under lower-case names: decimals keep their scale, binary is
    lower-case hex, booleans ``true``/``false``, times without trailing zeros."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            text = trimmed_time_text(c, f.dataType)
        elif isinstance(f.dataType, T.BinaryType):
            text = F.lower(F.hex(c))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            text = shortest_float_text(c)
        else:
            text = c.cast("string")
        cols.append(text.alias(f.name.lower()))
    return df.select(*cols)


def export_result_csv(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a query result as CSV with a lower-case header; returns the text frame."""
    text = export_text_frame(df)
    text.write.mode(mode).options(header="true", **_WRITE_OPTIONS).csv(path)
    return text


def write_csv(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> None:
    """Headerless CSV, as one file per partition or re-cut into ``files`` shards."""
    out = df.repartition(files) if files else df
    out.write.mode(mode).options(header="false", **_WRITE_OPTIONS).csv(path)
