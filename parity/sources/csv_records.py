"""Reading bulk-load CSV files in parallel, also where fields hold line breaks.

A file is read as lines, by as many tasks as it has parts. Whether a line break ends a record
depends on how many quotes stand before it in the file, so each part counts its quotes, and a
running sum over the parts tells where it begins: between records or inside a quoted field.
Only the lines of records with line breaks are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.sinks.csv import COPY_NULL

# A field with the comma before it; the first field of a record gets one for this.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_LINES = "file string, part long, line string, at long, odd boolean, closes boolean, up long, down long"


def read_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``file`` and ``record`` (its text) of every record of the CSV files in a folder. Records end
    with a line feed outside of quotes; with ``header``, each file's first record is left out."""
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line"))
    lines = lines.mapInArrow(_with_quotes, _LINES)

    # What each part of a file finds before it: an open quote or none, and the line that opened it.
    parts = lines.groupBy("file", "part").agg(F.count_if("closes").alias("flips"), F.max("up").alias("up"), F.max("down").alias("down"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("open", F.coalesce(F.sum("flips").over(before), F.lit(0)) % 2 == 1)
    opened = F.when(F.col("open"), F.col("down")).otherwise(F.col("up"))
    opened = F.when(opened.isNotNull(), F.struct(F.col("part").alias("part"), opened.alias("at")))
    parts = parts.select("file", "part", "open", F.last(opened, ignorenulls=True).over(before).alias("earlier"))

    placed = lines.join(parts, ["file", "part"])
    inside = F.col("odd") != F.col("open")
    start = F.when(F.col("open"), F.col("down")).otherwise(F.col("up"))
    start = F.when(start.isNotNull(), F.struct(F.col("part").alias("part"), start.alias("at"))).otherwise(F.col("earlier"))
    whole = placed.where(~inside & ~F.col("closes")).select("file", "part", "at", F.col("line").alias("record"))
    pieces = placed.where(inside | F.col("closes")).select("file", start.alias("start"), F.struct("part", "at", "line").alias("piece"))
    joined = pieces.groupBy("file", "start").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    joined = joined.select("file", "start.part", "start.at", F.array_join("pieces.line", "\n").alias("record"))
    records = whole.unionByName(joined)
    return records.where((F.col("part") > 0) | (F.col("at") > 0) if header else F.lit(True)).select("file", "record")


def _with_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each part of a file. ``odd``: an odd number of quotes stands before the
    line in its part; ``closes``: the line changes that; ``up`` and ``down``: the last line so far
    that made it odd, or even."""
    here, n, odd, up, down = None, 0, 0, None, None
    for batch in batches:
        file, part = batch["file"].dictionary_encode(), batch["part"].to_numpy()
        key = np.asarray(file.indices)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1).tolist(), len(batch)]
        for some in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
            place = some["file"][0].as_py(), some["part"][0].as_py()
            if place != here:
                here, n, odd, up, down = place, 0, 0, None, None
            flips = np.asarray(pc.count_substring(some["line"], '"')) % 2
            after = (odd + np.cumsum(flips)) % 2
            before = np.concatenate([[odd], after[:-1]])
            at = np.arange(n, n + len(some))
            ups, downs = (_latest(at, (flips == 1) & (after == k), last) for k, last in ((1, up), (0, down)))
            yield pa.RecordBatch.from_arrays(
                [some["file"], some["part"], some["line"], pa.array(at), pa.array(before == 1), pa.array(flips == 1), ups, downs],
                names=["file", "part", "line", "at", "odd", "closes", "up", "down"],
            )
            n, odd, up, down = n + len(some), int(after[-1]), ups[-1].as_py(), downs[-1].as_py()


def _latest(at: np.ndarray, marked: np.ndarray, last: int | None) -> pa.Array:
    """For each line the last marked one up to it."""
    found = np.maximum.accumulate(np.where(marked, at, -1 if last is None else last))
    return pa.array(found, mask=found < 0)


def split_record(record: Column) -> Column:
    """The fields of a record; an unquoted ``\\N`` is null and a quoted one text."""

    def value(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).when(field != COPY_NULL, field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1), value)


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.BinaryType):
        return F.unhex(F.substring(text, F.lit(3), F.length(text)))
    if isinstance(data_type, T.TimestampType):
        return F.concat(text, F.lit("+00:00")).cast(data_type)
    return text.cast(data_type)


def read_copy_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """The rows of bulk-load CSV files (:func:`parity.sinks.csv.write_copy_files`) with the names
    and types of ``schema``, equal to what was written. A record with another number of fields
    than ``schema`` stops the job."""
    fields = read_records(spark, path, header).select(F.inline(F.array(F.struct(split_record(F.col("record")).alias("fields")))))
    wrong = F.raise_error(F.concat(F.lit("a record has another number of fields: "), F.size("fields").cast("string")))
    checked = fields.select(F.when(F.size("fields") == len(schema), F.col("fields")).otherwise(wrong).alias("fields"))
    return checked.select(*(_typed(F.col("fields")[i], f.dataType).alias(f.name) for i, f in enumerate(schema)))
