"""Removal of lines that many documents share, with Spark's own functions only.

A line is compared by its key: white space off both ends, A-Z in lower case. The keys are
hashed, dealt out by range with each hash's lines in order of document and position, and the
first (or last) document in that order keeps the line. What the job shuffles and returns are
hashes and bitmaps; texts are touched only to apply the result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.llm.saved import concluded, grown, saved

_SPACE = " \t\n\x0b\f\r"
_WORD = 64


def line_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 2, keep: str = "first", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For each document that loses lines, which of its lines stay.

    Keys of at least ``min_chars`` characters found in at least ``min_docs`` documents stay
    only in the document with the smallest (``keep="first"``) or largest (``"last"``) id.
    Returns doc_id, text_hash and keep: a compressed bitmap, a map from 64-line block to the
    block's bits, in which blocks that keep every line are left out. Documents that lose
    nothing have no row. Rows with the same id count as one document; a document without an
    id keeps its lines and counts for none; null and empty texts have no key long enough.
    """
    line = F.translate(F.btrim("line", F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    lines = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(F.split(text_col, "\n")).alias("position", "line"))
        .select("doc_id", "text_hash", "position", line.alias("line"))
        .where(F.length("line") >= min_chars)
        .select(F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash2"), "doc_id", "position", "text_hash")
    )
    # A hash that a third of all documents hold spans many ranges, as the document is part of the order.
    order = ["hash", "hash2", "doc_id", "position"]
    lines = saved(lines, "line-hashes")  # the ranges are drawn from a sample, a second reading
    lines = saved(lines.repartitionByRange(*order).sortWithinPartitions(*order), "line-order")
    keeper = F.min("doc_id") if keep == "first" else F.max("doc_id")
    shared = lines.groupBy("hash", "hash2").agg(keeper.alias("keeper"), F.count_distinct("doc_id").alias("n")).where(F.col("n") >= min_docs)
    dropped = lines.join(grown(shared.drop("n")), ["hash", "hash2"]).where(F.col("doc_id") != F.col("keeper"))
    bit = F.expr(f"shiftleft(1L, CAST(position % {_WORD} AS INT))")
    blocks = dropped.groupBy("doc_id", "text_hash", F.expr(f"CAST(position DIV {_WORD} AS INT)").alias("block")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return blocks.groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep"))


def n_dropped(keep: Column) -> Column:
    """The number of lines that a bitmap drops."""
    return F.coalesce(F.aggregate(F.map_values(keep), F.lit(0).cast("long"), lambda n, bits: n + F.lit(_WORD) - F.bit_count(bits)), F.lit(0).cast("long"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The text without the lines that a bitmap drops (the whole text if there is no bitmap)."""

    def stays(_: Column, i: Column) -> Column:
        bits = F.element_at(keep, (i / _WORD).cast("int"))
        return bits.isNull() | (F.getbit(bits, i % _WORD) == 1)

    return F.when(keep.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 2, keep: str = "first", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with shared lines removed from the text, and two more columns: ``n_lines``
    before and ``n_dropped``. See :func:`line_bitmaps`; no row is lost."""
    bitmaps = concluded(lambda: line_bitmaps(docs, min_chars, min_docs, keep, id_col, text_col), "line-bitmaps")
    bitmaps = bitmaps.select(*(F.col(c).alias(f"__{c}") for c in bitmaps.columns))
    same = (F.col(id_col) == F.col("__doc_id")) & (F.xxhash64(text_col) == F.col("__text_hash"))
    joined = docs.join(grown(bitmaps), same, "left")
    lines = F.coalesce(F.length(text_col) - F.length(F.replace(text_col, F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    columns = [kept_lines(F.col(c), F.col("__keep")).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return joined.select(*columns, lines.cast("long").alias("n_lines"), n_dropped(F.col("__keep")).alias("n_dropped"))
