"""Answers of a paged JSON API, flattened into rows.

Responses are rows ``(request_id, page_no | start_index, requested_at, http_status,
body)``; a body is a JSON array of book objects. Page mode keeps, per page, the
latest successful answer and fails when a page has none. Range mode places element
p of an answer at ``start_index + p``; where answers overlap the latest one wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOOK = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "name", "jan", "publisher")])
BOOK_FIELDS = [f.name for f in BOOK.fields]


class MissingPageError(RuntimeError):
    """A page had no successful response."""


def _latest(order: list[str]):
    return F.max(F.struct(*[F.col(c) for c in order]))


def read_pages(responses: DataFrame, item: T.StructType = BOOK) -> DataFrame:
    """One row per element of the latest successful answer of each page: page_no, pos
    (1-based) and the item fields. Raises :class:`MissingPageError` if a page has none."""
    paged = responses.where(F.col("page_no").isNotNull())
    best = paged.groupBy("page_no").agg(
        F.max(F.when(F.col("http_status") == 200, F.struct("requested_at", "request_id", "body"))).alias("_ok")
    )
    missing = best.where(F.col("_ok").isNull()).select("page_no").limit(5).collect()
    if missing:
        raise MissingPageError(f"no successful response for pages {[r['page_no'] for r in missing]}")
    items = best.select("page_no", F.posexplode(F.from_json("_ok.body", T.ArrayType(item))).alias("p", "e"))
    return items.select(
        "page_no", (F.col("p") + 1).cast("int").alias("pos"), *[F.col(f"e.{c}").alias(c) for c in item.names]
    )


def read_offsets(responses: DataFrame, item: T.StructType = BOOK) -> DataFrame:
    """One row per global row_index = start_index + position in a successful answer;
    the latest answer wins where several cover the same index."""
    ranged = responses.where(F.col("start_index").isNotNull() & (F.col("http_status") == 200))
    items = ranged.select(
        "start_index", "requested_at", "request_id",
        F.posexplode(F.from_json("body", T.ArrayType(item))).alias("p", "e"),
    )
    placed = items.select(
        (F.col("start_index") + F.col("p")).alias("row_index"), "requested_at", "request_id", "e"
    )
    best = placed.groupBy("row_index").agg(F.max(F.struct("requested_at", "request_id", "e")).alias("_b"))
    return best.select("row_index", *[F.col(f"_b.e.{c}").alias(c) for c in item.names])
