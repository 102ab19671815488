"""Fetching a paged JSON API in parallel, as a table of responses.

Page numbers (or start indexes) are spread over tasks and each task calls the
caller's ``fetch`` function, which talks to the service and returns the HTTP status
and body. The result has the response columns that :mod:`parity.operators.pages`
flattens, so fetched answers and stored answers go through the same code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

RESPONSE_SCHEMA = (
    "request_id bigint, endpoint string, page_no int, start_index bigint, page_size int, "
    "requested_at timestamp_ntz, http_status int, body string"
)

Fetch = Callable[[int], tuple[int, str | None]]


def _fetch_all(requests: DataFrame, endpoint: str, page_size: int, fetch: Fetch, by_page: bool) -> DataFrame:
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rid, arg in zip(pdf["request_id"], pdf["arg"]):
                status, body = fetch(int(arg))
                rows.append({
                    "request_id": int(rid), "endpoint": endpoint,
                    "page_no": int(arg) if by_page else None,
                    "start_index": None if by_page else int(arg),
                    "page_size": page_size, "requested_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                    "http_status": int(status), "body": body,
                })
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])

    return requests.mapInPandas(call, RESPONSE_SCHEMA)


def fetch_pages(spark: SparkSession, fetch: Fetch, pages: int, endpoint: str, page_size: int,
                tasks: int | None = None) -> DataFrame:
    """Responses for pages 1..pages, fetched by ``tasks`` parallel tasks."""
    ids = spark.range(1, pages + 1, numPartitions=tasks or min(pages, 64))
    return _fetch_all(ids.selectExpr("id AS request_id", "id AS arg"), endpoint, page_size, fetch, True)


def fetch_offsets(spark: SparkSession, fetch: Fetch, total: int, block: int, endpoint: str,
                  tasks: int | None = None) -> DataFrame:
    """Responses for start indexes 0, block, 2*block, ... below ``total``."""
    n = (total + block - 1) // block
    ids = spark.range(0, n, numPartitions=tasks or max(1, min(n, 64)))
    return _fetch_all(ids.selectExpr("id + 1 AS request_id", f"id * {block} AS arg"), endpoint, block, fetch, False)
