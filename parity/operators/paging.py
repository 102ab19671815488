"""Key-ordered pages of a table: page p of size s starts after (p-1)*s rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def page_rows(df: DataFrame, order: Sequence[str], page: int, size: int) -> DataFrame:
    """Rows at positions (page-1)*size+1 .. page*size of the ascending order (NULLs first),
    numbered by ``row_no``. Spark plans this as a top-k per partition and one merge of at
    most page*size rows, so it does not sort the whole table."""
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    keys = [F.col(c).asc_nulls_first() for c in order]
    start = (page - 1) * size
    taken = df.orderBy(*keys).offset(start).limit(size)
    # At most ``size`` rows remain, so one window over them is bounded.
    numbered = taken.withColumn(
        "row_no", (F.row_number().over(Window.orderBy(*keys)) + F.lit(start)).cast("bigint")
    )
    return numbered.select("row_no", *df.columns)
