"""Repairing legacy text bytes: keep valid UTF-8, else decode as code page 932.

Valid UTF-8 is recognized on the JVM. Only the invalid values are sent to a pandas
UDF (valid ones arrive as NULL), because Spark's own charset decoder rejects the
vendor characters of code page 932 and raises on malformed input.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _decode_cp932(raw: pd.Series) -> pd.Series:
    return raw.map(lambda b: None if b is None else bytes(b).decode("cp932", errors="replace"))


def repair_text(raw: Column) -> Column:
    """Text of a binary column: UTF-8 when valid, otherwise cp932 with U+FFFD for bad bytes."""
    as_text = raw.cast("string")
    valid = F.is_valid_utf8(as_text)
    return F.when(raw.isNull(), F.lit(None).cast("string")).when(valid, as_text).otherwise(
        _decode_cp932(F.when(~valid, raw))
    )
