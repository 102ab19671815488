"""Type-aware equality of two columns, as a migration check needs it.

Two NULLs are equal and NULL never equals a value. Strings compare after trimming
white space, case-sensitively. Times compare as instants to the microsecond.
Doubles are equal within an absolute 1e-9, floats within 1e-6, and NaN equals only
NaN. Decimals, binaries, booleans and integers compare exactly. Columns of other
types than each other compare by their printed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.text import trim_ws, value_text

DOUBLE_TOLERANCE = 1e-9
FLOAT_TOLERANCE = 1e-6


def _null_safe(a: Column, b: Column, both_present: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(True)).when(
        a.isNull() | b.isNull(), F.lit(False)
    ).otherwise(both_present)


def values_equal(a: Column, b: Column, a_type: T.DataType, b_type: T.DataType) -> Column:
    """A never-null boolean column: are ``a`` and ``b`` equal under the rules above."""
    if type(a_type) is not type(b_type) and not (
        isinstance(a_type, T.DecimalType) and isinstance(b_type, T.DecimalType)
    ):
        return _null_safe(a, b, value_text(a, a_type) == value_text(b, b_type))
    if isinstance(a_type, T.StringType):
        return _null_safe(a, b, trim_ws(a) == trim_ws(b))
    if isinstance(a_type, (T.DoubleType, T.FloatType)):
        tol = DOUBLE_TOLERANCE if isinstance(a_type, T.DoubleType) else FLOAT_TOLERANCE
        da, db = a.cast("double"), b.cast("double")
        nan_a, nan_b = F.isnan(da), F.isnan(db)
        present = F.when(nan_a | nan_b, nan_a & nan_b).otherwise(
            (da == db) | (F.abs(da - db) <= F.lit(tol))
        )
        return _null_safe(a, b, present)
    return a.eqNullSafe(b)
