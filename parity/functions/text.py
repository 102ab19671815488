"""Column expressions that trim and print values the same way on every engine.

All of them are built-in Spark expressions, so they stay inside generated code and
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space at either end of a string, tabs and ideographic space included.
# A run inside the text is passed over once: the end only matches from the start of a run.
_EDGE_SPACE = r"(?U)^\s++|(?<!\s)\s++$"


def trim_ws(c: Column) -> Column:
    """Trim all Unicode white space at both ends (Spark's ``trim`` only drops spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_to_utc_ntz(micros: Column) -> Column:
    """Epoch microseconds to the zone-less UTC wall clock."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def ntz_to_micros(c: Column) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC."""
    return F.unix_micros(F.concat(c.cast("string"), F.lit("+00:00")).cast("timestamp"))


def utc_wall_clock(c: Column, data_type: T.DataType) -> Column:
    """A zone-less time holding the UTC wall clock of ``c``, whatever the session zone.

    ``timestamp`` columns are instants; ``timestamp_ntz`` columns are taken as UTC already.
    """
    if isinstance(data_type, T.TimestampType):
        return micros_to_utc_ntz(F.unix_micros(c))
    return c


def timestamp_text(c: Column, data_type: T.DataType) -> Column:
    """A time as ``yyyy-MM-dd HH:mm:ss.ffffff``; instants print in UTC.

    ``date_format`` would read a zone-less time in the session's zone, which may skip that
    hour; the cast to text does not."""
    text = utc_wall_clock(c, data_type).cast("string")
    fraction = F.rpad(F.regexp_extract(text, r"\.([0-9]+)$", 1), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)


def cut_to_second(c: Column) -> Column:
    """A zone-less time without its fraction of a second."""
    return F.substring_index(c.cast("string"), ".", 1).cast("timestamp_ntz")


def shortest_float_text(c: Column) -> Column:
    """Shortest round-trip text of a float or double, in the usual repr layout.

    Plain digits when the decimal exponent is in [-4, 16), else ``d.ddde±XX``; NaN prints
    as ``NaN``. Spark's own cast already gives the shortest digits, so only the layout
    is rewritten: it writes ``2.0E-4`` and ``1.0E7`` where repr writes ``0.0002`` and
    ``10000000.0``.
    """
    s = c.cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mant = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    head = digits.substr(F.lit(1), exp + 1)
    tail = digits.substr(exp + 2, F.lit(1000))
    plain_pos = F.when(
        n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    ).otherwise(F.concat(head, F.lit("."), tail))
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    rest = digits.substr(F.lit(2), F.lit(1000))
    sci_text = F.concat(
        digits.substr(F.lit(1), F.lit(1)),
        F.when(rest == "", F.lit("")).otherwise(F.concat(F.lit("."), rest)),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp).cast("string"),
    )
    rewritten = F.concat(
        sign,
        F.when((exp >= -4) & (exp < 0), plain_neg)
        .when((exp >= 0) & (exp < 16), plain_pos)
        .otherwise(sci_text),
    )
    return F.when(s.contains("E"), rewritten).otherwise(s)


def value_text(c: Column, data_type: T.DataType, *, trim_strings: bool = False) -> Column:
    """Print one value as text: decimals keep their scale, binary as lower-case hex,
    times to the microsecond in UTC, floats in shortest round-trip form. NULL stays NULL."""
    if isinstance(data_type, T.StringType):
        return trim_ws(c) if trim_strings else c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c, data_type)
    if isinstance(data_type, T.BinaryType):
        return F.lower(F.hex(c))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return shortest_float_text(c)
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")
