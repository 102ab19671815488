"""Oracle audit-trail rows: filtering, de-duplication, ordering and bind filling.

Audit rows carry ``event_time`` (local, zone-less), ``scn``, ``userhost``,
``username``, ``owner``, ``action_name``, ``sql_text`` and ``sql_bind``, the bind
list in the form `` #1(len):value #2(len):value`` with lengths in UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.exprs import let
from parity.functions.text import cut_to_second

DML_ACTIONS = ["SELECT", "INSERT", "UPDATE", "DELETE"]
DISTINCT_FIELDS = ["ts", "userhost", "username", "action_name", "sql_text", "sql_bind", "scn"]
# Month abbreviations of Oracle's default date format, in calendar order.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def filter_audit_rows(audit: DataFrame, owners: Sequence[str]) -> DataFrame:
    """Audited DML on the given owners, without queries on ``v$`` or ``dba_`` views."""
    low = F.lower(F.coalesce(F.col("sql_text"), F.lit("")))
    return audit.where(
        F.col("action_name").isin(*DML_ACTIONS)
        & F.col("owner").isin(*owners)
        & ~low.contains("v$")
        & ~low.contains("dba_")
    )


def distinct_audit_rows(audit: DataFrame) -> DataFrame:
    """One row per distinct (time cut to the second, host, user, action, text, binds, scn)."""
    return audit.select(
        cut_to_second(F.col("event_time").cast("timestamp_ntz")).alias("ts"),
        "scn", "userhost", "username", "action_name", "sql_text", "sql_bind",
    ).dropDuplicates(DISTINCT_FIELDS)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _bind_values(binds: pd.Series) -> pd.Series:
    """Segment values of bind lists ``#k(len):value``, by segment number (1-based);
    ``len`` counts UTF-8 bytes, so values may hold spaces, quotes or ``#``."""

    def parse(text):
        if text is None:
            return None
        data = text.encode("utf-8")
        values: dict[int, str] = {}
        pos = 0
        while True:
            start = data.find(b"#", pos)
            if start < 0:
                break
            close = data.find(b"):", start)
            head = data[start + 1 : close] if close > 0 else b""
            num, _, length = head.partition(b"(")
            if close < 0 or not num.isdigit() or not length.isdigit():
                pos = start + 1
                continue
            end = close + 2 + int(length)
            values.setdefault(int(num), data[close + 2 : end].decode("utf-8", errors="replace"))
            pos = end
        if not values:
            return []
        return [values.get(k) for k in range(1, max(values) + 1)]

    return binds.map(parse)


_DATETIME = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{2}) ([0-9]{2})\.([0-9]{2})\.([0-9]{2})\.([0-9]{1,9}) (AM|PM)$"


def bind_literal(value: Column) -> Column:
    """SQL text of one bind value: empty gives NULL; an Oracle datetime becomes a quoted
    ``yyyy-MM-dd HH:mm:ss[.fff]`` (24-hour, fraction without trailing zeros); anything
    else is quoted as is."""

    def body(v: Column) -> Column:
        def g(i: int) -> Column:
            return F.regexp_extract(v, _DATETIME, i)

        month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(g(2)))
        hour12 = g(4).cast("int") % 12
        hour = hour12 + F.when(F.upper(g(8)) == "PM", F.lit(12)).otherwise(F.lit(0))
        frac = F.regexp_replace(g(7), "0+$", "")
        text = F.concat(
            F.lit("20"), g(3), F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"), g(1),
            F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), g(5), F.lit(":"), g(6),
            F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
        )
        is_dt = v.rlike(_DATETIME) & (month > 0)
        return (
            F.when(v == "", F.lit("NULL"))
            .when(is_dt, F.concat(F.lit("'"), text, F.lit("'")))
            .otherwise(F.concat(F.lit("'"), v, F.lit("'")))
        )

    return let(value, body)


_ORA_TOKENS = r"('[^']*+(?:''[^']*+)*+'|:[A-Za-z][A-Za-z0-9_]*|:[0-9]+|[^':]+|:|')"


def bind_oracle(sql: Column, binds: Column) -> Column:
    """Fill ``:name`` and ``:n`` placeholders outside literals: distinct names are
    numbered by first appearance and take that segment's value at every use."""
    values = _bind_values(binds)
    tokens = F.regexp_extract_all(sql, F.lit(_ORA_TOKENS), 1)

    def fill(parts: Column) -> Column:
        toks, vals = parts["t"], parts["v"]
        names = F.array_distinct(F.filter(toks, lambda t: t.rlike("^:[A-Za-z0-9]")))

        def one(t: Column) -> Column:
            k = F.array_position(names, t)
            v = F.try_element_at(vals, k.cast("int"))
            return F.when(t.rlike("^:[A-Za-z0-9]") & v.isNotNull(), bind_literal(v)).otherwise(t)

        return F.array_join(F.transform(toks, one), "")

    bound = let(F.struct(tokens.alias("t"), values.alias("v")), fill)
    return F.when(binds.isNull(), sql).otherwise(bound)
