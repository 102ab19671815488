"""Sales CSV lines parsed into a fixed positional schema.

Lines arrive as rows ``(file_name, line_no, line)``. Fields are split on commas
outside double quotes (``""`` stands for a quote inside a quoted field). A header
line or a blank line gives no row; a line of the wrong width is set aside for the
dead-letter table; a numeric field that is not a plain decimal number becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.exprs import let
from parity.functions.text import trim_ws

# Header names of the sales files, in field order.
HEADER = [
    "Region", "Country", "Item Type", "Sales Channel", "Order Priority", "Order Date", "Order ID",
    "Ship Date", "Units Sold", "Unit Price", "Unit Cost", "Total Revenue", "Total Cost", "Total Profit",
]
COLUMNS = [
    "region", "country", "item_type", "sale_channel", "order_priority", "order_date", "order_id",
    "ship_date", "unit_sold", "unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit",
]
BIGINT_COLUMNS = {"order_id", "unit_sold"}
DOUBLE_COLUMNS = {"unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"}

# A field with the comma before it; the first field gets one for this.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, quotes removed and doubled quotes undone."""

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), unquote)


def _number(text: Column, kind: str) -> Column:
    plain = text.rlike(_PLAIN_NUMBER)
    if kind == "bigint":
        value = F.coalesce(text.try_cast("decimal(38,10)").try_cast("bigint"), F.lit(0).cast("bigint"))
        return F.when(plain, value).otherwise(F.lit(0).cast("bigint"))
    return F.when(plain, text.try_cast("double")).otherwise(F.lit(0.0))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``kind``: ``blank``, ``header``, ``row`` or ``bad_width``."""
    clean = F.regexp_replace(F.col("line"), "\r$", "")
    with_fields = lines.select(
        "file_name", "line_no", "line", F.inline(F.array(F.struct(clean.alias("_text"))))
    ).withColumn("fields", split_fields(F.col("_text")))
    header = F.array(*[F.lit(h) for h in HEADER])
    kind = (
        F.when(trim_ws(F.col("_text")) == "", F.lit("blank"))
        .when(F.col("fields") == header, F.lit("header"))
        .when(F.size("fields") == len(COLUMNS), F.lit("row"))
        .otherwise(F.lit("bad_width"))
    )
    return with_fields.withColumn("kind", kind)


def typed_rows(classified: DataFrame) -> DataFrame:
    """The 14 typed fields of well-formed rows, with file_name and line_no."""
    rows = classified.where(F.col("kind") == "row")

    def typed(fields: Column) -> Column:
        cols = []
        for i, name in enumerate(COLUMNS):
            text = fields[i]
            if name in BIGINT_COLUMNS:
                cols.append(_number(text, "bigint").alias(name))
            elif name in DOUBLE_COLUMNS:
                cols.append(_number(text, "double").alias(name))
            else:
                cols.append(text.alias(name))
        return F.struct(*cols)

    return rows.select("file_name", "line_no", let(F.col("fields"), typed).alias("r")).select(
        "file_name", "line_no", "r.*"
    )


def read_typed_csv(lines: DataFrame) -> DataFrame:
    return typed_rows(classify_lines(lines))


def bad_width_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines whose field count is not 14."""
    return classify_lines(lines).where(F.col("kind") == "bad_width").select("file_name", "line_no", "line")


def dedupe_by_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values, plus ``n``, the
    number of rows the key had. Partial aggregation collapses hot keys map-side."""
    others = [c for c in rows.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_best")
    agg = rows.groupBy(key).agg(best, F.count(F.lit(1)).alias("n"))
    return agg.select(key, *[F.col(f"_best.{c}").alias(c) for c in order + others], "n")


def rows_to_json(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each row's fields as one JSON object, with its UTF-8 byte length."""
    json = F.to_json(F.struct(*[F.col(c) for c in columns]))
    return rows.select("file_name", "line_no", json.alias("json")).withColumn(
        "byte_len", F.octet_length("json").cast("int")
    )
