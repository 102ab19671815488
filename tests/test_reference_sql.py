"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from parity.plans import catalog, changes, ingest, quality, sheets, statements, stock, streams
from parity.plans.oracles import reference_sql

MODULES = [stock, catalog, changes, statements, ingest, sheets, quality, streams]
TABLES = ["stock_src", "stock_dst", "db_columns", "db_key_columns", "change_events", "pg_log_lines",
          "audit_trail", "trade_csv", "api_pages", "sheet_cells", "translation_cache"]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat() if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{data_dir}/{t}.parquet'")
    cur = con.execute(reference_sql()[name])
    cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    got = _rows(_job(name)(spark, data_dir).select(*cols).collect())
    assert got == want
