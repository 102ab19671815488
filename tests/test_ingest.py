import datetime as dt
import json

import pytest

from parity.operators import csvlines, pages
from parity.plans import ingest

HEADER = "Region,Country,Item Type,Sales Channel,Order Priority,Order Date,Order ID,Ship Date,Units Sold,Unit Price,Unit Cost,Total Revenue,Total Cost,Total Profit"


def _lines(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_typed_csv(spark):
    # Made-up sales lines for the test, with deliberately broken numbers and a short line.
    lines = _lines(spark, [
        HEADER + "\r",
        'Asia,"Korea, South",Snacks,Online,H,3/5/2026,7,3/6/2026,"1,234",N/A,12.5x,-,,+3.25\r',
        "",
        "Asia,Japan,Snacks,Online,H,3/5/2026,8,3/6/2026,10,1.5,1,15,10,5",
        "short,line",
    ])
    rows = {r["line_no"]: r for r in csvlines.read_typed_csv(lines).collect()}
    assert sorted(rows) == [2, 4]
    r = rows[2]
    assert r["country"] == "Korea, South" and r["order_id"] == 7
    assert (r["unit_sold"], r["unit_price"], r["unit_cost"], r["total_revenue"], r["total_cost"], r["total_profit"]) == (0, 0.0, 0.0, 0.0, 0.0, 3.25)
    bad = [r["line_no"] for r in csvlines.bad_width_lines(lines).collect()]
    assert bad == [5]


def test_dedupe_keeps_latest_line(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "b", 1), (1, "a", 7), (2, "a", 1)], "order_id bigint, file_name string, line_no bigint")
    got = {r["order_id"]: (r["file_name"], r["line_no"], r["n"]) for r in csvlines.dedupe_by_key(rows, "order_id", ["file_name", "line_no"]).collect()}
    assert got == {1: ("b", 1, 3), 2: ("a", 1, 1)}


def test_json_rows_read_back(spark, sf001):
    out = ingest.rows_to_json(spark, sf001).collect()
    typed = {(r["file_name"], r["line_no"]): r for r in ingest.read_typed_csv(spark, sf001).collect()}
    for r in out:
        parsed = json.loads(r["json"])
        assert len(r["json"].encode()) == r["byte_len"]
        src = typed[(r["file_name"], r["line_no"])]
        assert list(parsed) == csvlines.COLUMNS
        assert all(parsed[c] == src[c] for c in csvlines.COLUMNS)


def _responses(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, endpoint string, page_no int, start_index bigint, page_size int, requested_at timestamp_ntz, http_status int, body string")


def test_pages_pick_latest_success(spark):
    t = dt.datetime(2026, 3, 4)
    def body(ids):
        return json.dumps([{"id": i, "name": None} for i in ids])

    rows = [
        (1, "/b", 1, None, 2, t, 200, body(["a", "b"])),
        (2, "/b", 1, None, 2, t + dt.timedelta(seconds=1), 200, body(["A", "B"])),
        (3, "/b", 2, None, 2, t, 500, "oops"),
        (4, "/b", 2, None, 2, t + dt.timedelta(seconds=2), 200, body(["c"])),
        (5, "/b", None, 0, 3, t, 200, body(["x", "y", "z"])),
        (6, "/b", None, 2, 3, t + dt.timedelta(seconds=1), 200, body(["Z", "w"])),
    ]
    got = sorted((r["page_no"], r["pos"], r["id"]) for r in pages.read_pages(_responses(spark, rows)).collect())
    assert got == [(1, 1, "A"), (1, 2, "B"), (2, 1, "c")]
    offsets = sorted((r["row_index"], r["id"]) for r in pages.read_offsets(_responses(spark, rows)).collect())
    assert offsets == [(0, "x"), (1, "y"), (2, "Z"), (3, "w")]
    with pytest.raises(pages.MissingPageError):
        pages.read_pages(_responses(spark, rows[2:3]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_csv_equals_python_csv_module(spark, data_root, folder):
    import csv
    import re

    data_dir = f"{data_root}/{folder}"
    plain = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    header = HEADER.split(",")
    want, bad = {}, set()
    for r in spark.read.parquet(f"{data_dir}/trade_csv.parquet").collect():
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text.strip() == "":
            continue
        fields = next(csv.reader([text]))
        if fields == header:
            continue
        if len(fields) != 14:
            bad.add((r["file_name"], r["line_no"]))
            continue
        typed = []
        for name, v in zip(csvlines.COLUMNS, fields):
            if name in csvlines.BIGINT_COLUMNS:
                typed.append(int(float(v)) if plain.match(v) else 0)
            elif name in csvlines.DOUBLE_COLUMNS:
                typed.append(float(v) if plain.match(v) else 0.0)
            else:
                typed.append(v)
        want[(r["file_name"], r["line_no"])] = tuple(typed)
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in csvlines.COLUMNS)
           for r in ingest.read_typed_csv(spark, data_dir).collect()}
    assert got == want
    lines = spark.read.parquet(f"{data_dir}/trade_csv.parquet")
    assert {(r["file_name"], r["line_no"]) for r in csvlines.bad_width_lines(lines).collect()} == bad


def test_dedupe_and_ingest_equal_python(spark, sf001):
    rows = ingest.read_typed_csv(spark, sf001).collect()
    best, counts = {}, {}
    for r in rows:
        k = r["order_id"]
        counts[k] = counts.get(k, 0) + 1
        if k not in best or (r["file_name"], r["line_no"]) > (best[k]["file_name"], best[k]["line_no"]):
            best[k] = r
    got = {r["order_id"]: (r["file_name"], r["line_no"], r["n"]) for r in ingest.dedupe_by_key(spark, sf001).collect()}
    assert got == {k: (b["file_name"], b["line_no"], counts[k]) for k, b in best.items()}
    kept = {r["order_id"]: tuple(r) for r in ingest.ingest_trade_csv(spark, sf001).collect()}
    cols = ["order_id", "file_name", "line_no"] + [c for c in csvlines.COLUMNS if c != "order_id"]
    assert kept == {k: tuple(b[c] for c in cols) for k, b in best.items()}
