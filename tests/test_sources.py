import json

from parity.operators import pages
from parity.sources import api, jdbc


def test_fetched_pages_flatten_like_stored_ones(spark):
    calls = []

    # A made-up book service for the test: page 3 fails, the others return two books.
    def fetch(page):
        calls.append(page)
        if page == 3:
            return 503, None
        return 200, json.dumps([{"id": f"B{page}-{i}", "name": None} for i in range(2)])

    responses = api.fetch_pages(spark, fetch, 4, "/books", 2)
    try:
        pages.read_pages(responses)
        raised = False
    except pages.MissingPageError:
        raised = True
    assert raised
    ok = responses.where("http_status = 200")
    got = sorted((r["page_no"], r["pos"], r["id"]) for r in pages.read_pages(ok).collect())
    assert got[:2] == [(1, 1, "B1-0"), (1, 2, "B1-1")] and len(got) == 6


def test_offsets_cover_total(spark):
    def fetch(start):
        return 200, json.dumps([{"id": str(start + i)} for i in range(3)])

    responses = api.fetch_offsets(spark, fetch, total=7, block=3, endpoint="/books")
    got = [r["id"] for r in pages.read_offsets(responses).orderBy("row_index").collect()]
    assert got == [str(i) for i in range(9)]


def test_balanced_predicates_are_disjoint(spark):
    keys = spark.range(25).selectExpr("format_string('k%03d', id) AS k")
    preds = jdbc.balanced_predicates(keys, "k", 4)
    counts = [keys.where(p).count() for p in preds]
    assert counts == [7, 7, 7, 4]


def test_catalog_from_schema(spark):
    df = spark.createDataFrame([], "id bigint not null, price decimal(12,2), name string")
    from parity.sources.catalog import catalog_from_schema

    rows = [tuple(r) for r in catalog_from_schema(spark, df, "spark", "s", "t").collect()]
    assert rows[0][3:] == ("id", 1, "bigint", None, None, None, False)
    assert rows[1][5:9] == ("decimal", None, 12, 2)


def test_generated_rows_repeat(spark):
    from parity.sources.synthetic import generate_rows

    a = generate_rows(spark, 1000, seed=7, partitions=4)
    b = generate_rows(spark, 1000, seed=7, partitions=3)
    assert a.exceptAll(b).count() == 0
    from pyspark.sql import functions as F

    assert a.agg(F.max("value")).first()[0] <= 255
    assert a.select("id").distinct().count() == 1000


def test_text_lines_and_latest_file(spark, scratch):
    import os
    import time

    from parity.sources.files import latest_file, read_text_lines

    # Made-up CSV lines for the test.
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write("h1,h2\r\n1,2\r\n\n3,4\n")
    time.sleep(0.05)
    with open(os.path.join(scratch, "b.csv"), "w") as f:
        f.write("x")
    got = sorted(tuple(r) for r in read_text_lines(spark, scratch, "*.csv").collect())
    assert got == [("a.csv", 1, "h1,h2\r"), ("a.csv", 2, "1,2\r"), ("a.csv", 3, ""), ("a.csv", 4, "3,4"), ("b.csv", 1, "x")]
    assert latest_file(spark, scratch, "*.csv").endswith("b.csv")
