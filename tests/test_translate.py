import os
import tempfile

from pyspark.sql import functions as F

from parity.operators import translate
from parity.plans import sheets
from parity.workspace import written

CELL_COLS = "file_name string, sheet_name string, row_idx int, col_idx int, cell_text string"


def _cells(spark, texts):
    return spark.createDataFrame([("f", "s", i, 1, t) for i, t in enumerate(texts)], CELL_COLS)


def test_language_gate(spark):
    import unicodedata

    texts = ["Phiếu lại", unicodedata.normalize("NFD", "Phiếu lại"), "PHIẾU", "Phieu lai", "日本語", "  ", None, "12", "đi"]
    got = [r["cell_text"] for r in translate.filter_language(_cells(spark, texts)).orderBy("row_idx").collect()]
    assert got == [texts[0], texts[1], "PHIẾU", "đi"]


def test_language_gate_ignores_the_unicode_form(spark):
    import unicodedata

    letters = [chr(c) for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)) if unicodedata.normalize("NFC", chr(c)) == chr(c)]
    for form in ("NFC", "NFD"):
        cells = _cells(spark, [unicodedata.normalize(form, c) for c in letters])
        found = {letters[r["row_idx"]] for r in translate.filter_language(cells).collect()}
        assert found == {c for c in letters if c.lower() in translate.VIETNAMESE_LETTERS}, form


def test_clean_translations(spark):
    rows = [("a", " 「x」 "), ("「a", "「x」"), ("a", '""x""'), ('a"', '"x"'), ("a", ' 「"x"」 ')]
    df = spark.createDataFrame(rows, "s string, t string")
    got = [r[0] for r in df.select(translate.clean_translation(F.col("t"), F.col("s"))).collect()]
    assert got == ["x", "「x」", "x", '"x"', "x"]


def test_cache_update_counts(spark):
    # Made-up Vietnamese cells for the test: a new text seen once, one seen twice,
    # a failing text (with a digit) seen twice, and a cached text seen once.
    cells = _cells(spark, ["một", "hài", "hài", "số 3", "số 3", "bốn"])
    cache = spark.createDataFrame([("bốn", "「四」", 4), ("khác", "other", 1), ("năm", "năm", 9)], "source_text string, translation string, uses int")
    got = {r["source_text"]: (r["translation"], r["uses"]) for r in translate.update_cache(cells, cache, sheets.stand_in_translator).collect()}
    assert got == {"hài": ("[ja] hài", 2), "bốn": ("四", 5)}


def test_provider_sees_each_value_once(spark):
    calls = tempfile.mkdtemp(prefix="parity-test-")

    def provider(text):
        # Calls happen in worker processes, so each leaves a file.
        tempfile.mkstemp(prefix=f"{text}-", dir=calls)
        return text.upper()

    values = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string").repartition(3)
    answers = written(translate.enrich_distinct(values, "v", provider), "answers")
    assert answers.count() == 2
    assert {r["value"]: (r["answer"], r["ok"]) for r in answers.collect()} == {"a": ("A", True), "b": ("B", True)}
    assert sorted(name[0] for name in os.listdir(calls)) == ["a", "b"]


def test_translate_from_cache_job(spark, sf001):
    out = sheets.translate_from_cache(spark, sf001)
    assert out.count() == sheets.filter_language(spark, sf001).count()
    assert out.where(~F.col("hit") & (F.col("translated") != F.col("cell_text"))).count() == 0


def test_translate_column_prefers_cache_then_service(spark):
    # Made-up Vietnamese cells for the test.
    cells = _cells(spark, ["bốn", "một", "một", "số 3", "hello"])
    cache = spark.createDataFrame([("bốn", "四", 4)], "source_text string, translation string, uses int")
    calls = []

    def provider(text):
        calls.append(text)
        return sheets.stand_in_translator(text)

    got = {r["row_idx"]: (r["translated"], r["source"]) for r in translate.translate_column(cells, cache, provider).collect()}
    assert got == {0: ("四", "cache"), 1: ("[ja] một", "service"), 2: ("[ja] một", "service"), 3: ("số 3", "original")}


def test_translate_cells_job(spark, sf001):
    out = sheets.translate_cells(spark, sf001)
    hits = {(r["file_name"], r["sheet_name"], r["row_idx"], r["col_idx"]) for r in
            sheets.translate_from_cache(spark, sf001).where("hit").collect()}
    cached = {(r["file_name"], r["sheet_name"], r["row_idx"], r["col_idx"]) for r in out.where("source = 'cache'").collect()}
    assert hits == cached
