"""Translating spreadsheet cells through a cache and an outside text service.

Cells are rows ``(file_name, sheet_name, row_idx, col_idx, cell_text)``. Only
Vietnamese cells are translated; the cache is consulted by exact trimmed text, the
service is called once per distinct miss, and the cache is updated afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.text import trim_ws

# Vietnamese letters: đ and the vowels with a breve, circumflex or horn, and every
# vowel (a ă â e ê i o ô ơ u ư y) with a grave, acute, hook, tilde or dot-below tone.
VIETNAMESE_LETTERS = (
    "đăâêôơư"
    "àáảãạ" "ằắẳẵặ" "ầấẩẫậ"
    "èéẻẽẹ" "ềếểễệ"
    "ìíỉĩị"
    "òóỏõọ" "ồốổỗộ" "ờớởỡợ"
    "ùúủũụ" "ừứửữự"
    "ỳýỷỹỵ"
)
# The same letters in decomposed form: a vowel directly followed by a tone mark, or by the
# breve, circumflex or horn it takes. Some other alphabets put a further mark on õ and ũ,
# which then are one composed letter that is not in the list.
_DECOMPOSED = (
    "[aeiouy][\\x{0300}\\x{0301}\\x{0309}\\x{0323}]|[aeiy]\\x{0303}"
    "|o\\x{0303}(?![\\x{0301}\\x{0304}\\x{0308}])|u\\x{0303}(?!\\x{0301})"
    "|a\\x{0306}|[aeo]\\x{0302}|[ou]\\x{031B}"
)
VIETNAMESE_PATTERN = f"[{VIETNAMESE_LETTERS}]|{_DECOMPOSED}"

TRANSLATION_CELL_KEY = ["file_name", "sheet_name", "row_idx", "col_idx"]


def is_vietnamese(text: Column) -> Column:
    """Non-blank text with a Vietnamese letter, in composed or decomposed form."""
    return F.coalesce((trim_ws(text) != "") & F.lower(text).rlike(VIETNAMESE_PATTERN), F.lit(False))


def filter_language(cells: DataFrame, col: str = "cell_text") -> DataFrame:
    return cells.where(is_vietnamese(F.col(col)))


def clean_translation(translation: Column, source: Column) -> Column:
    """Trim; drop one enclosing 「」 pair unless the source has 「; then drop all
    enclosing double quotes unless the source has one; trim again."""
    t = trim_ws(translation)
    src = F.coalesce(source, F.lit(""))
    bracketed = t.startswith("「") & t.endswith("」") & (F.char_length(t) >= 2) & ~src.contains("「")
    t = F.when(bracketed, F.substring(t, F.lit(2), F.char_length(t) - 2)).otherwise(t)
    t = F.when(~src.contains('"'), F.regexp_replace(t, '^"+|"+$', "")).otherwise(t)
    return trim_ws(t)


def best_cache_entries(cache: DataFrame) -> DataFrame:
    """One entry per trimmed source text: greatest uses, ties to the greatest translation;
    adds ``cleaned`` and ``usable`` (cleaned is neither empty nor the source)."""
    keyed = cache.select(
        trim_ws(F.col("source_text")).alias("key"), "source_text", "translation", "uses"
    )
    best = keyed.groupBy("key").agg(F.max(F.struct("uses", "translation", "source_text")).alias("_b"))
    out = best.select(
        "key",
        F.col("_b.uses").alias("uses"),
        F.col("_b.translation").alias("translation"),
        clean_translation(F.col("_b.translation"), F.col("_b.source_text")).alias("cleaned"),
    )
    return out.withColumn("usable", (F.col("cleaned") != "") & (F.col("cleaned") != F.col("key")))


def translate_from_cache(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Vietnamese cells with their cached translation (``hit``) or their own text."""
    viet = filter_language(cells).withColumn("key", trim_ws(F.col("cell_text")))
    entries = best_cache_entries(cache).where(F.col("usable")).select("key", "cleaned")
    joined = viet.join(entries, "key", "left")
    hit = F.col("cleaned").isNotNull()
    return joined.select(
        *TRANSLATION_CELL_KEY, "cell_text",
        F.when(hit, F.col("cleaned")).otherwise(F.col("cell_text")).alias("translated"),
        hit.alias("hit"),
    )


def enrich_distinct(values: DataFrame, col: str, provider: Callable[[str], str | None]) -> DataFrame:
    """Call ``provider`` once per distinct value of ``col`` (in parallel, on executors).

    An empty or unchanged answer is a failure: ``ok`` is false and ``answer`` NULL. The
    result is lazy: write it before using it more than once, or the calls are repeated.
    """
    distinct = values.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    # A set number of tasks: distinct values are small, and adaptive execution would merge
    # them into one task that waits for one answer after the other.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = distinct.repartition(tasks, "value")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = [provider(v) for v in pdf["value"]]
            ok = [a is not None and a != "" and a != v for a, v in zip(answers, pdf["value"])]
            yield pd.DataFrame(
                {"value": pdf["value"], "answer": [a if good else None for a, good in zip(answers, ok)], "ok": ok}
            )

    return distinct.mapInPandas(call, "value string, answer string, ok boolean")


def translate_column(
    cells: DataFrame,
    cache: DataFrame,
    provider: Callable[[str], str | None],
    answers_sink: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Translate Vietnamese cells: a usable cache entry first, else the provider's answer
    (called once per distinct missed text), else the cell's own text. ``source`` says
    which one was used: ``cache``, ``service`` or ``original``."""
    viet = filter_language(cells).withColumn("key", trim_ws(F.col("cell_text")))
    entries = best_cache_entries(cache).where(F.col("usable")).select("key", "cleaned")
    looked_up = viet.join(entries, "key", "left")
    answers = enrich_distinct(looked_up.where(F.col("cleaned").isNull()), "key", provider)
    if answers_sink is not None:
        answers = answers_sink(answers)
    joined = looked_up.join(answers.withColumnRenamed("value", "key"), "key", "left")
    from_service = F.col("cleaned").isNull() & F.coalesce(F.col("ok"), F.lit(False))
    return joined.select(
        *TRANSLATION_CELL_KEY, "cell_text",
        F.when(F.col("cleaned").isNotNull(), F.col("cleaned"))
        .when(from_service, F.col("answer"))
        .otherwise(F.col("cell_text"))
        .alias("translated"),
        F.when(F.col("cleaned").isNotNull(), F.lit("cache"))
        .when(from_service, F.lit("service"))
        .otherwise(F.lit("original"))
        .alias("source"),
    )


def update_cache(
    cells: DataFrame,
    cache: DataFrame,
    provider: Callable[[str], str | None],
    min_uses: int = 2,
    answers_sink: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The cache after a run: seen texts add their cell count to the entry's uses; new
    texts are translated once and stored with their count when the answer is good;
    unseen entries keep their uses. Entries below ``min_uses`` are dropped.

    ``answers_sink`` may materialize the provider's answers so that no text is sent twice.
    """
    seen = (
        filter_language(cells)
        .select(trim_ws(F.col("cell_text")).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    entries = best_cache_entries(cache)
    joined = seen.join(entries, "key", "full_outer")
    misses = joined.where(F.col("n").isNotNull() & ~F.coalesce(F.col("usable"), F.lit(False)))
    answers = enrich_distinct(misses, "key", provider)
    if answers_sink is not None:
        answers = answers_sink(answers)
    with_answers = joined.join(answers.withColumnRenamed("value", "key"), "key", "left")
    usable = F.coalesce(F.col("usable"), F.lit(False))
    seen_hit = F.col("n").isNotNull() & usable
    seen_new = F.col("n").isNotNull() & ~usable & F.coalesce(F.col("ok"), F.lit(False))
    unseen = F.col("n").isNull() & usable
    out = with_answers.select(
        F.col("key").alias("source_text"),
        F.when(seen_hit | unseen, F.col("cleaned")).when(seen_new, F.col("answer")).alias("translation"),
        F.when(seen_hit, F.col("uses") + F.col("n"))
        .when(seen_new, F.col("n"))
        .when(unseen, F.col("uses"))
        .cast("int")
        .alias("uses"),
    )
    return out.where(F.col("translation").isNotNull() & (F.col("uses") >= min_uses))
