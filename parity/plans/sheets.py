"""Jobs over spreadsheet cells (``sheet_cells``) and the saved translation cache
(``translation_cache``)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators import translate
from parity.tables import read_table
from parity.workspace import job_path, written

_DIGIT = re.compile(r"[0-9]")


def stand_in_translator(text: str) -> str:
    """A deterministic stand-in for the outside service: a text holding a digit comes
    back unchanged (a failure); any other text t comes back as '[ja] ' + t."""
    return text if _DIGIT.search(text) else "[ja] " + text


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def _cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "translation_cache")


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return translate.filter_language(_cells(spark, data_dir)).select(*translate.TRANSLATION_CELL_KEY, "cell_text")


def clean_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    cache = _cache(spark, data_dir)
    return cache.select(
        "source_text", "translation",
        translate.clean_translation(F.col("translation"), F.col("source_text")).alias("cleaned"),
    )


def translate_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return translate.translate_from_cache(_cells(spark, data_dir), _cache(spark, data_dir))


def enrich_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in service's answer to each distinct Vietnamese text, stored once."""
    viet = translate.filter_language(_cells(spark, data_dir))
    values = viet.select(translate.trim_ws(F.col("cell_text")).alias("value"))
    return written(translate.enrich_distinct(values, "value", stand_in_translator), "answers")


def update_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new cache, also written as a table; provider answers are stored once first."""
    base = job_path(spark, data_dir, "update_cache")

    def keep_answers(answers: DataFrame) -> DataFrame:
        answers.write.mode("overwrite").parquet(f"{base}/answers")
        return spark.read.parquet(f"{base}/answers")

    new_cache = translate.update_cache(
        _cells(spark, data_dir), _cache(spark, data_dir), stand_in_translator, answers_sink=keep_answers
    )
    new_cache.write.mode("overwrite").parquet(f"{base}/cache")
    return spark.read.parquet(f"{base}/cache")


def translate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vietnamese cells translated through the cache, then the stand-in service once per
    distinct miss (answers stored before use), keeping the original where both fail."""
    base = job_path(spark, data_dir, "translate_cells")

    def keep_answers(answers: DataFrame) -> DataFrame:
        answers.write.mode("overwrite").parquet(f"{base}/answers")
        return spark.read.parquet(f"{base}/answers")

    return translate.translate_column(
        _cells(spark, data_dir), _cache(spark, data_dir), stand_in_translator, answers_sink=keep_answers
    )
