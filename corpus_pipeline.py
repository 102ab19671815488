"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is written and
read again as the next stage's documents. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.language import fit_languages, predict_languages
from parity.llm.lines import drop_shared_lines
from parity.llm.mixing import mix_sources, shuffled_shards
from parity.llm.packing import pack_documents
from parity.llm.queries import tokenizer
from parity.llm.saved import grown, saved
from parity.llm.shingles import similar_documents
from parity.tables import read_table


def _apart(docs: DataFrame, used: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ``docs``, whose columns besides ``used`` have other names meanwhile, as
    operators add columns of their own."""
    names = {c: c if c in used else f"__column{i}" for i, c in enumerate(docs.columns)}
    result = step(docs.withColumnsRenamed({c: n for c, n in names.items() if c != n}))
    return result.select(*(F.col(n).alias(c) for c, n in names.items()))


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter; name the language of those that lack a label (``und`` if
    no document has one to learn from)."""

    def identify(docs: DataFrame) -> DataFrame:
        found = predict_languages(docs.where(F.col("text").rlike(r"\p{L}")), fit_languages(docs))
        return found.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return _apart(docs, ["doc_id", "text", "lang"], identify)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave lines that three documents share only in the first; drop documents left empty."""
    count_type = docs.schema["n_chars"].dataType

    def remove(docs: DataFrame) -> DataFrame:
        kept = drop_shared_lines(docs, min_chars=20, min_docs=3, keep="first").where("n_dropped < n_lines")
        return kept.withColumn("n_chars", F.length("text").cast(count_type))

    return _apart(docs, ["doc_id", "text", "n_chars"], remove)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id.

    Rows are told apart by a key of their own, as ids may be missing or repeated; those without
    an id come last.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    groups = similar_documents(rows.select(key.alias("key"), "text"), words=5, percent=80, id_col="key")
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id.__row")
    return rows.join(grown(others), "__row", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""

    def mix(docs: DataFrame) -> DataFrame:
        return shuffled_shards(saved(mix_sources(docs, weights=[5, 2, 1], budget=1.5, most=2), "mixed"))

    return _apart(docs, ["doc_id", "text", "source"], mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the corpus into sequences of 2,048 token ids."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_languages),
    ("shared lines", remove_shared_lines),
    ("similar documents", keep_one_of_similar),
    ("mix", mix_by_source),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
