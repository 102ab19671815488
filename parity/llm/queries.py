"""Each operator applied to the whole tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.byte_prefixes import SPLIT_PATTERN, decode_ids, encode_texts
from parity.llm.language import fit_languages, predict_languages
from parity.llm.lines import drop_shared_lines
from parity.llm.mixing import mix_sources
from parity.llm.near_vectors import near_vectors, valid_vector
from parity.llm.packing import pack_documents
from parity.llm.saved import saved
from parity.llm.shingles import similar_documents
from parity.llm.token_files import read_token_files, token_folder, write_token_files
from parity.llm.top_k import top_k
from parity.llm.vector_codes import compress_vectors
from parity.tables import read_table


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the corpus's token files, with a checksum of the ids."""
    folder = token_folder(spark)
    manifest = write_token_files(read_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), folder, end_id=1)
    return read_token_files(manifest, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces that make up training sequences of 2,048 ids, with a checksum of each."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after lines of 20 characters or more that three documents share are left only
    in the last of them, as line counts and a checksum of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = drop_shared_lines(docs, min_chars=20, min_docs=3, keep="last")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, weights=[5, 2, 1], budget=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    predicted = predict_languages(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest score, all in integers."""
    rows = read_table(spark, data_dir, "embeddings").where(valid_vector("embedding") | F.forall("embedding", lambda x: x == 0))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = saved(rows.select("vec_id", whole.alias("vector")), "whole-vectors")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text as ids of a byte-level vocabulary for many languages and decoded again, as checksums."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks, SPLIT_PATTERN), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 codes of one byte, with its error and the summed error of its label."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    rows = saved(codes.select("row.vec_id", "row.label", code.alias("code"), "error"), "vector-codes")
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    found = rows.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
