"""Byte-level encoding, vector codes and the conversation trie against plain definitions."""

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from parity.llm.byte_prefixes import LiveText, PrefixEncoder, decode_ids, encode_texts, read_ranks, stand_ins
from parity.llm.conversation_trie import conversation_trie
from parity.llm.queries import SPLIT_PATTERN, tokenizer
from parity.llm.vector_codes import compress_vectors, exact_product

#: Pieces of made-up texts: contractions cut short, runs of white space, letters that not every
#: version of Unicode knows, bytes of several scripts.
SCRAPS = ["a", "the", " ", "  ", "\n", "'", "'s", "re", "'r", "e", "é", "日本", "ありがとう", "՘", "7", "!!", "\t", "действ", "\x1c", "\U0010ffff", "😀", "aaaa", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks_path():
    return tokenizer("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def test_texts_encode_as_the_library_does_and_decode(spark, odd, ranks_path, library):
    rng = random.Random(1)
    texts = [None, "", "x" * 5000 + " " * 3000, *("".join(rng.choices(SCRAPS, k=rng.randint(1, 30))) for _ in range(1500))]
    made_up = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'extra' AS ids")
    given = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for docs in (made_up, given):
        found = decode_ids(encode_texts(docs, ranks_path, SPLIT_PATTERN), ranks_path).collect()
        expected = [(r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect()]
        assert sorted((r.doc_id, r.ids, bytes(r.data)) for r in found) == sorted(expected)
    assert decode_ids(encode_texts(made_up.limit(0), ranks_path, SPLIT_PATTERN), ranks_path).count() == 0


def test_text_under_edit_keeps_exact_ids(ranks_path, library):
    encoder = PrefixEncoder(read_ranks(ranks_path), SPLIT_PATTERN, stand_ins(SPLIT_PATTERN))
    rng = random.Random(2)
    for _ in range(100):
        live = LiveText(encoder)
        for _ in range(20):
            start = rng.randint(0, len(live.text))
            end = min(len(live.text), start + rng.choice([0, 0, 1, 3, 10]))
            expected = live.text[:start] + (new := "".join(rng.choices(SCRAPS, k=rng.randint(0, 5)))) + live.text[end:]
            live.replace(start, end, new)
            assert live.text == expected and live.ids == library.encode_ordinary(expected)
        live.append("'re")
        assert live.ids == library.encode_ordinary(live.text)


def test_an_append_computes_only_new_entries(ranks_path):
    encoder = PrefixEncoder(read_ranks(ranks_path), SPLIT_PATTERN, {})
    seen = []
    extend = encoder.extend
    encoder.extend = lambda last, data: seen.append(len(data) + 1 - len(last)) or extend(last, data)
    live = LiveText(encoder, "b" * 4000)
    seen.clear()
    live.append("c")
    assert sum(seen) == 1


def test_plain_words_are_never_split_and_others_once(ranks_path, library):
    encoder = PrefixEncoder(read_ranks(ranks_path), SPLIT_PATTERN, stand_ins(SPLIT_PATTERN))
    split, pieces = [], encoder.pieces
    encoder.pieces = lambda text, start=0: split.append(text) or pieces(text, start)
    texts = [f"Made-up words it's{mark} made up" for mark in (".", ",", "###", "  ")] * 3
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == list(map(library.encode_ordinary, texts))
    assert sorted(split) == sorted(["Made-up", " it's", ".", ",", "###", "   made"])


def test_products_are_exact_beyond_floats():
    rng = np.random.default_rng(1)
    for high, inner in itertools.product((5, 1 << 20, 1 << 29), (1, 4, 100)):
        a, b = rng.integers(-high, high, (7, inner)), rng.integers(-high, high, (inner, 9))
        exact = a.astype(object) @ b.astype(object)
        fits = (abs(exact) < 1 << 63).astype(bool)
        assert (exact_product(a, b).astype(object) == exact)[fits].all()


def codes_by_definition(rows, parts, entries, rounds, scale):
    rows = sorted((i, [int(np.floor(float(x) * scale)) for x in v]) for i, v in rows)
    x = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].copy()
    for left in range(rounds, -1, -1):
        distance = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=1)
        for p, k in itertools.product(range(parts if left else 0), range(len(books))):
            if (code[:, p] == k).any():
                books[k, p] = x[code[:, p] == k, p].sum(axis=0) // (code[:, p] == k).sum()
    return Counter((i, tuple(c), int(e)) for (i, _), c, e in zip(rows, code.tolist(), distance.min(axis=1).sum(axis=1))), books.transpose(1, 0, 2)


def test_vector_codes_equal_their_definition(spark):
    rng = np.random.default_rng(3)
    good = [(i % 250, rng.normal(size=8).round(1).tolist()) for i in range(300)] + [(7, [100_000.0] * 8)]
    bad = [(1, None), (2, [None] * 8), (3, [float("nan")] * 8), (4, [float("inf")] * 8), (5, [1.0] * 7), (6, []), (0, [1e30] * 8)]
    vectors = spark.createDataFrame([(*r, "x") for r in good + bad], "vec_id long, embedding array<double>, code string").repartition(5)
    found, books = compress_vectors(vectors, parts=4, entries=16, rounds=2)
    expected, expected_books = codes_by_definition(good, 4, 16, 2, 256)
    assert Counter((r["row"]["vec_id"], tuple(r["code"]), r["error"]) for r in found.collect()) == expected
    assert (books == expected_books).all()
    assert {r["row"]["code"] for r in found.collect()} == {"x"}
    nothing, books = compress_vectors(vectors.limit(0), parts=4)
    assert nothing.count() == 0 and books.shape[1] == 0


def trie_by_definition(turns, extra):
    conversations = defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text in turns:
        conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in conversations.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in conversations.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    leaves, kept = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        kept[path] = sum(kept[c] for c in below) + (len(path) and (len(members[path]) - 1) * len(path[-1][1].encode()))
        if path:
            children[path[:-1]].append(path)
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == path)
        parent = min(members[path[:-1]]) if path else None
        yield min(convs), len(path), parent, len(convs), len(children[path]), leaves[path], kept[path], hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("capacity", [1, 3, 4096])
def test_trie_equals_its_definition(spark, capacity):
    rng = random.Random(capacity)
    # Made-up turns: many conversations begin alike, some are equal, one is long.
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é", None])) for c in range(-5, 60) for t in range(rng.randint(1, 5))]
    turns += [(c, t, "user", "same") for c in range(100, 140) for t in range(6)] + [(200, t, "user", str(t // 2)) for t in range(300)]
    turns += [(201, None, "user", "first"), (201, 0, "user", "then")]
    extra = [300, 301, 100]
    table = spark.createDataFrame(turns + [(None, 0, "user", "no id")], "conv_id long, turn long, role string, text string").repartition(7)
    found = conversation_trie(table, spark.createDataFrame([(c,) for c in extra], "conv_id long"), capacity)
    assert Counter(map(tuple, found.collect())) == Counter(trie_by_definition(turns, extra))
    assert conversation_trie(table.limit(0), capacity=capacity).count() == 0


def test_texts_of_one_row_group_are_encoded_by_many_tasks(spark, scratch):
    # Words made up for the test, in a file that one task reads.
    rng = np.random.default_rng(6)
    words = ["".join(w) for w in rng.choice(list("abcdefgh"), (2000, 7))]
    spark.createDataFrame([(i, " ".join(rng.choice(words, 2500))) for i in range(400)], "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/texts")
    docs = spark.read.parquet(f"{scratch}/texts")
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), r"\S+|\s+")
    assert encoded.select("doc_id", F.spark_partition_id().alias("task")).agg(F.count_distinct("task")).first()[0] > 1
