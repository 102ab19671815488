"""Text operators against brute force, on rows made up for the tests."""

import os
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parity.llm import shingles
from parity.llm.encoder import TextEncoder, cut_words
from parity.llm.language import fit_languages, predict_languages
from parity.llm.lines import drop_shared_lines
from parity.llm.mixing import mix_sources, shard_quota, shuffled_shards
from parity.llm.packing import hilbert_keys, pack_documents
from parity.llm.shingles import similar_documents
from parity.llm.token_files import read_token_files, token_folder, write_token_files

SCHEMA = "doc_id long, text string, source string, size string, node int, hash string"
ODD_TEXTS = ["", " ", "\n", "a  b", "a \n b", "  x\n\n  y ", "it's  o k", "x\t\n\ny", "Ünï ́x ΑΣ ΑΣ.x", "a　 b", "end.\nNext, one.", "\x1c c \x85 d"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd and long texts, a repeated row, and columns named like internal ones."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(400)]
    rows = [(i, t, "a") for i, t in enumerate(ODD_TEXTS)] + [(90, None, None), (91, None, "b")]
    for i in range(100, 160):
        text = [str(w) for w in rng.choice(words, rng.integers(2, 400))]
        rows += [(i, " ".join(text), "ab"[i % 2]), (i + 100, " ".join(text), "c"), (i + 200, " ".join([*text[:-1], "Changed\nend"]), None)]
    rows += [(100, rows[14][1], "a"), (None, "no id at all", "b"), (1000, "long " * 30_000, "b")]
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name, docs):
    texts = [r.text for r in docs.collect()] + ["<|endoftext|> a <|endoftext|>"]
    plain = Tokenizer.from_file(tokenizer(name))
    with open(tokenizer(name)) as f:
        encoder = TextEncoder(f.read())
    for _ in range(2):  # the second time from memory
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_word_is_encoded_once_whatever_follows_it(name):
    with open(tokenizer(name)) as f:
        text_encoder = TextEncoder(f.read())
    # Made-up text: one word before marks, stops and line breaks.
    texts = pa.array([None, "É ä wordé### wordé*** wordé, wordé. wordé.\nwordé!! wordé", "", "İ.Σ a  b\n\nc 　 d—. e"]).slice(1)
    words, bounds = cut_words(texts)
    assert "".join(words.to_pylist()) == "".join(texts.to_pylist())
    assert set(words[: bounds[1]].to_pylist()) == {"É", " ä", " wordé", "wordé", "###", "***", ",", ".", "\n", "!!"}
    plain = Tokenizer.from_file(tokenizer(name))
    ids, starts = text_encoder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]


def expected_ids(docs, name):
    plain = Tokenizer.from_file(tokenizer(name))
    return {(r.doc_id, r.text): plain.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}


def test_token_files_round_trip(spark, docs):
    folder = token_folder(spark)
    manifest = write_token_files(docs, tokenizer("word_bpe_49k.json"), folder, end_id=1)
    rows = sorted(read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i)) and len(ids) == docs.count()
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)]).tolist()[:-1]
    found = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    expected = expected_ids(docs, "word_bpe_49k.json")
    assert found == sorted((r.doc_id or -1, expected[r.doc_id, r.text]) for r in docs.collect())


def test_packed_pieces_cover_every_id_once(docs):
    pieces = pack_documents(docs, tokenizer("byte_bpe_50k.json"), length=64).collect()
    expected = expected_ids(docs, "byte_bpe_50k.json")
    assert sum(p.length for p in pieces) == sum(len(expected[r.doc_id, r.text]) for r in docs.collect())
    long = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.doc_id == 1000)
    assert sum((ids for _, ids in long), []) == next(v for (i, _), v in expected.items() if i == 1000)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(n == 64 for s, n in filled.items() if s != max(filled))


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_shared_lines_stay_in_one_document(spark):
    line = "a line that is long enough to count"
    rows = [(1, f"{line}\nown"), (2, f"  {line.upper()}\t\nown"), (3, f"x\n{line}\n{line}"), (3, f"x\n{line}\n{line}"), (4, None), (5, ""), (None, line)]
    rows += [(6, "\n".join(["short"] * 200 + [line]))]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, keep int")
    found = sorted(((r.doc_id or 0, r.text, r.n_lines, r.n_dropped, r.keep) for r in drop_shared_lines(docs, keep="first").collect()), key=str)
    kept = [(0, line, 1, 0, 7), (1, f"{line}\nown", 2, 0, 7), (2, "own", 2, 1, 7), (3, "x", 3, 2, 7), (3, "x", 3, 2, 7), (4, None, 1, 0, 7), (5, "", 1, 0, 7)]
    assert found == sorted([*kept, (6, "\n".join(["short"] * 200), 201, 1, 7)], key=str)
    assert {r.doc_id for r in drop_shared_lines(docs, min_docs=5).where("n_dropped > 0").collect()} == set()


def test_similar_documents_equal_brute_force(docs):
    for words, percent in ((3, 90), (5, 80)):
        sets = {}
        for r in docs.where("doc_id IS NOT NULL").collect():
            found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
            sets[r.doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
        first = {i: i for i in sets}
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((first[a], first[b]))
                first = {i: low if f == high else f for i, f in first.items()}
        rows = similar_documents(docs, words, percent).collect()
        assert len(rows) == docs.count()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {i: (len(s), first[i]) for i, s in sets.items()}


def test_large_groups_of_near_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_BLOCK_HOLDERS", 60, raising=False)
    monkeypatch.setattr(shingles, "_BLOCK_SHINGLES", 60 * 256, raising=False)

    def bounded(compare):
        def checked(batches, *args):
            sizes = Counter()

            def counted():
                for batch in batches:
                    sizes.update(batch.column(0).to_pylist())
                    yield batch

            yield from compare(counted(), *args)
            assert max(sizes.values(), default=0) <= 250

        return checked

    monkeypatch.setattr(shingles, "_candidates", bounded(shingles._candidates))
    monkeypatch.setattr(shingles, "_linked", bounded(shingles._linked))
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(3000)]
    base = list(rng.choice(words, 120))
    texts = [[*base[:k], f"new{k}x{i}", *base[k + 1 :]] for i in range(400) for k in [int(rng.integers(120))]]
    # A chain leads away from the group: each text is similar to the one before it only.
    for step in range(1, 13):
        texts.append([f"other{j}" if j < 6 * step else w for j, w in enumerate(base)])
    texts += [list(rng.choice(words, 120)) for _ in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t[i : i + 3]) for i in range(len(t) - 2)} for t in texts]
    first = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if first[a] != first[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((first[a], first[b]))
            first = [low if f == high else f for f in first]
    found = {r.doc_id: r.component_id for r in similar_documents(docs, words=3, percent=80).collect()}
    assert found == dict(enumerate(first))


def test_mix_meets_targets(docs):
    mixed = mix_sources(docs, weights=[5, 2, 1], budget=1.5, most=2, n_shards=5).collect()
    assert len(mixed) == docs.count()
    for source in {r.source for r in mixed}:
        rows = [r for r in mixed if r.source == source]
        assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and len(r.shards) <= 2 for r in rows)
        taken = sum(r.size * len(r.shards) for r in rows)
        assert rows[0].source_size == sum(r.size for r in rows) and rows[0].target <= 2 * rows[0].source_size
        assert 0 <= rows[0].target - taken <= max(60, 0.05 * rows[0].target) or source == "b"  # b holds one very long text
    copies = shuffled_shards(mix_sources(docs, weights=[5, 2, 1], budget=1.5, most=2, n_shards=5))
    assert copies.count() == sum(len(r.shards) for r in mixed)


def test_shard_quotas_add_up():
    totals = np.array([1000, 7, 0, 331])
    shares = [shard_quota(totals, 7, s, seed=3) for s in range(7)]
    assert (sum(q for _, q in shares) == totals).all()
    assert all((a + q == b).all() for (a, q), (b, _) in zip(shares, shares[1:]))


def test_languages_on_held_out_texts(spark):
    words = {"en": "the of and with this that from have", "de": "der und nicht mit das eine auch sich", "fr": "les des une dans pour avec est pas", "es": "los las una con para por esta como"}
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(words[c].split(), 30)), c) for i, c in enumerate(list(words) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 34 !", "de"), (902, "", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 3 <> 1"))
    found = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert all(found[i].lang_pred == c and 0.5 < found[i].score <= 1 for i, _, c in rows)
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (900, 901, 902))
    assert {r.lang_pred for r in predict_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_language_samples_stay_off_the_driver(spark):
    rows = [(i, ("der wald und das haus " if i % 2 else "the wood and the house ") + str(i), "de" if i % 2 else "en") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fit_languages(docs)  # what is imported or cached on first use doesn't count
    tracemalloc.start()
    try:
        model = fit_languages(docs)
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert most < 2_000_000  # the features of 1,000 texts take 8 MB
    assert model.languages == {"germanic": ["de", "en"]} and list(model.pair_weights) == [("de", "en")]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    folder = token_folder(spark)
    assert read_token_files(write_token_files(none, tokenizer("word_bpe_49k.json"), folder, 1), folder).count() == 0
    assert pack_documents(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert drop_shared_lines(none).count() == similar_documents(none).count() == mix_sources(none, [1.0]).count() == 0


def test_tables_that_grow_are_never_broadcast(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([(i, f"the same long line in every text\nand one of its own {i}") for i in range(6)], "doc_id long, text string")
    for found in (drop_shared_lines(docs), similar_documents(docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_counts_by_fragment_rule_out_unlike_long_sets():
    rng = np.random.default_rng(3)
    sets = sorted((np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in (2000, 2050, 2100)), key=len)
    sets.append(np.unique(np.concatenate([sets[2], rng.integers(0, 1 << 63, 90).astype(np.uint64)])))
    may_link = shingles._may_link(np.array([len(x) for x in sets]), [shingles._described(x, 80)[3] for x in sets], 80)
    assert [may_link(i, np.arange(4)).tolist() for i in (0, 2, 3)] == [[True, False, False, False], [False, False, True, True], [False, False, True, True]]
