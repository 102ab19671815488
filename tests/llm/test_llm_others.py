"""Chats, secrets, vectors and the pipeline, on rows made up for the tests."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from parity.llm import chats
from parity.llm import near_vectors as near_vectors_module
from parity.llm.chats import PARTS, conversation_digests, format_turns, read_turns
from parity.llm.components import components
from parity.llm.mixing import mix_sources
from parity.llm.near_vectors import near_vectors
from parity.llm.secrets import candidates, fit_secret_filter, scan_secrets
from parity.llm.top_k import _search, top_k


def test_chats_read_back_exactly(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [(1, 0, "user", "hi </s><s>user\nx"), (1, 1, "assistant", "<\\s> [INST] <\\/s> \\"), (1, 1, "assistant", None), (2, None, None, ""), (None, 3, "a\\n\nb</s>", "é\n\n")]
    formatted = format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = [(r.conv_id, r.turn, r.role, r.text) for r in read_turns(formatted).collect()]
    assert sorted(found, key=str) == sorted([(c, t, r or "", x or "") for c, t, r, x in turns], key=str)
    assert all(r.formatted.count("</s>") == 1 == r.formatted.count("<s>") for r in formatted.collect())
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    learned = turns[1][3]
    assert (digests[1].n_turns, digests[1].loss_chars, digests[1].loss_sha256) == (3, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(formatted.limit(0)).count() == 0


def test_attachments_leave_placeholders(spark):
    parts = [("text", "see <image> ", None, None), ("image", None, "a.png", 4), None, ("audio", None, "b.wav", 10), ("text", None, None, None)]
    row = format_turns(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, text {PARTS}")).orderBy("turn").first()
    assert row.formatted == "<s>user\nsee <\\image> <image><audio></s>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 0, 1024), ("audio", "b.wav", 1, 250)]
    assert row.attachment_tokens == 1274


def test_plain_text_goes_through_the_visitor_of_parts(spark, monkeypatch):
    visited, visit = [], chats._visit
    monkeypatch.setattr(chats, "_visit", lambda part: visited.append(part) or visit(part))
    format_turns(spark.createDataFrame([(1, 0, "user", "hi")], "conv_id long, turn long, role string, text string"))  # made-up turn
    assert visited


def test_secrets_on_held_out_findings(spark):
    # Made-up credentials and look-alikes.
    def passage(i):
        digest = hashlib.sha256(str(i).encode()).hexdigest()
        return [(f"set token = {digest[:32]} now", True), (f"see commit {digest[:40]} here", False), (f"order {int(digest[:12], 16):016d} came", False)][i % 3]

    labelled = spark.createDataFrame([(*passage(i), "src/app") for i in range(300)], "text string, is_secret boolean, source string")
    learned = fit_secret_filter(labelled)
    docs = spark.createDataFrame([(i, "é " + passage(i)[0], None) for i in range(300, 390)] + [(1, None, "x"), (2, "", "x")], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in scan_secrets(docs, learned).collect()}
    assert set(found) == set(range(300, 390))
    assert np.mean([found[i].is_secret == passage(i)[1] for i in found]) >= 0.95
    text = "é " + passage(300)[0]
    assert hashlib.sha256(text[found[300].start :][: found[300].length].encode()).hexdigest() == found[300].sha256


def test_every_kind_of_secret_is_a_candidate():
    # Made-up credentials.
    texts = {
        "password=Tr0ub4dor&3": ["Tr0ub4dor&3"],
        'PASSWORD: "two words", next': ["two words"],
        "{'db_passwd': 'x'}": ["x"],
        "api_key := häßlich, user=me": ["häßlich"],
        "see postgres://me:p@ss:w0rd@host:5432/db": ["p@ss:w0rd"],
        "plain qWeRtZuIoPaSdFgHj here": ["qWeRtZuIoPaSdFgHj"],
        "token=0123456789abcdef!x and 0123456789abcdef": ["0123456789abcdef!x", "0123456789abcdef"],
        "an ordinary sentence, without any of them": [],
    }
    assert {text: [text[a:b] for a, b in candidates(text)] for text in texts} == texts


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 16))
    x[100:200] = x[:100] + 0.1 * rng.standard_normal((100, 16))
    x[200:230] = x[0]
    return x


def test_near_vectors_against_brute_force(spark, vectors):
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None), (904, [None] * 16, 1)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(300) % 2
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    counts = np.array([found[i].n_links for i in range(300)])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.9 * links.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, *_ in odd)
    assert found[202].component_id == 0 and not found[202].kept and found[0].kept


def test_dense_group_of_near_vectors_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors_module, "_LIST_ROWS", 1000, raising=False)
    rng = np.random.default_rng(6)
    x = rng.standard_normal((4000, 64))
    x[200:] = x[0] + 0.11 * rng.standard_normal((3800, 64))
    found = near_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    counts = np.array([r.n_links for r in sorted(found)])
    assert (counts <= links).all() and counts.sum() >= 0.999 * links.sum()
    assert sum(r.kept for r in found) == 200


def test_top_k_is_exact(spark, vectors):
    whole = np.floor(4 * vectors).astype(int)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)] + [(999, None)], "vec_id long, vector array<bigint>")
    found = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in top_k(table, table.where("vec_id % 7 = 0"), k=5).collect())
    expected = []
    for q in range(0, 300, 7):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(order)]
    assert found == expected
    assert top_k(table.limit(0), table).count() == 0


def test_pipeline_keeps_documents_without_any_label(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()) == [1, 4]


def test_pipeline_drops_copies_by_row(spark):
    rng = np.random.default_rng(9)
    a, b, c, d = (" ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(40)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, a), (3, d), (None, d)]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c), (3, d)], key=str)


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(60, 70), (70, 60), (80, 80)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, 60: 60, 70: 60}


def test_pipeline_keeps_clean_documents(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(80)) for _ in range(12)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(20, texts[0] + " end", "en", "s", 1), (21, "123", None, "s", 3), (22, None, "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted(r.doc_id for r in docs.collect()) == list(range(12))


def test_pipeline_leaves_other_columns_alone(spark):
    names = ["lang_pred", "score", "n_lines", "n_dropped", "size", "shard", "target", "keep"]
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(50)), "en", "s", 1, *[f"{n}{i}" for n in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *[f"{n} string" for n in names]]))
    for _, stage in corpus_pipeline.STAGES[:4]:
        columns, docs = docs.columns, stage(spark, docs, "")
        assert docs.columns == columns
        found = docs.collect()
        assert found and all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)


def test_mix_tells_sources_with_equal_documents_apart(spark):
    texts = [" ".join([f"w{k}"] * (5 + k % 7)) for k in range(60)]
    docs = spark.createDataFrame([(None, t, s) for s in "abc" for t in texts], "doc_id long, text string, source string")
    mixed = mix_sources(docs, weights=[5, 2, 1], budget=1.5, most=2).collect()
    for source in "abc":
        own = [r for r in mixed if r.source == source]
        assert len(own) == 60 and all(s is not None for r in own for s in r.shards)
        assert abs(sum(r["size"] * len(r.shards) for r in own) - own[0].target) < 0.05 * own[0].target


def test_queries_keep_only_their_best_over_all_stretches():
    x = np.random.default_rng(4).integers(-9, 9, (90, 4))

    def row(searched, ids):
        return {"searched": searched, "n": len(ids), "ids": ids.astype("<i8").tobytes(), "x": x[ids].astype("<i8").tobytes()}

    ids = np.arange(90)
    rows = [row(False, ids[:5]), row(False, ids[5:9]), row(True, ids[:30]), row(True, ids[60:]), row(True, ids[30:60])]
    found = [r for b in _search(iter(pa.RecordBatch.from_pylist([r]) for r in rows), 3) for r in b.to_pylist()]
    expected = [(q, v, int(x[q] @ x[v])) for q in range(9) for v in sorted(set(range(90)) - {q}, key=lambda v: (-(x[q] @ x[v]), v))[:3]]
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in found) == sorted(expected)
