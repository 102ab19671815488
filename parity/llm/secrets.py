"""Scan for leaked credentials, with a random forest that removes false positives.

Anything that could be a key or password is a candidate. What tells a secret from an order
number, a checksum or a long word is how it looks and where it stands: its length, how its
characters follow one another, how much of it a dictionary covers, the path of the text and
the neighbouring words. A forest learns this from findings that people have labelled.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.saved import run_folder

#: A run of 12 or more key characters with a digit, or of 16 or more capitals or letters in mixed case.
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|[A-Z]{16}|(?=[A-Za-z+/_-]{16})[A-Z+/_-]*[a-z+/_-]+[A-Z])[A-Za-z0-9+/_-]{12,}={0,2}")
#: Any value that is given to a name like password or token, in quotes or up to white space.
_ASSIGNED = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credential)[\w-]{0,32}[\\"'\]]{0,3}[ \t]{0,8}(?::=|=>|[=:])[ \t]{0,8}"""
    r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|(\S*[^\s,;]|\S+))"""
)
#: The password in scheme://user:password@host.
_IN_URL = re.compile(r"://[^\s:/@]*:([^\s/]+)@")
_WORD = re.compile(r"[^\W\d_]+|[=:]")
_NEIGHBOUR_BUCKETS, _PATH_BUCKETS = 64, 8
_CONTEXT = 48


@dataclass
class SecretFilter:
    """A forest and what its features need: letter pairs and words of ordinary text."""

    forest: RandomForestClassificationModel
    pairs: np.ndarray
    words: frozenset[str]


def fit_secret_filter(labelled: DataFrame, text_col: str = "text", path_col: str = "source", label_col: str = "is_secret", at_most: int = 20_000) -> SecretFilter:
    """Learn from labelled findings: short passages around one candidate each.

    At most ``at_most`` findings are used, chosen by a hash of the passage. Passages without a
    candidate or label are left out; there must be findings of both kinds.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(text_col).alias("text"), F.col(path_col).cast("string").alias("path"), F.col(label_col).cast("double").alias("label"))
    # Each task offers what it has for the sample, so most rows are left out before.
    share = min(1.0, 2 * at_most / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(1 << 20)) < share * (1 << 20)).orderBy(F.xxhash64("text"), "text").limit(at_most)
    found = rows.toPandas()  # bounded by at_most
    seen = Counter(w for text in found["text"] for w in _WORD.findall(_without_candidates(text).lower()))
    pairs = np.ones((27, 27))
    for word, n in seen.items():
        codes = _letters(word)
        np.add.at(pairs, (codes[:-1], codes[1:]), n)
    pairs = np.log(pairs / pairs.sum(axis=1, keepdims=True))
    words = frozenset(w for w, n in seen.most_common(5000) if len(w) > 2)
    points = []
    for text, path, label in found.itertuples(index=False):
        if spans := candidates(text):
            points.append((_features(*spans[0], text, path, pairs, words), label))
    frame = labelled.sparkSession.createDataFrame(points, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=1, featureSubsetStrategy="0.3").fit(frame)
    # A fitted forest holds on to its training run and with it the session, which tasks can't take along.
    folder = run_folder(labelled.sparkSession, "forest")
    forest.save(folder)
    return SecretFilter(RandomForestClassificationModel.load(folder), pairs, words)


def scan_secrets(docs: DataFrame, learned: SecretFilter, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate in every whole text: doc_id, start and length (in characters), sha256 of
    the candidate (never the candidate itself), score (0 to 1) and is_secret (0.5 or more).

    Null and empty texts have no candidates; a null path counts as an empty one; repeated rows
    report their candidates each.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((learned.pairs, learned.words))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words = shipped.value
        for batch in batches:
            rows = []
            for doc, text, path in zip(*batch.columns):
                text = text.as_py() or ""
                for start, end in candidates(text):
                    rows.append((doc.as_py(), start, end - start, text[start:end], _features(start, end, text, path.as_py(), pairs, words)))
            if rows:
                kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "start", "length", "candidate", "x"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(path_col).cast("string").alias("path"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(scan, f"doc_id {id_type}, start long, length long, candidate string, x array<double>")
    found = found.select("doc_id", "start", "length", F.sha2("candidate", 256).alias("sha256"), array_to_vector("x").alias("features"))
    score = vector_to_array("probability")[1]
    return learned.forest.transform(found).select("doc_id", "start", "length", "sha256", score.alias("score"), (score >= 0.5).alias("is_secret"))


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of all that could be a key or password, in order; of those that overlap,
    the first and longest."""
    spans = [m.span() for m in _KEY.finditer(text)]
    spans += [m.span(m.lastindex) for pattern in (_ASSIGNED, _IN_URL) for m in pattern.finditer(text)]
    found, last = [], 0
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= last:
            found.append((start, end))
            last = end
    return found


def _without_candidates(text: str) -> str:
    kept, last = [], 0
    for start, end in candidates(text):
        kept.append(text[last:start])
        last = end
    return " ".join([*kept, text[last:]])


def _letters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.lower().encode("latin-1", "replace"), np.uint8).astype(int) - 96
    return np.where((codes > 0) & (codes < 27), codes, 0)


def _features(start: int, end: int, text: str, path: str | None, pairs: np.ndarray, words: frozenset[str]) -> list[float]:
    found = text[start:end]
    codes = np.frombuffer(found.encode(), np.uint8)
    kind = np.select([(codes >= 48) & (codes < 58), (codes >= 65) & (codes < 91), (codes >= 97) & (codes < 123)], [0, 1, 2], 3)
    letters = _letters(found)
    spelled = letters[:-1] * letters[1:] > 0
    prose = float(pairs[letters[:-1], letters[1:]][spelled].mean()) if spelled.any() else 0.0
    covered = sum(len(w) for w in _WORD.findall(found.lower()) if w in words) / len(found)
    counts = np.unique(codes, return_counts=True)[1] / len(codes)
    own = [
        float(len(found)),
        *(float((kind == k).mean()) for k in range(4)),
        float((kind[1:] != kind[:-1]).sum() / max(1, len(kind) - 1)),
        prose,
        covered,
        float(-(counts * np.log2(counts)).sum()),
        float(set(found.lower()) <= set("0123456789abcdef")),
    ]
    near = np.zeros(_NEIGHBOUR_BUCKETS)
    before = _WORD.findall(text[max(0, start - _CONTEXT) : start].lower())[-3:]
    after = _WORD.findall(text[end : end + _CONTEXT].lower())[:1]
    for word in before:
        near[zlib.crc32(word.encode()) % _NEIGHBOUR_BUCKETS] = 1
    where = np.zeros(_PATH_BUCKETS)
    for part in re.split(r"[/.\\]", path or ""):
        where[zlib.crc32(part.encode()) % _PATH_BUCKETS] = 1
    return [*own, float(bool(after)), *near.tolist(), *where.tolist()]
