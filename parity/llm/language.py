"""Language identification in two steps: first the language family, then, among the closely
related languages inside it, a vote of linear support vector machines, one for each pair.

A text is seen as the frequencies of its hashed letter triples, counted over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from parity.llm.encoder import in_chunks
from parity.operators.ranking import top_k_per_group

#: Languages by family (ISO 639-1). Any other label is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
    "semitic": "ar he mt",
    "uralic": "et fi hu",
}
UNKNOWN = "und"
_FEATURES = 2048
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


@dataclass
class LanguageModel:
    """Weights over the features, with the intercept last; small enough to ship to each task."""

    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, list[str]]
    pair_weights: dict[tuple[str, str], np.ndarray]


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 2000) -> LanguageModel:
    """Train on at most ``per_language`` documents of each language, chosen by a hash of the id.

    Rows without text or label are left out. With no labelled row at all, the model knows no
    language and predicts ``und``. The classifiers are trained by tasks; only their weights reach
    the driver.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    keys = rows.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("hash"), F.col(id_col).alias("id"))
    keys = top_k_per_group(keys, ["lang"], [F.col("hash"), F.col("id")], per_language, salt_cols=["id"])
    keys = keys.select("id").distinct()  # bounded, so broadcast
    texts = rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).join(F.broadcast(keys), "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "text", 4 << 20, 1000):
                rows = [x.tobytes() for x in text_features(chunk["text"])]
                family = pa.array([_FAMILY_OF.get(c, c) for c in chunk["lang"].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([chunk["lang"], family, pa.array(rows, pa.binary())], names=["lang", "family", "x"])

    # One group tells families apart; each family's own tells its languages apart.
    points = texts.select("lang", "text").mapInArrow(features, "lang string, family string, x binary").withColumn("row", F.monotonically_increasing_id())
    points = points.select("row", "lang", F.explode(F.array(F.lit(None).cast("string"), "family")).alias("family"), "x")
    fitted = points.groupBy("family").applyInArrow(_train, "family string, languages array<string>, weights binary").collect()
    weights = [np.frombuffer(f["weights"], np.float32) for f in fitted]
    of_family = {f["family"]: (f["languages"], w) for f, w in zip(fitted, weights) if f["family"] is not None}
    families = sorted(of_family)
    return LanguageModel(
        families,
        np.array([of_family[f][1] for f in families]),
        {f: of_family[f][0] for f in families},
        {tuple(f["languages"]): w for f, w in zip(fitted, weights) if f["family"] is None},
    )


def _train(key: tuple[pa.Scalar], points: pa.Table) -> pa.Table:
    """The classifiers of one group: one for each family if the group has no name, else one for
    each pair of the family's languages. Rows are taken in order, so that reruns agree."""
    place = np.argsort(np.argsort(points["row"].to_numpy()))
    labels, x, done = np.empty(len(place), object), np.empty((len(place), _FEATURES), np.float32), 0
    for batch in points.to_batches():
        rows = place[done : done + len(batch)]
        labels[rows] = batch["lang"].to_pylist()
        for row, point in zip(rows, batch["x"]):
            x[row] = np.frombuffer(point.as_buffer(), np.float32)
        done += len(batch)
    codes = sorted(set(labels))
    if key[0].as_py() is None:
        names = sorted({_FAMILY_OF.get(c, c) for c in codes})
        members = [[c for c in codes if _FAMILY_OF.get(c, c) == f] for f in names]
        weights = [_fit_svm(x, np.isin(labels, m)) for m in members]
    else:
        members = [list(pair) for pair in combinations(codes, 2)]
        names, weights = [None] * len(members), []
        for pair in members:
            rows = np.isin(labels, pair)
            weights.append(_fit_svm(x[rows], labels[rows] == pair[1]))
    columns = [pa.array(names, pa.string()), pa.array(members, pa.list_(pa.string())), pa.array([w.tobytes() for w in weights], pa.binary())]
    return pa.Table.from_arrays(columns, names=["family", "languages", "weights"])


def _fit_svm(x: np.ndarray, second: np.ndarray, penalty: float = 1e-4, steps: int = 250) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes weighing the same,
    by accelerated gradient descent. Rows of ``x`` have length one, which bounds the step."""
    sign = np.where(second, 1.0, -1.0).astype(np.float32)
    share = np.where(second, 0.5 / max(1, second.sum()), 0.5 / max(1, (~second).sum())).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):
        slack = share * sign * np.maximum(0, 1 - sign * (x @ ahead[:-1] + ahead[-1]))
        pull = np.append(slack @ x, slack.sum()) - penalty * ahead
        new = ahead + pull / 2
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from the text alone.

    The score is the family's share of the odds times the least certain of the winner's duels with
    its relatives. A null text, or one without a letter, is ``und`` with score 0. Existing
    columns called like the new ones are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    place = kept.columns.index(text_col)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, batch.schema.names[place], 4 << 20, 1000):
                texts = chunk.column(place)
                langs, scores = _decide(text_features(texts), shipped.value)
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                langs, scores = np.where(letters, langs, UNKNOWN), np.where(letters & (langs != UNKNOWN), scores, 0.0)
                yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(langs.tolist(), pa.string()), pa.array(scores)], names=[*chunk.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(predict, schema)


def _decide(x: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    if not model.families:
        return np.full(len(x), UNKNOWN, object), np.zeros(len(x))
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    logits = x @ model.family_weights.T
    odds = np.exp(4 * (logits - logits.max(axis=1, keepdims=True)))
    odds /= odds.sum(axis=1, keepdims=True)
    family = odds.argmax(axis=1)
    langs, scores = np.empty(len(x), object), odds.max(axis=1).astype(float)
    for k, name in enumerate(model.families):
        rows, members = np.flatnonzero(family == k), model.languages[name]
        votes, least = np.zeros((len(rows), len(members))), np.ones((len(rows), len(members)))
        for a, b in combinations(range(len(members)), 2):
            second = 1 / (1 + np.exp(-4 * np.clip(x[rows] @ model.pair_weights[members[a], members[b]], -10, 10)))
            votes[:, a] += second < 0.5
            votes[:, b] += second >= 0.5
            least[:, a] = np.minimum(least[:, a], 1 - second)
            least[:, b] = np.minimum(least[:, b], second)
        best = (votes + least / 2).argmax(axis=1)  # equal votes: the one that loses least clearly
        langs[rows] = np.array(members, object)[best]
        scores[rows] *= least[np.arange(len(rows)), best]
    return langs, scores


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed byte triples. Digits and
    punctuation count as spaces, and runs of only spaces don't count."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    letters = np.where(np.arange(256) >= 128, np.arange(256), 0)
    for a, b in (("a", "a"), ("A", "a")):
        letters[ord(a) : ord(a) + 26] = np.arange(ord(b), ord(b) + 26)
    x = letters.astype(np.uint32)[raw]
    x = np.concatenate([x, np.zeros(2, np.uint32)])
    triples = x[:-2] << 16 | x[1:-1] << 8 | x[2:]
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    feature = ((triples * np.uint32(2654435761)) >> np.uint32(21)).astype(np.int64)
    counted = triples != 0
    counts = np.bincount((doc * _FEATURES + feature)[counted], minlength=len(texts) * _FEATURES).reshape(len(texts), _FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)
