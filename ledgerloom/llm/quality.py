"""Score texts for quality with a linear model over n-grams (naive Bayes support vectors).

Features are indicators: which n-grams does a text hold? Words give n-grams of one
and two; their outlines (capitals, small letters, digits and signs) give n-grams
of bytes, and a last kind tells where words repeat the one before, so junk made
of new words is known by its looks. Each indicator is scaled by the logarithm of
the ratio of the classes' counts, then a linear model with hinge loss is fitted by
dual coordinate descent. A logistic curve, fitted on labelled texts that the
model did not see, turns margins into probabilities.

The model is fitted on at most ``MAX_LABELLED`` labelled texts, chosen by a hash;
scoring covers all texts. Defined cases: null and empty texts have no features and
get the score of the intercept; labels other than 0 and 1 are ignored; a document
that is labelled twice counts twice; without both labels every score is the share
of label 1 (0.5 without any).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import BASE, WHITE_SPACE, StringHasher, chunks, hashed_words, mix

MAX_LABELLED = 8_000
BITS = 20
OUTLINE = np.arange(256, dtype=np.uint8)
OUTLINE[65:91], OUTLINE[97:123], OUTLINE[128:], OUTLINE[48:58], OUTLINE[WHITE_SPACE] = 65, 97, 97, 48, 32


def features(texts: pa.Array):
    """The sorted distinct feature numbers of each text."""
    shift = np.uint64(64 - BITS)
    for _, data, offsets in chunks(texts):
        words, first = hashed_words(data, offsets)
        pairs = mix(words[:-1] * np.uint64(BASE) + words[1:])
        again = np.concatenate(([0], words[1:] == words[:-1])).astype(np.uint64)[: len(words)]
        again[first[:-1][first[:-1] < len(words)]] = 0
        again = mix(np.uint64(77) + 4 * again[:-2] + 2 * again[1:-1] + again[2:]) if len(words) > 2 else words[:0]
        start = np.arange(max(0, len(data) - 3))
        outline = StringHasher(OUTLINE[data])(start, start + 4)
        for (a, b), (c, d) in zip(zip(first[:-1], first[1:]), zip(offsets[:-1], offsets[1:])):
            found = np.concatenate((words[a:b], pairs[a: max(a, b - 1)], again[a: max(a, b - 2)], outline[c: max(c, d - 3)]))
            yield np.unique((found >> shift).astype(np.int32))


@dataclass
class QualityModel:
    """``weights`` per feature, and the curve ``1 / (1 + exp(-(slope * margin + offset)))``."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum() / np.sqrt(len(r) or 1) for r in rows])

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.offset, -500, 500)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = [1 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == c]), minlength=1 << BITS) for c in (1, 0)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def dual_coordinate_descent(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = 1.0,
                            epochs: int = 10, seed: int = 0) -> np.ndarray:
    """Weights of a linear hinge-loss model over indicators scaled by ``scale`` and the root of their number."""
    sign, weights, dual = 2.0 * good - 1, np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[r] / np.sqrt(len(r) or 1) for r in rows]
    squares = np.array([v @ v for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            if squares[i]:
                gradient = sign[i] * (weights[rows[i]] @ values[i]) - 1
                new = min(max(dual[i] - gradient / squares[i], 0.0), cost)
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weights * scale


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a weak pull towards zero."""
    x, at = np.column_stack((margins, np.ones(len(margins)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (good - p) - 1e-3 * at)
        at += np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``label``) names."""
    chosen = (labels.filter("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "label").limit(max_labelled))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"),
                                              pa.array(list(features(batch.column("text"))), pa.list_(pa.int32()))],
                                             ["doc_id", "label", "features"])

    # At most max_labelled pairs of numbers are broadcast.
    table = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "label", "text").mapInArrow(run, "doc_id bigint, label int, features array<int>")
             .toArrow().sort_by("doc_id"))
    good = table.column("label").to_numpy()
    rows = [r.values.to_numpy() for r in table.column("features")]
    if len(set(good)) < 2:
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(1 << BITS), 0.0, float(np.log(share / (1 - share))))
    unseen = np.random.default_rng(0).random(len(rows)) < 0.25
    for c in (0, 1):
        unseen[np.flatnonzero(good == c)[0]] = False
    own = [r for r, u in zip(rows, unseen) if not u]
    weights = dual_coordinate_descent(own, good[~unseen], log_count_ratios(own, good[~unseen]))
    model = QualityModel(weights, 1.0, 0.0)
    slope, offset = logistic_curve(model.margins([r for r, u in zip(rows, unseen) if u]), good[unseen])
    return QualityModel(weights.astype(np.float32), slope, offset)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; a column of that name is replaced."""
    docs = docs.drop("score")

    def run(batches):
        for batch in batches:
            scores = model.scores(list(features(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in docs.dtypes) + ", score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
