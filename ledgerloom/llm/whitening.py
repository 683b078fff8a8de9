"""Whitening: directions in which a table of vectors has unit variance and no correlation.

1. Tasks centre their rows and reduce them block by block to a triangle R with
   the same inner products (QR); triangles are merged in rounds until few are left.
   No product of the rows is ever formed, so small variances keep their digits.
2. Householder reflections turn R into a bidiagonal matrix.
3. Its singular values come from the differential qd algorithm with shifts (dqds),
   each shift a lower bound that leaves the rest positive.
4. Each direction comes from a twisted factorisation, glued where it is most
   accurate, and is reflected back.

The model is as large as a square of the vectors' length; it is all that reaches the
driver. Defined cases: rows whose vector is null, empty, or holds null or non-finite
numbers take no part, nor do those of another length than most; rows that repeat an
id or a vector count as often as they stand there; directions without variance are
left out, so a table without two different vectors has none.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved

EPS = np.finfo(float).eps
MERGED = 16
# Below this share of the largest deviation, rounding decides about a direction.
SMALLEST = 1e-10


@dataclass
class Whitening:
    """``n`` fitted rows, ``sums`` per dimension, and per component its ``directions`` (a column), ``variances`` and
    ``explained``, the share of all variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / max(1, self.n)) @ (self.directions / np.sqrt(self.variances))


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of a square matrix ``U B V'``, by Householder reflections."""
    a, n = a.copy(), len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform: the new values and the intermediate ones, which are negative if ``shift`` is too large."""
    d, new_q, new_e, between = q[0] - shift, [], [], [q[0] - shift]
    for off, following in zip(e, q[1:]):
        new_q.append(d + off)
        ratio = following / new_q[-1] if new_q[-1] else math.inf
        new_e.append(off * ratio)
        d = d * ratio - shift
        between.append(d)
    return new_q + [d], new_e, between


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix without zeros on its diagonal, largest first (dqds)."""
    q, e, shifted, found = (diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0, []
    while q:
        if len(q) == 1 or e[-1] <= EPS * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[:-1]
            continue
        q, e, between = qd_step(q, e, 0.0)
        if min(between) <= 0:
            continue
        # The inverses add up to the trace of the inverse matrix, so this never exceeds the smallest value.
        shift = (1 - 16 * EPS) / sum(1 / d for d in between)
        moved = qd_step(q, e, shift)
        if min(moved[2]) > 0:
            q, e, shifted = moved[0], moved[1], shifted + shift
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix that belongs to a squared singular value."""
    n, pivots, ratios = len(diagonal), diagonal ** 2, above / diagonal[:-1]
    down, up = np.empty(n), np.empty(n)
    lower, upper = np.zeros(n - 1), np.zeros(n - 1)
    down[0], up[-1] = -value, pivots[-1] - value
    for i in range(n - 1):
        lower[i] = pivots[i] * ratios[i] / (down[i] + pivots[i] or EPS * value)
        down[i + 1] = lower[i] * ratios[i] * down[i] - value
    for i in range(n - 2, -1, -1):
        ratio = pivots[i] / (pivots[i] * ratios[i] ** 2 + up[i + 1] or EPS * value)
        upper[i] = ratios[i] * ratio
        up[i] = up[i + 1] * ratio - value
    twist = int(np.argmin(np.abs(down + up + value)))
    vector = np.zeros(n)
    vector[twist] = 1
    for i in range(twist - 1, -1, -1):
        vector[i] = -lower[i] * vector[i + 1]
    for i in range(twist, n - 1):
        vector[i + 1] = -upper[i] * vector[i]
    return vector / np.linalg.norm(vector)


def principal_directions(triangle: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Squared singular values and right singular vectors of ``triangle``, largest first, and the sum of all squares."""
    size = np.abs(triangle).max(initial=0)
    if not size:
        return np.zeros(0), np.zeros((triangle.shape[1], 0)), 0.0
    diagonal, above, right = bidiagonal(triangle / size)
    # Zeros on the diagonal become as small as rounding errors are.
    diagonal = np.where(np.abs(diagonal) < EPS * 1e-3, EPS * 1e-3, diagonal)
    values = squared_singular_values(diagonal, above)
    chosen = values[:components][values[:components] > SMALLEST ** 2 * values[0]]
    vectors = np.column_stack([twisted_vector(diagonal, above, v) for v in chosen])
    square = np.diag(diagonal ** 2 + np.append(0, above) ** 2) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
    start = 0
    for end in range(1, len(chosen) + 1):
        if end < len(chosen) and chosen[end - 1] - chosen[end] < 1e-5 * chosen[end - 1]:
            continue
        if end - start > 1:
            # Nearly equal values share a space of directions, which inverse iteration keeps apart.
            own = np.random.default_rng(0).normal(size=(len(diagonal), end - start))
            for _ in range(3):
                own = np.linalg.qr(np.linalg.solve(square - chosen[start] * (1 + 1e-12) * np.eye(len(diagonal)), own))[0]
            inner = own.T @ square @ own
            vectors[:, start:end] = own @ np.linalg.eigh(inner)[1][:, ::-1]
        start = end
    return chosen * size ** 2, right @ vectors, float(values.sum() * size ** 2)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _triangles(rows: DataFrame, mean: np.ndarray) -> DataFrame:
    """Each partition's rows less ``mean``, reduced to a triangle."""

    def run(batches):
        triangle = np.zeros((0, len(mean)))
        for batch in batches:
            if batch.num_rows:
                triangle = np.linalg.qr(np.vstack((triangle, _matrix(batch.column("vector")) - mean)), mode="r")
        if len(triangle):
            yield pa.RecordBatch.from_arrays([pa.array(list(triangle), pa.list_(pa.float64()))], ["vector"])

    return rows.select("vector").mapInArrow(run, "vector array<double>")


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` whose ``vector`` takes part, as doubles; all have the length that most rows have."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.withColumn("vector", F.col("vector").cast("array<double>")).filter((F.size("vector") > 0) & finite)
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (common["size"] if common else 0))


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit on the rows of ``vectors`` (``vector``), which must be sound ones."""
    sums = (vectors.select(F.posexplode("vector").alias("place", "x")).groupBy("place")
            .agg(F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("place").collect())
    if not sums:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, total = sums[0]["n"], np.array([r["sum"] for r in sums])
    triangles = saved(_triangles(vectors, total / n), "triangles")
    while (rows := triangles.count()) > MERGED * len(total):
        parts = math.ceil(rows / (MERGED * len(total)))
        triangles = saved(_triangles(triangles.repartition(parts), np.zeros(len(total))), "triangles")
    rows = np.array([r["vector"] for r in triangles.collect()]).reshape(-1, len(total))
    triangle = np.linalg.qr(np.vstack((rows, np.zeros((len(total), len(total))))), mode="r")
    squares, directions, all_squares = principal_directions(triangle, components)
    return Whitening(n, total, directions, squares / n, squares / (all_squares or 1))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (sound ones) with ``whitened``, one number per component; a column of that name is replaced."""
    vectors = vectors.drop("whitened")

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                values = model.apply(_matrix(batch.column("vector")))
                offsets = np.arange(0, values.size + 1, values.shape[1]) if values.shape[1] else np.zeros(len(values) + 1)
                column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "whitened"])

    return vectors.mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in vectors.dtypes) + ", whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors``, those of the fit, is from the identity at most."""
    k = len(model.variances)

    def run(batches):
        total = np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                values = model.apply(_matrix(batch.column("vector")))
                total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["place", "x"])

    sums = vectors.select("vector").mapInArrow(run, "place bigint, x double").groupBy("place").agg(F.sum("x")).orderBy("place").collect()
    covariance = np.array([r[1] for r in sums]).reshape(k, k) / max(1, model.n)
    return float(np.abs(covariance - np.eye(k)).max(initial=0))
