"""Whitening of vectors: uncorrelated components of unit variance, by falling variance.

Every task keeps the spectrum (eigenvalues and eigenvectors) of the scatter of
the vectors it has seen. A further vector, centred, changes that scatter by a
matrix of rank one; the new eigenvalues are the roots of a secular equation with
one pole at each old eigenvalue, and the new eigenvectors follow from the roots.
Directions that the vector doesn't touch, and all but one of those that share an
eigenvalue, are deflated: they stay as they are. Two spectra are combined
by adding one to the other eigenvector by eigenvector, then the difference of
their means. A last pass over all vectors finds the scatter within the combined
basis (Rayleigh-Ritz), which takes away the rounding of the many small updates.

A task holds one matrix of as many rows and columns as the vectors have
components, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.vectors import is_finite, matrix
from retail_marts.session import written

EPS = np.finfo(float).eps
# The last pass over all vectors takes away what errors of this size leave.
ROOT_ERROR = 1e-10
STATE = "part long, state array<double>"
# States that one task combines at a time.
FAN_IN = 16
# Share of the total variance from which a component counts as present.
LEAST_SHARE = 1e-13


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve 1 + sum(weights / (poles - x)) = 0 for rising poles and positive weights.

    There is one root above each pole and below the next. Each is given by its
    nearer pole and the signed distance from it, which keeps small distances exact.
    Returns the roots, and the differences of all poles (columns) to all roots (rows).
    """
    n = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    half = (ends - poles) / 2
    at_half = 1 + (weights / ((poles - poles[:, None]) - half[:, None])).sum(1)
    right = at_half < 0
    right[-1] = False
    origin = np.where(right, ends, poles)
    shifted = poles - origin[:, None]
    low, high = np.where(right, -half, 0.0), np.where(right, 0.0, half)
    high[-1] = 2 * half[-1]
    before = np.tri(n, dtype=bool)
    own, following = shifted.diagonal(), ends - origin
    x = (low + high) / 2
    found = np.zeros(n, bool)
    for _ in range(80):
        gaps = shifted - x[:, None]
        terms = weights / gaps
        value = 1 + terms.sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        found |= (np.abs(value) <= ROOT_ERROR * (1 + np.abs(terms).sum(1))) | (high - low <= 2 * EPS * np.abs(x))
        if found.all():
            break
        # Fit one fraction to the poles up to this one and one to those after it; the last root has none after it.
        slopes = terms / gaps
        left = np.where(before, slopes, 0).sum(1)
        after = slopes.sum(1) - left
        a, b = own - x, following - x
        rest = value - a * left - b * after
        middle = (a + b) * value - a * b * (left + after)
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(middle * middle - 4 * a * b * value * rest, 0))
            step = np.where(middle <= 0, (middle - root) / (2 * rest), 2 * a * b * value / (middle + root))
            step[-1] = a[-1] + a[-1] ** 2 * left[-1] / rest[-1]
            new = x + step
            x = np.where(found, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin + x, shifted - x[:, None]


@dataclass
class Spectrum:
    """Scatter of ``count`` vectors around their mean: rising eigenvalues and their eigenvectors (columns)."""

    count: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(0), np.zeros((width, 0)))

    def add_vector(self, vector: np.ndarray) -> None:
        """One more vector, centred on the mean of those before it."""
        if self.count:
            self._add_scatter((vector - self.total / self.count) * np.sqrt(self.count / (self.count + 1)))
        self.count += 1
        self.total = self.total + vector

    def add_spectrum(self, other: Spectrum) -> None:
        """All vectors of another spectrum."""
        if not (self.count and other.count):
            if other.count:
                self.count, self.total, self.values, self.vectors = other.count, other.total, other.values, other.vectors
            return
        for value, vector in zip(other.values, other.vectors.T):
            self._add_scatter(np.sqrt(value) * vector)
        apart = self.total / self.count - other.total / other.count
        self._add_scatter(apart * np.sqrt(self.count / (self.count + other.count) * other.count))
        self.count += other.count
        self.total = self.total + other.total

    def _add_scatter(self, vector: np.ndarray) -> None:
        """Add the outer product of a vector with itself."""
        size = np.linalg.norm(vector)
        if size == 0:
            return
        weights = self.vectors.T @ vector
        beside = vector - self.vectors @ weights
        again = self.vectors.T @ beside
        weights, beside = weights + again, beside - self.vectors @ again
        new = np.linalg.norm(beside)
        if len(self.values) < len(vector) and new > 1e-12 * size:
            self.values = np.append(0.0, self.values)
            self.vectors = np.column_stack([beside / new, self.vectors])
            weights = np.append(new, weights)
        least = 8 * EPS * max(self.values[-1], size * size)
        self._join_equal(weights, least)
        moved = np.abs(weights) * size > least
        if not moved.any():
            return
        poles, weights = self.values[moved], weights[moved]
        roots, gaps = secular_roots(poles, weights**2)
        # The weights for which the computed roots are exact keep the eigenvectors at right angles.
        between = poles - poles[:, None]
        np.fill_diagonal(between, -1.0)
        exact = np.sqrt(np.abs(np.prod(gaps / between, axis=0))) * np.sign(weights)
        turn = exact[:, None] / gaps.T
        turn /= np.linalg.norm(turn, axis=0)
        self.values[moved] = roots
        self.vectors[:, moved] = self.vectors[:, moved] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _join_equal(self, weights: np.ndarray, least: float) -> None:
        """Turn eigenvectors of nearly equal eigenvalues so that only the last of them has a weight."""
        a, b = weights[:-1], weights[1:]
        if not (np.diff(self.values) * np.abs(a * b) <= least * (a * a + b * b)).any():
            return
        for k in range(len(weights) - 1):
            size = np.hypot(weights[k], weights[k + 1])
            if size == 0 or weights[k] == 0:
                continue
            s, c = weights[k] / size, weights[k + 1] / size
            if (self.values[k + 1] - self.values[k]) * abs(s * c) <= least:
                one, two = self.vectors[:, k].copy(), self.vectors[:, k + 1].copy()
                self.vectors[:, k], self.vectors[:, k + 1] = c * one - s * two, s * one + c * two
                low, high = self.values[k], self.values[k + 1]
                self.values[k], self.values[k + 1] = c * c * low + s * s * high, s * s * low + c * c * high
                weights[k], weights[k + 1] = 0.0, size

    def packed(self) -> np.ndarray:
        return np.concatenate([[self.count], self.total, self.values, self.vectors.ravel()])

    @classmethod
    def unpacked(cls, state: np.ndarray, width: int) -> Spectrum:
        rank = (len(state) - 1 - width) // (width + 1)
        total, values, vectors = np.split(state[1:], [width, width + rank])
        return cls(int(state[0]), total.copy(), values.copy(), vectors.reshape(width, rank).copy())


@dataclass
class Whitening:
    """``axes`` holds one column for each component, already divided by its standard deviation."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Share of each component in the variance of all dimensions."""
        return (self.variances / self.total_variance).tolist() if len(self.variances) else []


def _states(df: DataFrame, vector: str, width: int, reduce: Callable[[Iterator[np.ndarray]], np.ndarray]) -> DataFrame:
    """What ``reduce`` makes of the vectors of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[int] = []

        def matrices() -> Iterator[np.ndarray]:
            for batch in batches:
                if len(batch):
                    parts[:] = [batch.column(0)[0].as_py()]
                    yield matrix(batch.column(1), width)

        state = reduce(matrices())
        if parts:
            yield pa.RecordBatch.from_pydict({"part": parts, "state": pa.array([state], pa.list_(pa.float64()))})

    return df.select(F.spark_partition_id().cast("long").alias("part"), vector).mapInArrow(run, STATE)


def _combined(states: DataFrame, combine: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray | None:
    """Combine the states of all tasks, a few in a task at a time, until one is left."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        state = combine([np.array(s.values) for s in table.column("state")])
        return pa.table({"part": [table.column("part")[0].as_py() // FAN_IN], "state": pa.array([state], pa.list_(pa.float64()))})

    while True:
        states = written(states.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(run, STATE), "whitening")
        first = states.take(2)
        if len(first) < 2:
            return np.array(first[0]["state"]) if first else None


def learn_whitening(df: DataFrame, vector: str, components: int) -> Whitening:
    """The ``components`` directions of greatest variance over all vectors, fewer if the rest don't vary.

    Vectors that are null, empty or hold a null or non-finite number don't count;
    shorter ones are filled up with zeros. Without vectors there are no components.
    """
    df = df.where(is_finite(vector)).select(vector)
    width = df.agg(F.max(F.size(vector))).first()[0] or 0

    def spectrum(matrices: Iterator[np.ndarray]) -> np.ndarray:
        own = Spectrum.empty(width)
        for rows in matrices:
            for row in rows:
                own.add_vector(row)
        return own.packed()

    def joined(states: list[np.ndarray]) -> np.ndarray:
        own = Spectrum.empty(width)
        for state in states:
            own.add_spectrum(Spectrum.unpacked(state, width))
        return own.packed()

    state = _combined(_states(df, vector, width, spectrum), joined)
    if state is None:
        return Whitening(0, np.zeros(width), np.zeros((width, 0)), np.zeros(0), 0.0)
    whole = Spectrum.unpacked(state, width)
    basis = np.linalg.qr(whole.vectors[:, ::-1], mode="complete")[0] if len(whole.values) else np.eye(width)
    mean = whole.total / whole.count

    def scatter(matrices: Iterator[np.ndarray]) -> np.ndarray:
        out = np.zeros((width, width))
        for rows in matrices:
            turned = (rows - mean) @ basis
            out += turned.T @ turned
        return out.ravel()

    within = _combined(_states(df, vector, width, scatter), lambda states: np.sum(states, axis=0)).reshape(width, width)
    variances, turn = np.linalg.eigh(within / whole.count)
    total = float(variances.sum())
    best = np.argsort(-variances, kind="stable")[:components]
    best = best[variances[best] > LEAST_SHARE * total]
    axes = basis @ turn[:, best] / np.sqrt(variances[best])
    return Whitening(whole.count, whole.total, axes, variances[best], total)


def whiten(df: DataFrame, whitening: Whitening, vector: str, keys: list[str]) -> DataFrame:
    """The ``keys`` columns of every row and ``whitened``: its components, each of unit variance over the learned vectors.

    A vector that doesn't count in learning has null there.
    """
    width = len(whitening.sums)
    mean, axes = whitening.sums / max(1, whitening.count), whitening.axes
    counts = F.when(is_finite(vector), F.col(vector))
    selected = df.select(*keys, counts.alias("_vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.columns[-1]
            there = column.is_valid().to_numpy(zero_copy_only=False)
            out = np.zeros((len(batch), axes.shape[1]))
            if out.size:
                out[there] = (matrix(column.drop_null(), width) - mean) @ axes
            ends = pa.array(np.arange(len(batch) + 1) * axes.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(out.ravel()), mask=pa.array(~there))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*keys, "whitened"])

    return selected.mapInArrow(run, df.select(*keys, F.lit(None).cast("array<double>").alias("whitened")).schema)


def identity_error(df: DataFrame, whitened: str) -> float:
    """The largest difference between the covariance of whitened vectors and the identity, 0.0 without vectors."""
    df = df.where(is_finite(whitened))
    width = df.agg(F.max(F.size(whitened))).first()[0] or 0

    def sums(matrices: Iterator[np.ndarray]) -> np.ndarray:
        out = np.zeros((width + 1, width + 1))
        for rows in matrices:
            rows = np.column_stack([np.ones(len(rows)), rows])
            out += rows.T @ rows
        return out.ravel()

    found = _combined(_states(df, whitened, width, sums), lambda states: np.sum(states, axis=0))
    if found is None:
        return 0.0
    found = found.reshape(width + 1, width + 1)
    mean = found[0, 1:] / found[0, 0]
    return float(np.abs(found[1:, 1:] / found[0, 0] - np.outer(mean, mean) - np.eye(width)).max(initial=0))
