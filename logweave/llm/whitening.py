"""Whitening embeddings: uncorrelated components of variance one.

The principal axes are found incrementally.  Each task folds its vectors, a
batch at a time, into a spectrum: the eigenvalues and eigenvectors of their
scatter around their mean.  Every fold is a series of rank-one updates, solved
by the secular equation.  Spectra of tasks are folded into each other the same
way.  A last pass over all vectors measures the covariance along the axes found
and turns them into its exact eigenvectors (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import stored

#: Entries are counted in steps of 1/256.
STEPS = 256
#: Spectra that one task folds together.
MERGED = 16
#: Bisections of the interval that holds an eigenvalue.
_HALVINGS = 64
_SPECTRUM = "part long, n long, sums array<long>, eigenvalues array<double>, axes array<double>"


def _without_equals(values: np.ndarray, axes: np.ndarray, z: np.ndarray, free: np.ndarray, tolerance: float) -> None:
    """Turn the axes of nearly equal eigenvalues so that all but one of them are orthogonal to the update."""
    last = -1
    for i in np.flatnonzero(free):
        if last >= 0:
            size = np.hypot(z[last], z[i])
            c, s = z[i] / size, z[last] / size
            if abs((values[i] - values[last]) * c * s) <= tolerance:
                axes[:, [last, i]] = axes[:, [last, i]] @ np.array([[c, s], [-s, c]])
                a, b = values[last], values[i]
                values[last], values[i] = a * c * c + b * s * s, a * s * s + b * c * c
                z[last], z[i], free[last] = 0.0, size, False
        last = i


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))``, one behind each pole.

    Returns them and, for each root and pole, the pole minus the root.  Roots are
    kept as distances from the nearer pole, so that small ones stay exact.
    """
    total = weights.sum()
    gaps = np.append(np.diff(poles), total)
    middle = poles + gaps / 2
    in_first_half = 1 + (weights / (poles - middle[:, None])).sum(axis=1) >= 0
    in_first_half[-1] = True
    near = np.where(in_first_half, np.arange(len(poles)), np.minimum(np.arange(len(poles)) + 1, len(poles) - 1))
    from_near = poles - poles[near][:, None]
    low = np.where(in_first_half, 0.0, -gaps / 2)
    high = np.where(in_first_half, gaps / 2, 0.0)
    high[-1] = total
    for _ in range(_HALVINGS):
        x = (low + high) / 2
        below = 1 + (weights / (from_near - x[:, None])).sum(axis=1) < 0
        low, high = np.where(below, x, low), np.where(below, high, x)
    x = (low + high) / 2
    return poles[near] + x, from_near - x[:, None]


def add_rank_one(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of ``axes @ diag(values) @ axes.T`` plus the outer product of ``vector`` with itself.

    ``values`` are ascending.  Axes that the vector hardly touches, and all but
    one of those with equal eigenvalues, are deflated: they stay as they are.
    """
    values, axes, z = values.copy(), axes.copy(), axes.T @ vector
    length = np.sqrt(z @ z)
    tolerance = 8 * np.finfo(float).eps * max(np.abs(values).max(), length * length)
    free = np.abs(z) * length > tolerance
    if not free.any():
        return values, axes
    _without_equals(values, axes, z, free, tolerance)
    order = np.flatnonzero(free)[np.argsort(values[free], kind="stable")]
    poles = values[order]
    roots, distance = _secular_roots(poles, z[order] ** 2)
    # The update of which the computed roots are the exact answer: with it, the new axes are orthogonal.
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, 1.0)
    weights = np.prod(np.abs(distance / apart), axis=0)
    turned = np.copysign(np.sqrt(weights), z[order]) / distance
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values[order], axes[:, order] = roots, axes[:, order] @ turned.T
    ascending = np.argsort(values, kind="stable")
    return values[ascending], axes[:, ascending]


@dataclass
class Spectrum:
    """Number and sums of vectors, with the eigenvalues and axes of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions, np.int64), np.zeros(dimensions), np.eye(dimensions))

    def add(self, n: int, sums: np.ndarray, scatter: Iterable[np.ndarray]) -> None:
        """Fold in ``n`` more vectors whose scatter is the sum of the outer products of ``scatter``."""
        updates = list(scatter)
        if self.n and n:
            updates.append((self.sums / self.n - sums / n) * np.sqrt(self.n * (n / (self.n + n))))
        for vector in updates:
            self.values, self.axes = add_rank_one(self.values, self.axes, vector)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_vectors(self, vectors: np.ndarray) -> None:
        """Fold in whole-number vectors.

        A triangular factor has the same scatter as they have, in as many rows
        as there are dimensions, so a batch takes no more updates than that.
        """
        sums = vectors.sum(axis=0)
        self.add(len(vectors), sums, np.linalg.qr(vectors - sums / len(vectors), mode="r"))

    def add_spectrum(self, other: Spectrum) -> None:
        self.add(other.n, other.sums, (other.axes * np.sqrt(np.maximum(other.values, 0))).T)

    def row(self, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "part": part, "n": self.n, "sums": self.sums.tolist(), "eigenvalues": self.values.tolist(),
            "axes": self.axes.ravel().tolist()}], schema=pa.schema([
                ("part", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())),
                ("eigenvalues", pa.list_(pa.float64())), ("axes", pa.list_(pa.float64()))]))

    @classmethod
    def from_row(cls, row: dict) -> Spectrum:
        size = len(row["sums"])
        return cls(row["n"], np.array(row["sums"], np.int64), np.array(row["eigenvalues"], float),
                   np.array(row["axes"], float).reshape(size, size))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _fold_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """One spectrum for each task's vectors, the tasks numbered in column ``part``."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part = Spectrum.empty(dimensions), None
        for batch in batches:
            if batch.num_rows:
                part = batch["part"][0].as_py()
                found.add_vectors(_matrix(batch["x"], dimensions))
        if found.n:
            yield found.row(part)

    return vectors.select("x", F.spark_partition_id().cast("long").alias("part")).mapInArrow(fold, _SPECTRUM)


def _fold_spectra(spectra: DataFrame) -> Spectrum:
    """Fold the spectra of all tasks into one, MERGED at a time."""
    def fold(rows: pa.Table) -> pa.Table:
        first, *others = (Spectrum.from_row(r) for r in rows.sort_by("part").to_pylist())
        for other in others:
            first.add_spectrum(other)
        return pa.Table.from_batches([first.row(rows["group"][0].as_py())])

    while spectra.count() > 1:
        groups = spectra.withColumn("group", F.floor(F.col("part") / MERGED))
        spectra = stored(groups.groupBy("group").applyInArrow(fold, _SPECTRUM), "spectra")
    return Spectrum.from_row(spectra.first().asDict())


def _covariance_along(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray, n: int) -> np.ndarray:
    """The covariance of the vectors' positions along the columns of ``axes``."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1],) * 2)
        for batch in batches:
            along = (_matrix(batch["x"], len(mean)) - mean) @ axes
            total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["products"])

    sums = (vectors.select("x").mapInArrow(products, "products array<double>").select(F.posexplode("products").alias("at", "p"))
            .groupBy("at").agg(F.sum("p").alias("p")).orderBy("at").collect())
    return np.array([r.p for r in sums]).reshape(axes.shape[1], axes.shape[1]) / n


@dataclass
class Whitening:
    """What :func:`fit` has found; components are numbered by falling variance.

    ``axes`` has a unit vector for each component in its columns, ``explained``
    each one's share of the whole variance, and ``identity_error`` tells how far
    the covariance of the whitened vectors is from the identity.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def scaled(vector: Column) -> Column:
    """A vector's entries as whole numbers of steps; null if it or any entry is null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 4) -> Whitening | None:
    """Learn the main components of the distinct vectors of a table, counted in steps.

    Vectors that :func:`scaled` rejects, and those of another length than most,
    are left out.  A repeated vector counts once.  Directions in which the
    vectors don't vary are no components, so there may be fewer than asked
    for.  Returns None if no vector is left.
    """
    x = vectors.select(scaled(F.col(vector_col)).alias("x")).where(F.size("x") > 0)
    distinct = stored(x.distinct(), "distinct-vectors")
    dimensions = distinct.agg(F.mode(F.size("x"), True)).first()[0]
    if dimensions is None:
        return None
    distinct = distinct.where(F.size("x") == dimensions)
    found = _fold_spectra(stored(_fold_vectors(distinct, dimensions), "spectra"))
    mean = found.sums / found.n
    variances, turn = np.linalg.eigh(_covariance_along(distinct, mean, found.axes, found.n))
    total = variances.sum()
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * total]
    axes = (found.axes @ turn)[:, kept]
    variances = variances[kept]
    spread = _covariance_along(distinct, mean, axes / np.sqrt(variances), found.n) if kept else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(len(kept))).max(initial=0.0))
    return Whitening(found.n, found.sums, variances, axes, variances / total if kept else variances, error)


def whiten(x: Column, model: Whitening) -> Column:
    """A :func:`scaled` vector's place along the components, each in standard deviations.

    A struct of ``whitened``, an array, and ``deviation``: the squared distance
    from the mean, times the squared number of fitted vectors, which makes it a
    whole number.  It is null where 64 bits don't hold it.  All is null for a
    null vector or one of another length than the fitted ones.
    """
    axes, mean = model.axes / np.sqrt(model.variances), model.sums / model.n
    kind = pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())])

    def distances(rows: np.ndarray) -> list[int | None]:
        rough = ((rows * float(model.n) - model.sums) ** 2).sum(axis=1)
        with np.errstate(over="ignore"):
            exact = ((rows * model.n - model.sums) ** 2).sum(axis=1).tolist()
        for i in np.flatnonzero(rough > 2.0 ** 62):
            whole = sum((int(c) * model.n - int(s)) ** 2 for c, s in zip(rows[i], model.sums, strict=True))
            exact[i] = whole if whole < 2 ** 63 else None
        return exact

    @F.arrow_udf("whitened array<double>, deviation long")
    def place(vectors: pa.Array) -> pa.Array:
        fits = np.array([v.is_valid and len(v) == len(mean) for v in vectors], bool)
        rows = _matrix(vectors.filter(pa.array(fits)), len(mean))
        found = zip(((rows - mean) @ axes).tolist(), distances(rows), strict=True)
        return pa.array([dict(zip(("whitened", "deviation"), next(found), strict=True)) if f else None for f in fits], kind)

    return place(x)
