"""Whitening of embeddings, from an incremental eigendecomposition of their covariance.

Every task keeps the mean and the spectrum (eigenvalues and eigenvectors) of the
scatter of its rows, and updates them by centred rank-one terms.  An update solves
the secular equation for the new eigenvalues and sets aside the directions that it
doesn't change (deflation).  A batch of rows is first brought to a triangle with
the same scatter, so it costs as many updates as it has dimensions.  Spectra are
combined in the same way, term by term.  Their basis is then refined by a
Rayleigh-Ritz step over all rows: the covariance is measured in the basis, with the
exact mean, and its small matrix is solved once more.

What reaches the driver is a mean and a basis, whose size depends on the number of
dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.graph import cut_lineage

# Spectra are combined in up to so many groups, and then at once.
GROUPS = 32
EPSILON = np.finfo(np.float64).eps
_SPECTRUM = "n double, mean array<double>, values array<double>, basis array<double>"
_PART = "i int, v array<double>"


def _roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(z**2 / (d - x)) = 0``: for each, the pole next to it and its distance from that pole.

    ``d`` rises strictly and no ``z`` is zero, so one root lies above each pole
    and below the next.  Distances keep their full precision however close a
    root is to its pole.
    """
    n, square = len(d), z * z
    last = np.arange(n) == n - 1
    gap = np.append(np.diff(d), square.sum())
    # A root in the upper half of its interval is measured from the next pole.
    upper = (1 + (square / ((d - d[:, None]) - gap[:, None] / 2)).sum(axis=1) < 0) & ~last
    at = np.arange(n) + upper
    poles = d - d[at][:, None]
    below = np.tri(n, dtype=bool)
    own, following = poles.diagonal(), np.append(poles.diagonal(1), 1.0)
    low, high = np.where(upper, -gap / 2, 0.0), np.where(upper, 0.0, np.where(last, gap, gap / 2))
    x = (low + high) / 2
    for _ in range(100):
        terms = square / (poles - x[:, None])
        slopes = terms / (poles - x[:, None])
        value, left, right = 1 + terms.sum(axis=1), np.where(below, slopes, 0).sum(axis=1), np.where(below, 0, slopes).sum(axis=1)
        # What is left of the sum is rounding.
        found = np.abs(value) <= n * EPSILON * (1 + np.abs(terms).sum(axis=1))
        if found.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # One hyperbola stands for the poles below, one for those above; their sum has its root at x + step.
        u, v = own - x, following - x
        c = value - u * left - v * right
        p, q = (u + v) * value - u * v * (left + right), u * v * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        step = np.where(last, u + u * u * left / (value - u * left), step)
        new = np.where((x + step > low) & (x + step < high), x + step, (low + high) / 2)
        x = np.where(found, x, new)
    return at, x


def add_direction(values: np.ndarray, basis: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of ``basis @ diag(values) @ basis.T + outer(v, v)``; eigenvalues rise."""
    z = basis.T @ v
    tolerance = 8 * EPSILON * max(np.abs(values).max(initial=0), float(v @ v))
    # Where eigenvalues are equal, a rotation turns all of the update into the last one's direction.
    for i in np.flatnonzero(np.diff(values) <= tolerance):
        size = np.hypot(z[i], z[i + 1])
        if size:
            c, s = z[i + 1] / size, z[i] / size
            basis[:, [i, i + 1]] = np.stack([c * basis[:, i] - s * basis[:, i + 1], s * basis[:, i] + c * basis[:, i + 1]], axis=1)
            z[i], z[i + 1] = 0.0, size
    moved = np.flatnonzero(np.abs(z) * np.sqrt(v @ v) > tolerance)
    if not len(moved):
        return values, basis
    d = values[moved]
    with np.errstate(divide="ignore", invalid="ignore"):
        at, distance = _roots(d, z[moved])
    # Differences between old and new eigenvalues, each from the pole next to the root.
    apart = (d[:, None] - d[at][None, :]) - distance[None, :]
    # The weights for which these roots are exact keep the eigenvectors orthogonal.
    below = np.subtract.outer(d, d)
    np.fill_diagonal(below, 1.0)
    weight = np.sqrt(np.abs(np.prod(apart / below, axis=1))) * np.sign(z[moved])
    turned = weight[:, None] / apart
    turned /= np.linalg.norm(turned, axis=0)
    values, basis = values.copy(), basis.copy()
    values[moved] = d[at] + distance
    basis[:, moved] = basis[:, moved] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter of some rows, the scatter as eigenvalues and eigenvectors."""

    n: float
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @staticmethod
    def empty(width: int) -> Spectrum:
        return Spectrum(0.0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, n: float, mean: np.ndarray, directions: np.ndarray) -> None:
        """Add ``n`` rows with the given mean, whose scatter is the sum of the directions' outer products."""
        total = self.n + n
        shift = (mean - self.mean) * np.sqrt(self.n * n / total)
        for v in [*directions, shift]:
            self.values, self.basis = add_direction(self.values, self.basis, v)
        self.mean, self.n = self.mean + (mean - self.mean) * (n / total), total

    def row(self) -> pa.RecordBatch:
        columns = [[self.n], [self.mean], [self.values], [self.basis.ravel()]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.float64(), *[pa.list_(pa.float64())] * 3])], ["n", "mean", "values", "basis"])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def _spectra(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    held = Spectrum.empty(width)
    for batch in batches:
        if batch.num_rows:
            rows = _matrix(batch["vector"], width)
            mean = rows.mean(axis=0)
            held.add(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))
    if held.n:
        yield held.row()


def _combined(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    held = Spectrum.empty(width)
    for batch in batches:
        for n, mean, values, basis in zip(*(batch[c] for c in ("n", "mean", "values", "basis"))):
            values, basis = np.asarray(values.values), np.asarray(basis.values).reshape(width, width)
            held.add(n.as_py(), np.asarray(mean.values), (basis * np.sqrt(np.maximum(values, 0))).T)
    if held.n:
        yield held.row()


def _measured(batches: Iterator[pa.RecordBatch], mean: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sum of the outer products of the centred rows in a basis, a row of the matrix at a time."""
    total = np.zeros((basis.shape[1], basis.shape[1]))
    for batch in batches:
        seen = (_matrix(batch["vector"], len(mean)) - mean) @ basis
        total += seen.T @ seen
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "v"])


def covariance(rows: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of the rows' projections on the columns of ``basis``, centred at ``mean``."""
    parts = rows.mapInArrow(lambda batches: _measured(batches, mean, basis), _PART)
    sums = parts.select("i", F.posexplode("v").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect()
    out = np.zeros((basis.shape[1], basis.shape[1]))
    for r in sums:
        out[r.i, r.j] = r.x / n
    return (out + out.T) / 2


@dataclass
class Whitening:
    """What whitening needs to know of the rows that it was fitted to."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def whitened(self, vector: str) -> Column:
        """Each vector's centred projections on the components, over their standard deviations."""
        mean, scaled = np.array(self.sums) / max(self.n, 1), self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return pa.array(list((_matrix(vectors, len(mean)) - mean) @ scaled), pa.list_(pa.float64()))

        return project(vector)

    def deviation(self, vector: str) -> Column:
        """The sum over dimensions of ``(n * x - S) ** 2``, exactly; ``S`` are the sums of the fitted rows."""
        sums = F.array(*[F.lit(s).cast("decimal(19,0)") for s in self.sums])
        off = F.zip_with(vector, sums, lambda x, s: F.coalesce(x, F.lit(0)).cast("decimal(19,0)") * F.lit(self.n).cast("decimal(10,0)") - s)
        return F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda t, x: (t + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)"))


def fit_whitening(spark: SparkSession, rows: DataFrame, components: int) -> Whitening | None:
    """Fit to every distinct ``vector`` (whole numbers) of ``rows``; None if there is none.

    Components come by falling variance.  Those without any variance are left
    out, so there may be fewer than asked for.  Null vectors take no part, and
    short ones end in zeros.
    """
    fit = cut_lineage(spark, rows.select("vector").dropna().distinct())
    sums = fit.select(F.posexplode_outer("vector").alias("k", "x")).groupBy("k").agg(F.sum("x").alias("s")).orderBy("k").collect()
    sums = [int(r.s) for r in sums if r.k is not None]
    if not sums:
        return None
    n, width = fit.count(), len(sums)
    mean = np.array(sums) / n

    spectra = fit.mapInArrow(lambda batches: _spectra(batches, width), _SPECTRUM)
    groups = spectra.repartition(GROUPS).mapInArrow(lambda batches: _combined(batches, width), _SPECTRUM)
    found = groups.coalesce(1).mapInArrow(lambda batches: _combined(batches, width), _SPECTRUM).first()
    basis = np.array(found["basis"]).reshape(width, width)[:, ::-1]

    inner = covariance(fit, n, mean, basis)
    variances, turned = np.linalg.eigh(inner)
    variances, turned = variances[::-1], turned[:, ::-1]
    kept = np.flatnonzero(variances > width * EPSILON * variances[0])[:components]
    best, variances = basis @ turned[:, kept], variances[kept]
    error = np.abs(covariance(fit, n, mean, best / np.sqrt(variances)) - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, sums, best, variances, float(np.trace(inner)), float(error))


def whiten(spark: SparkSession, rows: DataFrame, components: int = 4) -> DataFrame:
    """One row per row of ``rows`` (``id``, ``vector``) and component.

    Columns: ``id, component`` (from 1), ``n`` (fitted vectors), ``deviation``
    (exact distance from their mean, times n, squared), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity).  Rows
    with a null vector are left out; repeated rows all stay.
    """
    model = fit_whitening(spark, rows, components)
    if model is None:
        return spark.createDataFrame([], "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    known = rows.select("id", "vector").where("vector is not null")
    projected = known.select("id", model.deviation("vector").alias("deviation"), F.posexplode(model.whitened("vector")).alias("k", "whitened"))
    return projected.select(
        "id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("k")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
