"""Whitening of embedding vectors: projections on principal components, scaled to unit variance.

Spark sums the covariance; only one number per pair of dimensions reaches the
driver. There its eigenvectors are found in single precision and corrected by
matrix products in extended precision (the iteration of Ogita and Aishima),
which doubles the number of right digits each time. Eigenvalues too close to be
told apart at the current precision are solved again by themselves, after
taking their common part off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.raw import read_raw

COMPONENTS = 32
# Entries become whole numbers of 1/64, raised by an offset that keeps usual ones positive.
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
# Entries beyond this many steps count as this many, so that whole numbers stay exact in a double.
_MOST_STEPS = 2.0**50
_MAX_ROUNDS = 40

_FINITE = "embedding IS NOT NULL AND forall(embedding, c -> c IS NOT NULL AND abs(c) < DOUBLE('Infinity'))"


def _whole_numbers(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """One row of whole numbers per vector; shorter vectors count as filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    entries = np.zeros((len(vectors), dimensions))
    entries[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    steps = np.clip(np.floor(STEPS_PER_UNIT * entries), -_MOST_STEPS, _MOST_STEPS)
    return steps.astype(np.int64) + OFFSET


def _totals(rows: DataFrame, dimensions: int) -> list[int]:
    """Exact sum of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole_numbers(batch.column("embedding"), dimensions)
            # The halves of the numbers are summed apart, as sums of large numbers may not fit.
            low, high = (x & 0xFFFFFFFF).sum(axis=0), (x >> 32).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(dimensions)), pa.array(low), pa.array(high)], names=["i", "low", "high"])

    sums = rows.select("embedding").mapInArrow(add, "i long, low long, high long").groupBy("i").agg(
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("low", "high")]
    )
    found = {r["i"]: int(r["low"]) + (int(r["high"]) << 32) for r in sums.collect()}
    return [found[i] for i in range(dimensions)]


def _covariance(rows: DataFrame, n: int, size: int, centred: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Covariance of the centred rows that ``centred`` makes of a batch, with divisor ``n``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            c = centred(batch)
            products += c.T @ c
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(products[i, j])], names=["i", "j", "product"])

    sums = rows.select("embedding").mapInArrow(add, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    out = np.zeros((size, size))
    for r in sums.toLocalIterator():
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["product"] / n
    return out


def _norm(matrix: np.ndarray) -> float:
    """An upper bound of a symmetric matrix's spectral norm."""
    return float(np.abs(matrix).sum(axis=1).max(initial=0))


def _clusters(values: np.ndarray, gap: float) -> Iterator[slice]:
    """Runs of two or more successive ``values``, in order, that lie no further apart than ``gap``."""
    borders = np.flatnonzero(np.abs(np.diff(values)) > gap) + 1
    for a, b in zip([0, *borders], [*borders, len(values)]):
        if b - a > 1:
            yield slice(int(a), int(b))


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors as columns, right to double precision.

    Each round measures how far the vectors are from being orthogonal and from
    making the matrix diagonal, and takes both errors out to first order.
    Where two eigenvalues are closer than these errors, only orthogonality can be
    mended that way; such a cluster's small matrix, less its mean eigenvalue, is solved
    by itself.
    """
    scale = float(np.abs(covariance).max(initial=0)) or 1.0
    a = covariance.astype(np.longdouble) / scale
    x = np.linalg.eigh((covariance / scale).astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    eps = np.finfo(np.float64).eps
    eye = np.eye(len(a), dtype=np.longdouble)
    noise = 16 * len(a) * np.finfo(np.longdouble).eps
    step = np.inf
    for _ in range(_MAX_ROUNDS):
        r = eye - x.T @ x
        s = x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values, kind="stable")
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        # Closer than the root of the rounding errors, first-order corrections would only add noise.
        unsure = max(2 * (_norm(s - np.diag(values)) + _norm(a) * _norm(r)), np.sqrt(noise))
        gaps = values[None, :] - values[:, None]
        clusters = list(_clusters(values, unsure))
        apart = ~np.eye(len(a), dtype=bool)
        for run in clusters:
            apart[run, run] = False
        correction = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ correction
        solved = False
        for run in clusters:
            part = x[:, run]
            middle = values[run].mean()
            small = part.T @ (a @ part - middle * part)
            if np.abs(small - np.diag(np.diag(small))).max() > noise:
                x[:, run] = part @ np.linalg.eigh((small / np.abs(small).max()).astype(np.float64))[1][:, ::-1]
                solved = True
        step, before = np.abs(correction).max(), step
        if not solved and (step < eps / 8 or step > before / 2):
            break
    return (values * scale).astype(np.float64), x.astype(np.float64)


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Vectors that are NULL or hold a NULL, NaN or infinite entry are left out.
    ``n`` counts the others, and ``deviation`` is the exact squared distance
    from their mean, n squared times as large, in steps of 1/64 (NULL where a
    long can't hold it). ``whitened`` is the projection on the component in
    units of its standard deviation, ``explained`` the component's share of the
    variance, and ``identity_error`` how far the covariance of all ``whitened``
    is from the identity at most. A component without any variance has NULL in
    ``whitened``. Repeated rows count each time; other columns are ignored.
    """
    rows = vectors.where(_FINITE).select("vec_id", "embedding")
    n, dimensions = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    size = min(components, dimensions or 0)
    result = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {result}"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    totals = _totals(rows, dimensions)
    # Whole parts of the mean come off before anything is multiplied by n, which keeps the products small.
    means = np.array([t // n for t in totals])
    rests = np.array([t % n for t in totals])

    def distances(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Whole and fractional distance from the mean."""
        return _whole_numbers(batch.column("embedding"), dimensions) - means, rests / n

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        whole, rest = distances(batch)
        return whole - rest

    covariance = _covariance(rows, n, dimensions, centred)
    values, axes = principal_components(covariance)
    varied = values[:size] > dimensions * np.finfo(np.float64).eps * max(values[0], 0)
    scaled = axes[:, :size][:, varied] / np.sqrt(values[:size][varied])
    kept = int(varied.sum())
    error = None
    if kept:
        error = float(np.abs(_covariance(rows, n, kept, lambda batch: centred(batch) @ scaled) - np.eye(kept)).max())
    trace = float(np.trace(covariance))
    explained = pa.array([float(v) / trace if trace else None for v in np.maximum(values[:size], 0)], pa.float64())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, len(whole_batch), 1_000):
                batch = whole_batch.slice(at, 1_000)
                whole, rest = distances(batch)
                whitened = np.zeros((len(batch), size))
                whitened[:, varied] = (whole - rest) @ scaled
                row, component = np.repeat(np.arange(len(batch)), size), np.tile(np.arange(size), len(batch))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(row)), pa.array(component + 1, pa.int32()),
                    pa.array(np.full(len(row), n)), _squares(whole, rests, n).take(pa.array(row)),
                    pa.array(whitened.ravel(), mask=~varied[component]), explained.take(pa.array(component)),
                    pa.array([error] * len(row), pa.float64()),
                ], names=schema_names)

    schema_names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return rows.mapInArrow(project, schema)


def _squares(whole: np.ndarray, rests: np.ndarray, n: int) -> pa.Array:
    """Sum over each row of (n * whole - rests) squared, NULL where it does not fit."""
    fits = ((np.abs(whole) * float(n) + rests) ** 2).sum(axis=1) < 2.0**63
    exact = n * np.where(fits[:, None], whole, 0) - rests
    return pa.array((exact * exact).sum(axis=1), mask=~fits)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``embeddings`` on its principal components."""
    return whitened_components(read_raw(spark, folder, "embeddings"))
