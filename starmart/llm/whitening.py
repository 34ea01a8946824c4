"""Embedding whitening: principal components of all vectors, refined beyond single precision.

Entries become whole numbers on a grid, so sums over all rows are exact and do
not depend on how Spark deals the rows out.  The covariance is summed over
centred vectors.  Single-precision eigenvectors of it are the start; each
refinement step (Ogita and Aishima) costs four matrix products in extended
precision and doubles the correct digits.  Where eigenvalues lie so close that
the step cannot tell their vectors apart, the vectors are first turned within
the space they span by a small eigenproblem of their own.

Rows whose vector is null, empty, of another length than most, or holds a null,
an infinity, a NaN or an entry of 2**46 or more are left out.  Repeated rows
count as often as they occur.  A component without variance has a null whitened value
and an explained share of zero.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPONENTS = 32
# Entries as whole numbers: 64 steps to one, moved up so that usual entries stay positive.
STEPS = 64
SHIFT = 1_000_000
LARGEST = 2.0 ** 46

_EXACT = 1 << 53  # whole numbers up to here are exact as doubles
_MAX_LONG = (1 << 63) - 1
_EXTENDED = np.longdouble
# A turn by more than this between two vectors is left to the eigenproblem of their cluster.
_LARGEST_TURN = 0.05
# Eigenvalues this close, beside the largest entry, are equal in double precision: any vectors between them will do.
_EQUAL = 1e-15
# Shares of the whole variance below this are rounding.
_NO_VARIANCE = 1e-15


# ---------------------------------------------------------------- eigenvectors


def _clusters(values: np.ndarray, unclear: np.ndarray) -> Iterator[slice]:
    """Runs of neighbouring eigenvalues joined by an unclear pair; ``values`` are in order."""
    start, reach = 0, 0
    for i in range(len(values)):
        if i > reach:
            if reach > start:
                yield slice(start, reach + 1)
            start = i
        later = np.flatnonzero(unclear[i])
        reach = max(reach, i, int(later.max(initial=0)))
    if reach > start:
        yield slice(start, reach + 1)


def eigenpairs(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix in extended precision."""
    scale = np.abs(matrix).max(initial=0) or _EXTENDED(1)
    a = matrix.astype(_EXTENDED) / scale
    unit = np.eye(len(a), dtype=_EXTENDED)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(_EXTENDED)
    last = np.inf
    for _ in range(rounds):
        values, image, residual = _state(a, x, unit)
        unclear = _turns(values, image, residual)[1]
        blocks = list(_clusters(values, unclear))
        for block in blocks:
            centre = values[block].mean()
            inner = image[block, block] + centre * (residual - unit)[block, block]
            width = np.abs(inner).max()
            if width > 0:
                x[:, block] = x[:, block] @ np.linalg.eigh((inner / width).astype(np.float64))[1].astype(_EXTENDED)
        if blocks:
            values, image, residual = _state(a, x, unit)
        turn = _turns(values, image, residual)[0]
        x = x + x @ turn
        moved = float(np.abs(turn).max(initial=0))
        if moved < 1e-17 or (moved < 1e-14 and moved >= last):
            break
        last = moved
    for _ in range(2):  # vectors of equal eigenvalues may still be a little off the right angle
        x = x + x @ (unit - x.T @ x) / 2
    return values[::-1] * scale, x[:, ::-1]


def _state(a: np.ndarray, x: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues by the vectors ``x``, which are put in their rising order, and how far from diagonal all is."""
    image, residual = x.T @ (a @ x), unit - x.T @ x
    values = np.diag(image) / (1 - np.diag(residual))
    order = np.argsort(values, kind="stable")
    x[:] = x[:, order]
    return values[order], image[np.ix_(order, order)], residual[np.ix_(order, order)]


def _turns(values: np.ndarray, image: np.ndarray, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The correction of every pair of vectors, and the pairs whose eigenvalues are too close for it."""
    gap = values[None, :] - values[:, None]
    wanted = image + values[None, :] * residual
    np.fill_diagonal(wanted, 0)
    unclear = np.abs(wanted) > _LARGEST_TURN * np.abs(gap)
    np.fill_diagonal(unclear, False)
    unclear |= unclear.T
    together = unclear | (np.abs(gap) < _EQUAL)
    return np.where(together, residual / 2, wanted / np.where(together, 1, gap)), unclear


# ---------------------------------------------------------------- sums over all rows


def _vectors(column: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with a whole vector, and these vectors as whole numbers."""
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == dimension)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    entries = flat.to_numpy(zero_copy_only=False).reshape(-1, dimension)
    whole = (np.abs(entries) < LARGEST).all(axis=1)  # false for NaN, which nulls become too
    return rows[whole], np.floor(STEPS * entries[whole]).astype(np.int64) + SHIFT


def _products(a: np.ndarray) -> np.ndarray:
    """``a.T @ a`` of whole numbers, exact: blocks small enough for doubles, else Python's numbers."""
    largest = int(np.abs(a).max(initial=1))
    step = _EXACT // (largest * largest)
    if step < 1:
        return a.astype(object).T @ a.astype(object)
    total = np.zeros((a.shape[1], a.shape[1]), dtype=object)
    for at in range(0, len(a), step):
        part = a[at:at + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def _summed(rows: DataFrame, size: int, value: str, of: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """``of(batch)``, ``size`` numbers, summed over all rows: within each task, then by place."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(batch) for batch in batches)
        if isinstance(total, np.ndarray):
            kind = pa.float64() if value == "double" else pa.decimal128(38, 0)
            found = total if value == "double" else [Decimal(int(v)) for v in total]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(found, kind)], ["place", "value"])

    sums = rows.mapInArrow(partial, f"place long, value {value}").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(size, dtype=float if value == "double" else object)
    for row in sums.collect():
        total[row.place] = row.value if value == "double" else int(row.value)
    return total


@dataclass(frozen=True)
class Whitening:
    """What all rows say together: their number, sums, eigenvalues and components."""

    n: int
    sums: tuple[int, ...]
    weights: np.ndarray  # a column for each component: its unit eigenvector over the root of its eigenvalue
    explained: tuple[float, ...]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact: long where that is sure to fit, else Python's numbers."""
        bound = self.n * (int(np.abs(x).max(initial=0)) + 1) + max(map(abs, self.sums))
        kind = np.int64 if bound < _MAX_LONG else object
        return x.astype(kind) * self.n - np.array(self.sums, dtype=kind)

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n).astype(np.float64) @ self.weights


def fit(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all whole vectors of ``rows``; None if there are none."""
    vectors = rows.select(F.col(f"`{column}`").cast("array<double>").alias("v"))
    lengths = vectors.groupBy(F.size("v").alias("size")).count().where("size > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    d = common["size"]

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        x = _vectors(batch.column(0), d)[1]
        return np.array([len(x), *x.astype(object).sum(axis=0)] if len(x) else [0] * (d + 1), dtype=object)

    n, *sums = (int(v) for v in _summed(vectors, d + 1, "decimal(38,0)", totals))
    if not n:
        return None
    middle = np.array([round(s / n) for s in sums], dtype=np.int64)
    upper = np.triu_indices(d)
    products = _summed(vectors, len(upper[0]), "decimal(38,0)",
                       lambda batch: _products(_vectors(batch.column(0), d)[1] - middle)[upper])
    # n * n times the covariance, as whole numbers: what is left of the means is taken off exactly.
    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    cells = [n * int(p) - rest[i] * rest[j] for p, i, j in zip(products, *upper)]
    high = [float(c) for c in cells]
    covariance = np.zeros((d, d), dtype=_EXTENDED)
    covariance[upper] = np.array(high, dtype=_EXTENDED) + np.array([float(c - int(h)) for c, h in zip(cells, high)])
    covariance = (covariance + np.triu(covariance, 1).T) / n / n
    values, components_ = eigenpairs(covariance)
    total = np.trace(covariance)
    values, components_ = values[:components], components_[:, :components]
    varied = values > _NO_VARIANCE * total
    weights = np.where(varied, components_ / np.sqrt(np.where(varied, values, 1)), np.nan)
    explained = np.where(varied, values / (total or 1), 0)
    return Whitening(n, tuple(sums), weights.astype(np.float64), tuple(float(v) for v in explained))


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``rows`` with a whole vector, and two more columns (which replace any of these names).

    ``whitened`` holds the value of every component (null without variance);
    ``deviation`` the squared distance of the vector from the mean, times the
    square of the number of rows, or null where it does not fit a long.
    """
    d = len(model.sums)
    kept = [f for f in rows.schema.fields if f.name not in ("whitened", "deviation")]
    schema = T.StructType([*kept, T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(column)
            found, x = _vectors(batch.column(place).cast(pa.list_(pa.float64())), d)
            away = model.centred(x)
            if int(np.abs(away).max(initial=0)) ** 2 * d > _MAX_LONG:
                away = away.astype(object)
            deviation = [v if v <= _MAX_LONG else None for v in (away * away).sum(axis=1).tolist()]
            projected = model.project(x)
            flat = pa.array(projected.ravel(), pa.float64(), mask=np.isnan(projected.ravel()))
            offsets = np.arange(len(x) + 1, dtype=np.int32) * projected.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(offsets), flat)
            rest = batch.take(pa.array(found))
            yield pa.RecordBatch.from_arrays([*rest.columns, whitened, pa.array(deviation, pa.int64())],
                                             [*rest.schema.names, "whitened", "deviation"])

    return rows.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(of, schema)


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened values is from the identity, in its worst entry."""
    used = int((~np.isnan(model.weights[0])).sum())

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, :used]
        return np.concatenate([values.sum(axis=0), (values.T @ values).ravel()])

    if not used:
        return 0.0
    found = _summed(whitened.select("whitened"), used + used * used, "double", moments) / model.n
    mean, second = found[:used], found[used:].reshape(used, used)
    return round(float(np.abs(second - np.outer(mean, mean) - np.eye(used)).max()), 12)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A row for every whole embedding and component: the whitened value, and how good the whitening is."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    model = fit(rows)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return spark.createDataFrame([], schema)
    whitened = whiten(rows, model).select("vec_id", "whitened", "deviation")
    error = identity_error(whitened, model)
    explained = F.array(*(F.lit(v) for v in model.explained))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
