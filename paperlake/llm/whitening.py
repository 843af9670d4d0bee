"""Whitening of vectors: their leading principal components, each scaled to variance 1.

The components come from subspace iteration with a Chebyshev filter. A block of directions ``Q``
is multiplied by the covariance of all vectors, one distributed pass ``XᵀXQ`` over the centred
vectors at a time. The Chebyshev recurrence combines a few passes into a polynomial that stays
small over the unwanted end of the spectrum and grows fast beyond it. QR and a Rayleigh-Ritz step
then give the best eigenvectors within the block, and the passes go on until the residual of
every wanted one certifies it. The driver holds only ``Q``; the covariance is never formed.

Vectors hold integers, ``floor(64 c) + 1000000`` for an entry ``c``, so that counts and sums are
exact and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.session import materialize, run_dir

SCALE, SHIFT = 64, 1_000_000
#: Entries up to this size have an integer; a vector with a larger one counts as not finite.
LARGEST_ENTRY = 2.0**40
BLOCK_ROWS = 4096
#: Directions iterated beyond the wanted ones, and polynomial degree of one filter.
SPARE, DEGREE = 8, 10
#: Residual, as a share of the largest eigenvalue, that certifies an eigenvector.
CERTAIN = 2e-13
#: Tasks whose partial sums go to the driver at once; beyond it they are added up in between.
DIRECT_PARTS = 64


@dataclass
class Whitener:
    """Fit of all vectors of one length: ``sums`` per dimension, and one column per component."""

    n: int
    sums: list[int]
    directions: np.ndarray
    values: np.ndarray
    total: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened rows of the integer matrix ``x``, and each row's exact ``sum((n x - S)^2)``.

        The second is None where 64 bits don't hold it.
        """
        near, rest = _mean(self.sums, self.n)
        away = x - near
        most = self.n * (int(np.abs(away).max(initial=0)) + 1)
        offset = np.array([s - self.n * int(m) for s, m in zip(self.sums, near)], object)
        if most * most * len(near) < 2**63:
            deviation = ((self.n * away - offset.astype(np.int64)) ** 2).sum(axis=1).tolist()
        else:
            deviation = [v if v < 2**63 else None for v in ((self.n * away.astype(object) - offset) ** 2).sum(axis=1)]
        return (away - rest) @ (self.directions / np.sqrt(self.values)), deviation


def _mean(sums: list[int], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean as integers and what is left of it, so that centring loses no digits."""
    near = [s // n for s in sums]
    return np.array(near, np.int64), np.array([(s - n * m) / n for s, m in zip(sums, near)])


def integer_vectors(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a list column: by length, their places in it and their integers.

    Left out are vectors that are null or empty, or hold a null, non-finite or too large entry.
    """
    lists = column.cast(pa.list_(pa.float64()))
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    begins = np.cumsum(sizes) - sizes
    with np.errstate(invalid="ignore"):
        wrong = np.concatenate([[0], np.cumsum(~(np.abs(values) <= LARGEST_ENTRY))])
    usable = (sizes > 0) & (wrong[begins + sizes] == wrong[begins])
    found = {}
    for size in np.unique(sizes[usable]).tolist():
        at = np.flatnonzero(usable & (sizes == size))
        rows = values[begins[at][:, None] + np.arange(size)]
        found[size] = at, np.floor(SCALE * rows).astype(np.int64) + SHIFT
    return found


def _blocks(vectors: DataFrame) -> DataFrame:
    """``(dim, n, x)``: up to ``BLOCK_ROWS`` integer vectors side by side, 8 bytes an entry."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, (_, x) in integer_vectors(batch.column(0)).items():
                parts = [x[i:i + BLOCK_ROWS] for i in range(0, len(x), BLOCK_ROWS)]
                yield pa.record_batch({"dim": pa.array([dim] * len(parts), pa.int32()),
                                       "n": pa.array([len(p) for p in parts], pa.int64()),
                                       "x": pa.array([p.astype("<i8").tobytes() for p in parts], pa.binary())})

    return vectors.mapInArrow(packed, "dim int, n long, x binary")


def _exact_sums(blocks: DataFrame) -> dict[int, tuple[int, list[int], list[int]]]:
    """By length: number of vectors, and each dimension's sum and sum of squares around ``SHIFT``."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, n, x in zip(*(c.to_pylist() for c in batch.columns)):
                x = np.frombuffer(x, "<i8").reshape(n, dim) - SHIFT
                wide = x if int(np.abs(x).max(initial=0)) < 2**25 else x.astype(object)
                yield pa.record_batch({
                    "dim": pa.array([dim] * dim, pa.int32()), "place": pa.array(range(dim), pa.int32()),
                    "n": pa.array([n] * dim, pa.int64()), "s": pa.array(x.sum(axis=0), pa.int64()),
                    "q": pa.array([str(v) for v in (wide**2).sum(axis=0)], pa.string())})

    rows = (blocks.mapInArrow(summed, "dim int, place int, n long, s long, q string")
            .groupBy("dim", "place").agg(F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(28,0)")).alias("s"),
                                         F.sum(F.col("q").cast("decimal(38,0)")).alias("q")).orderBy("dim", "place").collect())
    out: dict[int, tuple[int, list[int], list[int]]] = {}
    for r in rows:
        _, sums, squares = out.setdefault(r.dim, (r.n, [], []))
        sums.append(int(r.s))
        squares.append(int(r.q))
    return out


class Covariance:
    """The covariance of the vectors in ``blocks``, known only by what it does to a block ``Q``."""

    def __init__(self, blocks: DataFrame, dim: int, n: int, sums: list[int]):
        self.blocks = blocks.where(F.col("dim") == dim).select("x")
        self.parts = self.blocks.rdd.getNumPartitions()
        self.dim, self.n = dim, n
        self.near, self.rest = _mean(sums, n)

    def times(self, q: np.ndarray) -> np.ndarray:
        """``Xᵀ (X q) / n`` over the centred vectors: one pass over all of them."""
        near, rest, dim = self.near, self.rest, self.dim

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(q.shape)
            for batch in batches:
                for x in batch.column(0):
                    centred = (np.frombuffer(x.as_buffer(), "<i8").reshape(-1, dim) - near) - rest
                    total += centred.T @ (centred @ q)
            yield pa.record_batch({"x": pa.array([total.tobytes()], pa.binary())})

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(np.frombuffer(x.as_py()) for batch in batches for x in batch.column(0))
            if isinstance(total, np.ndarray):
                yield pa.record_batch({"x": pa.array([total.tobytes()], pa.binary())})

        sums = self.blocks.mapInArrow(partial, "x binary")
        if self.parts > DIRECT_PARTS:
            sums = sums.repartition(isqrt(self.parts)).mapInArrow(added, "x binary")
        return sum(np.frombuffer(r.x).reshape(q.shape) for r in sums.collect()) / self.n


def _lower_end(cov: Covariance, rng: np.random.Generator, steps: int = 12) -> float:
    """About the smallest eigenvalue, or less, from a few Lanczos steps.

    It only sets how fast the filter works; what is found is certified by its residuals.
    """
    q = rng.standard_normal(cov.dim)
    basis, image = [q / np.linalg.norm(q)], []
    for _ in range(min(steps, cov.dim)):
        image.append(cov.times(basis[-1][:, None])[:, 0])
        rest = image[-1].copy()
        for _ in range(2):
            rest -= np.array(basis).T @ (np.array(basis) @ rest)
        left = float(np.linalg.norm(rest))
        if left <= 1e-12 * float(np.linalg.norm(image[-1])) or len(basis) == cov.dim:
            left = 0.0
            break
        basis.append(rest / left)
    used = np.array(basis[:len(image)])
    small, vectors = np.linalg.eigh(used @ np.array(image).T)
    return max(0.0, float(small[0] - left * abs(vectors[-1, 0])))


def _filtered(cov: Covariance, q: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """``q`` times the Chebyshev polynomial that is at most 1 from ``low`` to ``high``.

    The recurrence is scaled by the polynomial's size at ``top``, the largest eigenvalue.
    """
    centre = (low + high) / 2
    half = max((high - low) / 2, 1e-4 * top)
    scale = first = half / (top - centre)
    before, now = q, (cov.times(q) - centre * q) * (first / half)
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (cov.times(now) - centre * now) * (2 * after / half) - scale * after * before
        scale = after
    return now


def leading_components(cov: Covariance, wanted: int, seed: int = 1, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues, falling, and their unit eigenvectors as columns."""
    rng = np.random.default_rng(seed)
    width = min(cov.dim, wanted + SPARE)
    q = np.linalg.qr(rng.standard_normal((cov.dim, width)))[0]
    low = _lower_end(cov, rng) if width < cov.dim else 0.0
    for _ in range(rounds):
        image = cov.times(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        away = np.linalg.norm(image - q * values, axis=0)[:wanted]
        if away.max() <= CERTAIN * np.sqrt(cov.dim) * values[0]:
            return values[:wanted], q[:, :wanted]
        q = np.linalg.qr(_filtered(cov, q, min(low, values[-1]), values[-1], values[0]))[0]
    raise ArithmeticError(f"components not certified after {rounds} rounds")


def fit_whiteners(vectors: DataFrame, components: int = 32, vector_col: str = "embedding") -> dict[int, Whitener]:
    """Fit one whitener per vector length on every usable vector.

    Directions in which the vectors don't vary have no whitened value and are left out: fewer
    than ``components`` remain then, and none for a single vector or equal ones.
    """
    spark = vectors.sparkSession
    blocks = materialize(_blocks(vectors.select(vector_col)), f"{run_dir(spark, 'whitening')}/blocks")
    fits = {}
    for dim, (n, sums, squares) in _exact_sums(blocks).items():
        total = float(sum(Fraction(n * q - s * s, n * n) for s, q in zip(sums, squares)))
        fits[dim] = fit = Whitener(n, [s + n * SHIFT for s in sums], np.zeros((dim, 0)), np.zeros(0), total)
        if total <= 0:
            continue
        cov = Covariance(blocks, dim, n, fit.sums)
        values, directions = leading_components(cov, min(components, dim))
        kept = values > 1e-11 * values[0]
        fit.values, fit.directions = values[kept], directions[:, kept]
        unit = fit.directions / np.sqrt(fit.values)
        fit.identity_error = float(np.abs(unit.T @ cov.times(unit) - np.eye(len(fit.values))).max())
    return fits


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n, deviation, whitened, explained, identity_error)`` for every usable vector.

    ``whitened`` and ``explained`` are arrays with one value per component: the centred vector
    along it over its standard deviation, and its share of the whole variance. ``n`` counts the
    vectors fitted on, ``deviation`` is the exact sum of ``(n x - S)^2`` (null beyond 64 bits), and
    ``identity_error`` is how far the covariance of the whitened vectors is from the identity.

    Vectors that are null, empty or hold a null or non-finite entry are left out. Vectors of
    different lengths are fitted apart. Null and repeated ids stay as they are, other columns are
    not read, and an empty table gives an empty result.
    """
    fits = fit_whiteners(vectors, components, vector_col)
    shared = vectors.sparkSession.sparkContext.broadcast(fits)  # per length, one column of its size per component
    per_component = T.ArrayType(T.DoubleType())
    schema = (T.StructType().add("vec_id", vectors.schema[id_col].dataType).add("n", "long").add("deviation", "long")
              .add("whitened", per_component).add("explained", per_component).add("identity_error", "double"))

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, (at, x) in integer_vectors(batch.column(1)).items():
                fit = shared.value[dim]
                white, deviation = fit.apply(x)
                size, k = white.shape
                ends = pa.array(np.arange(size + 1) * k, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(at)), pa.array([fit.n] * size, pa.int64()), pa.array(deviation, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(white.ravel())),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(fit.values / fit.total if k else fit.values, size))),
                    pa.array([fit.identity_error] * size)], schema.names)

    return vectors.select(F.col(id_col), F.col(vector_col)).mapInArrow(applied, schema)
