"""Whitening of embeddings from exact integer moments.

Vectors are rounded down to a grid of integers.  Their scatter matrix is summed without rounding, its
eigenvalues come from its exact characteristic polynomial, and rows are projected on the unit eigenvectors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidekit.llm.exact_eigen import characteristic_polynomial, eigenvectors, largest_roots

LIMB = 18  # bits of the digits that are multiplied; sums over a batch stay exact in double precision
LARGEST = 2.0**61


@dataclass
class Whitening:
    """What fitting found: ``n`` vectors with sums ``sums`` on the grid, and for each component its unit
    vector, the root ``scales`` of its eigenvalue of the scatter n * sum(x x') - S S', and its share of the
    variance.  ``sums`` leave the grid's offset out, which cancels in everything centred."""

    grid: int
    n: int
    sums: list[int]
    components: np.ndarray
    scales: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - S`` for every entry, exact; Python integers where 64 bits are too few."""
        reach = self.n * (int(np.abs(x).max(initial=0)) + 1) * 2
        if reach * reach * max(1, len(self.sums)) >= 2**63:
            return x.astype(object) * self.n - np.array(self.sums, dtype=object)
        return x * self.n - np.array(self.sums, dtype=np.int64)

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(np.float64) @ self.components.T / self.scales


def grid_vectors(batch: pa.RecordBatch, vector: str, size: int, grid: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable rows of a batch, and their vectors as integers floor(grid * entry)."""
    values = batch.column(vector)
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(values), size), False)
                          .to_numpy(zero_copy_only=False))
    flat = pc.list_flatten(values.take(pa.array(rows, pa.int64()))).cast(pa.float64())
    x = np.floor(flat.to_numpy(zero_copy_only=False).reshape(len(rows), size) * grid)
    good = (np.abs(x) < LARGEST).all(axis=1)  # false for entries that are not numbers
    return rows[good], x[good].astype(np.int64)


def _limbs(x: np.ndarray) -> Iterator[np.ndarray]:
    """Digits of ``x`` to the base 2**LIMB, between plus and minus half of it, lowest first."""
    half = 1 << LIMB - 1
    while x.any():
        low = (x + half & (1 << LIMB) - 1) - half
        yield low.astype(np.float64)
        x = x - low >> LIMB


def _moments(vectors: DataFrame, size: int, grid: int) -> tuple[int, list[int], list[list[int]]]:
    """Number, sums and sums of products of all usable vectors, exact.

    Each task adds up digit by digit and passes on a number of rows that depends on ``size`` alone."""

    def run(batches):
        totals, seen = defaultdict(lambda: np.zeros((size + 1, size), dtype=np.int64)), 0
        count = 0

        def emitted():
            for power, total in totals.items():
                i, j = np.nonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(i), power)), pa.array(i), pa.array(j), pa.array(total[i, j])],
                    ["power", "i", "j", "value"])
            totals.clear()

        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                _, x = grid_vectors(batch.slice(start, 4096), "vector", size, grid)
                count, seen = count + len(x), seen + 1
                digits = list(_limbs(x))
                for a, left in enumerate(digits):
                    totals[a][size] += left.sum(axis=0).astype(np.int64)
                    for b, right in enumerate(digits):
                        totals[a + b][:size] += (left.T @ right).astype(np.int64)
                if seen % 1024 == 0:
                    yield from emitted()
        yield from emitted()
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (0, -1, 0, count)], ["power", "i", "j", "value"])

    parts = vectors.mapInArrow(run, "power long, i long, j long, value long")
    sums = parts.groupBy("power", "i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    n, total, products = 0, [0] * size, [[0] * size for _ in range(size)]
    for power, i, j, value in sums.collect():
        amount = int(value) << LIMB * power
        if i < 0:
            n = amount
        elif i == size:
            total[j] += amount
        else:
            products[i][j] += amount
    return n, total, products


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = 8, grid: int = 1024) -> Whitening:
    """Finds the ``components`` directions of largest variance among all vectors of ``rows``.

    Entries are taken as floor(``grid`` * entry).  Null vectors and those with a null, non-finite or
    extremely large entry (2**61 grid steps) do not count; nor do vectors of another length than most have.
    Directions without variance are left out, so there may be fewer components, or none.
    """
    vectors = rows.select(F.col(vector).alias("vector"))
    length = vectors.filter("vector is not null").groupBy(F.size("vector").alias("size")).count() \
        .orderBy(F.desc("count"), F.desc("size")).first()
    size = length["size"] if length else 0
    n, sums, products = _moments(vectors, size, grid) if size else (0, [], [])
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    if not trace:
        return Whitening(grid, n, sums, np.zeros((0, size)), np.zeros(0), np.zeros(0))
    roots = largest_roots(characteristic_polynomial(rows.sparkSession, scatter), components)
    values = [Decimal(m) / Decimal(2**bits) for m, bits in roots]
    return Whitening(grid, n, sums, eigenvectors(scatter, roots), np.array([float(v.sqrt()) for v in values]),
                     np.array([float(v / trace) for v in values]))


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Projects every usable vector on the components, scaled to unit variance.

    Returns the key, ``whitened`` (one number per component) and ``deviation``, the exact sum over dimensions
    of (n * x - S)**2 as decimal(38,0), null where that has more digits.  Rows that do not count in
    :func:`fit_whitening` are left out; repeated rows are returned each.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                at, x = grid_vectors(part, "vector", len(m.sums), m.grid)
                centred = m.centred(x)
                squares = [Decimal(int(v)) if v < 10**38 else None for v in (centred * centred).sum(axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(at, pa.int64())), pa.array(squares, pa.decimal128(38, 0)),
                     pa.array(list(m.project(centred)), pa.list_(pa.float64()))], ["key", "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).mapInArrow(
        run, f"key {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("key", key)


def identity_error(whitened: DataFrame, size: int) -> float:
    """Largest difference between the covariance of ``whitened`` (arrays of ``size``) and the identity."""

    def run(batches):
        n, mean, scatter = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            x = pc.list_flatten(batch.column(0)).to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)
            if len(x):
                step = x.mean(axis=0) - mean
                centred = x - x.mean(axis=0)
                scatter += centred.T @ centred + np.outer(step, step) * (n * len(x) / (n + len(x)))
                mean, n = mean + step * len(x) / (n + len(x)), n + len(x)
        if n:
            i, j = np.indices((size, size)).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i), pa.array(j), pa.array(np.full(size * size, float(n))), pa.array(n * mean[i]),
                 pa.array(n * mean[j]), pa.array(n * mean[i] * mean[j]), pa.array(scatter.ravel())],
                ["i", "j", "n", "a", "b", "between", "within"])

    if not size:
        return 0.0
    parts = whitened.select("whitened").mapInArrow(
        run, "i long, j long, n double, a double, b double, between double, within double")
    sums = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "a", "b", "between", "within")]).collect()
    return max((abs((r.within + r.between - r.a * r.b / r.n) / r.n - (r.i == r.j)) for r in sums), default=0.0)
