"""Eigenvalues and eigenvectors of a symmetric integer matrix from its exact characteristic polynomial.

The polynomial is found modulo many primes, each by reduction to Hessenberg form, and put together with
the Chinese remainder theorem.  Primes are independent, so Spark deals them out to tasks.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

ROOT_BITS = 96  # leading bits to which an eigenvalue is isolated
CELLS = 1 << 21  # of residue matrices in memory at a time


def primes(count: int) -> list[int]:
    """The largest ``count`` primes below 2**31, so that products of residues fit 64 bits."""
    found, n = [], 2**31 - 1
    while len(found) < count:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # Miller-Rabin with these bases is exact below 3.2e9.
        if all(pow(b, odd, n) in (1, n - 1) or any(pow(b, odd << i, n) == n - 1 for i in range(1, twos))
               for b in (2, 3, 5, 7)):
            found.append(n)
        n -= 2
    return found


def _inverse(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """``x`` to the power ``p - 2`` modulo ``p``: the inverse, or 0 for 0."""
    out, power, left = np.ones_like(x), x.copy(), p - 2
    while left.any():
        out = np.where(left & 1, out * power % p, out)
        power, left = power * power % p, left >> 1
    return out


def characteristic_residues(residues: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Coefficients, highest first, of det(xI - A) modulo ``p[i]`` for every matrix ``residues[i]``."""
    h, size = residues.copy(), residues.shape[1]
    each, p1, p2 = np.arange(len(p)), p[:, None], p[:, None, None]
    for k in range(1, size - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[each, k], h[each, pivot] = h[each, pivot], h[each, k]
        h[each, :, k], h[each, :, pivot] = h[each, :, pivot], h[each, :, k]
        factor = h[:, k + 1:, k - 1] * _inverse(h[:, k, k - 1], p)[:, None] % p1
        h[:, k + 1:] = (h[:, k + 1:] - factor[:, :, None] * h[:, None, k] % p2) % p2
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1:] * factor[:, None, :] % p2).sum(axis=2)) % p1
    # Polynomials of the leading blocks, constant term first.
    polys = np.zeros((len(p), size + 1, size + 1), dtype=np.int64)
    polys[:, 0, 0] = 1
    for k in range(size):
        weights = np.zeros((len(p), k + 1), dtype=np.int64)
        below = np.ones(len(p), dtype=np.int64)
        for i in range(k, -1, -1):
            weights[:, i] = h[:, i, k] * below % p
            if i:
                below = below * h[:, i, i - 1] % p
        known = (polys[:, :k + 1] * weights[:, :, None] % p2).sum(axis=1)
        polys[:, k + 1] = -known % p1
        polys[:, k + 1, 1:] = (polys[:, k + 1, 1:] + polys[:, k, :-1]) % p1
    return polys[:, size, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients, highest first, of det(xI - A) for a positive semidefinite integer matrix."""
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    # The k-th coefficient is a sum of products of k eigenvalues, largest when all are equal.
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    moduli = primes((2 * bound).bit_length() // 30 + 1)
    shared = spark.sparkContext.broadcast((matrix, moduli))

    def run(batches):
        rows, every = np.array(shared.value[0], dtype=object), shared.value[1]
        step = max(1, CELLS // size**2)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for start in range(0, len(ids), step):
                p = [every[i] for i in ids[start:start + step]]
                found = characteristic_residues(
                    np.stack([(rows % q).astype(np.int64) for q in p]), np.array(p, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(p, pa.int64()), pa.array(list(found), pa.list_(pa.int64()))], ["p", "residues"])

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    found = spark.range(0, len(moduli), 1, tasks).mapInArrow(run, "p long, residues array<long>").collect()
    product = 1
    for p, _ in found:
        product *= p
    out = [0] * (size + 1)
    for p, residues in found:
        others = product // p
        unit = others * pow(others, -1, p)
        for i, r in enumerate(residues):
            out[i] += r * unit
    return [(c + product // 2) % product - product // 2 for c in out]


def roots_above(polynomial: list[int], at: int, bits: int) -> int:
    """How many roots exceed ``at / 2**bits``, counted with multiplicity, if all roots are real.

    Then the sign changes of the polynomial's coefficients around that point are exactly as many."""
    c = [x << (bits * i) for i, x in enumerate(polynomial)]
    for end in range(len(c), 1, -1):
        for i in range(1, end):
            c[i] += at * c[i - 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots, falling, as ``(m, bits)`` for m / 2**bits; multiple ones repeat."""
    found = []
    top = max(abs(polynomial[1]), 1).bit_length()  # the trace bounds every root
    for k in range(min(count, roots_above(polynomial, 0, 0))):
        while roots_above(polynomial, *((1 << top - 1, 0) if top > 0 else (1, 1 - top))) <= k:
            top -= 1
        bits = max(ROOT_BITS - top, 0)
        low, high = (1 << top + bits) >> 1, 1 << top + bits
        while high - low > max(1, low >> ROOT_BITS):
            middle = (low + high) // 2
            if roots_above(polynomial, middle, bits) > k:
                low = middle
            else:
                high = middle
        found.append((high, bits))
    return found


def eigenvectors(matrix: list[list[int]], roots: list[tuple[int, int]]) -> np.ndarray:
    """Unit eigenvectors, one row per root, by inverse iteration in long decimal arithmetic.

    Every step takes away the parts along earlier vectors, so a multiple root gets an orthonormal basis.
    The largest entry of each is positive."""
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = 80 + len(str(max(abs(x) for row in matrix for x in row)))
        exact = np.array([[Decimal(x) for x in row] for row in matrix], dtype=object)
        for number, (m, bits) in enumerate(roots):
            root = Decimal(m) / Decimal(2**bits)
            lu, order = exact.copy(), np.arange(size)
            lu[order, order] -= root
            least = root * Decimal(10) ** -(context.prec - 20)
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(lu[k:, k])))
                lu[[k, pivot]], order[[k, pivot]] = lu[[pivot, k]], order[[pivot, k]]
                if abs(lu[k, k]) < least:
                    lu[k, k] = least
                lu[k + 1:, k] /= lu[k, k]
                lu[k + 1:, k + 1:] -= np.outer(lu[k + 1:, k], lu[k, k + 1:])
            x = np.array([Decimal(1 + (i + 1) * (i + 7) * (number + 3) % 101) for i in range(size)], dtype=object)
            for _ in range(3):
                x = x[order]
                for k in range(1, size):
                    x[k] -= lu[k, :k] @ x[:k]
                for k in range(size - 1, -1, -1):
                    x[k] = (x[k] - (lu[k, k + 1:] @ x[k + 1:] if k < size - 1 else 0)) / lu[k, k]
                for _ in range(2):
                    for other in found:
                        x = x - other * (other @ x)
                    x = x / (x @ x).sqrt()
            found.append(x if x[int(np.argmax(np.abs(x)))] > 0 else -x)
    return np.array(found, dtype=np.float64).reshape(len(found), size)
