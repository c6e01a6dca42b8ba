"""Whitens vectors by the exact principal components of their scaled integer parts.

Entries are taken as whole 64ths, so the sums over all vectors and the scatter
matrix are exact. Its characteristic polynomial is found modulo many primes by
Hessenberg reduction and put together by Chinese remaindering. Every root is
real, so the sign changes of the shifted polynomial count the roots above any
point; bisection by that count isolates them and goes on to a precision far
below that of doubles. Inverse iteration at such a root, in fixed-point
arithmetic, gives the component.

Primes and roots are dealt out as rows; the driver holds the scatter matrix,
whose size depends on the number of dimensions alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwave.llm.storage import keep

SCALE = 64
# Binary digits after the point: of roots, and of the numbers in inverse iteration.
ROOT_BITS, SOLVE_BITS = 96, 256
EXACT = 1 << 53  # doubles hold every whole number below

Batches = Iterator[pa.RecordBatch]


@dataclass
class Components:
    """What the fit found: number and sums of the scaled vectors, and the components by falling variance."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one unit vector per row
    variances: np.ndarray
    explained: np.ndarray  # shares of the whole variance


def _scaled(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * float(SCALE)).reshape(batch.num_rows, -1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact left.T @ right of whole numbers held as doubles."""
    most = max(1.0, np.abs(left).max(initial=0) * np.abs(right).max(initial=0))
    if most >= EXACT:
        whole = np.frompyfunc(int, 1, 1)
        return whole(left).T.dot(whole(right))
    total = np.zeros((left.shape[1], right.shape[1]), dtype=object)
    rows = int(EXACT // most)
    for start in range(0, len(left), rows):
        total += np.frompyfunc(int, 1, 1)(left[start : start + rows].T @ right[start : start + rows])
    return total


def _moments(batches: Batches) -> Batches:
    """Sums and products of a task's vectors; a leading 1 in each vector gives count and sums as well."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            held = np.hstack([np.ones((batch.num_rows, 1)), _scaled(batch)])
            total = total + _products(held, held)
    if not isinstance(total, int):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), pa.array([str(v) for v in total[i, j]])], names=["i", "j", "part"]
        )


def primes_below(limit: int, bits: int) -> list[int]:
    """Falling primes whose product has more than ``bits`` binary digits."""
    small = [p for p in range(2, math.isqrt(limit) + 1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found, product, candidate = [], 1, limit
    divisors = np.array(small)
    while product.bit_length() <= bits:
        candidate -= 1
        if (candidate % divisors).all():
            found.append(candidate)
            product *= candidate
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, lowest power first."""
    a = (matrix % prime).astype(np.int64)
    size = len(a)
    for m in range(1, size - 1):
        below = np.flatnonzero(a[m:, m - 1])
        if not len(below):
            continue
        pivot = m + below[0]
        a[[m, pivot]] = a[[pivot, m]]
        a[:, [m, pivot]] = a[:, [pivot, m]]
        factor = a[m + 1 :, m - 1] * pow(int(a[m, m - 1]), -1, prime) % prime
        a[m + 1 :] = (a[m + 1 :] - factor[:, None] * a[m] % prime) % prime
        a[:, m] = (a[:, m] + (a[:, m + 1 :] * factor % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)  # row k: polynomial of the leading k x k part
    leading[0, 0] = 1
    for k in range(size):
        row = np.roll(leading[k], 1) - a[k, k] * leading[k] % prime
        chain = 1
        for i in range(k - 1, -1, -1):
            chain = chain * int(a[i + 1, i]) % prime
            if not chain:
                break
            row -= chain * int(a[i, k]) % prime * leading[i] % prime
        leading[k + 1] = row % prime
    return leading[size].tolist()


def _spread(spark: SparkSession, values: list[str], work: Callable, schema: str) -> list:
    """Apply ``work`` to every value, one task for each few of them."""
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "place int, value string")
    return rows.repartition(min(len(values), 2 * spark.sparkContext.defaultParallelism), "place").mapInPandas(work, schema).collect()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), lowest power first, of a matrix of whole numbers without negative roots."""
    size, trace = len(matrix), int(np.trace(matrix))
    # No coefficient exceeds the one that equal roots would give.
    bits = max((math.comb(size, k) * (trace // size + 1) ** k).bit_length() for k in range(size + 1)) + 1
    primes = primes_below(1 << 31, bits)

    def residues(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(residues=[polynomial_modulo(matrix, int(p)) for p in frame["value"]])

    found = _spread(spark, [str(p) for p in primes], residues, "place int, value string, residues array<long>")
    product = math.prod(primes)
    total = [0] * (size + 1)
    for row in found:
        others = product // int(row["value"])
        unit = others * pow(others, -1, int(row["value"]))
        total = [t + unit * r for t, r in zip(total, row["residues"])]
    return [t % product if t % product <= product // 2 else t % product - product for t in total]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above a point, by the sign changes of the polynomial shifted there. All roots must be real."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], limit: int) -> list[tuple[int, int]]:
    """(root, how often) of the ``limit`` largest positive roots, falling, in units of 2**-ROOT_BITS.

    Roots that lie within one unit count as one that occurs several times.
    """
    degree = len(polynomial) - 1
    fine = [c << ROOT_BITS * (degree - k) for k, c in enumerate(polynomial)]
    highest = -fine[-2] + 1  # no root exceeds their sum
    found: list[tuple[int, int]] = []
    # Intervals (low, high] with the number of roots above either end; the highest interval comes last.
    open_intervals = [(0, highest, roots_above(fine, 0), 0)]
    while open_intervals:
        low, high, above_low, above_high = open_intervals.pop()
        if above_low == above_high or above_high >= limit:
            continue
        if above_low - above_high == 1:
            found.append((_refined(fine, low, high), 1))
        elif high - low == 1:
            found.append((high, above_low - above_high))
        else:
            middle = (low + high) // 2
            above = roots_above(fine, middle)
            open_intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _refined(polynomial: list[int], low: int, high: int) -> int:
    """The only root in (low, high], to one unit, by the polynomial's sign."""
    def value(x: int) -> int:
        total = 0
        for c in reversed(polynomial):
            total = total * x + c
        return total

    end = value(high)
    while high - low > 1 and end:
        middle = (low + high) // 2
        there = value(middle)
        if not there or (there > 0) == (end > 0):
            high, end = middle, there
        else:
            low = middle
    return high


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` orthonormal vectors that matrix - root takes to nothing, by inverse iteration."""
    size, one = len(matrix), 1 << SOLVE_BITS
    a = matrix * one
    a[np.diag_indices(size)] -= root << (SOLVE_BITS - ROOT_BITS)
    rng = np.random.default_rng(size)
    right = np.array([[int(v) for v in row] for row in rng.integers(1, 1 << 30, (size, count))], dtype=object) * one
    a = np.hstack([a, right])
    for k in range(size):
        pivot = k + int(np.argmax([abs(v) for v in a[k:, k]]))
        a[[k, pivot]] = a[[pivot, k]]
        # At a root the last pivots vanish; the least number there is lets the null space grow beyond all else.
        a[k, k] = a[k, k] or 1
        factor = a[k + 1 :, k] * one // a[k, k]
        a[k + 1 :, k:] -= factor[:, None] * a[k, k:] >> SOLVE_BITS
    solved = a[:, size:]
    for k in range(size - 1, -1, -1):
        solved[k] = (solved[k] - (a[k, k + 1 : size].dot(solved[k + 1 :]) >> SOLVE_BITS if k + 1 < size else 0)) * one // a[k, k]
    scale = [max(abs(v) for v in column) or 1 for column in solved.T]
    vectors = np.array([[v * (1 << 64) // s / (1 << 64) for v, s in zip(row, scale)] for row in solved], dtype=float)
    return np.linalg.qr(vectors)[0].T


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is complete and finite, as doubles in ``vector``.

    Vectors shorter or longer than most others are left out like incomplete ones.
    """
    entries = F.col(column).cast("array<double>")
    whole = vectors.select("vec_id", entries.alias("vector")).filter(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & (F.size("vector") > 0)
    )
    usual = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.filter(F.size("vector") == (usual["size"] if usual else 0))


def fit(vectors: DataFrame, limit: int = 32) -> Components:
    """The components with the ``limit`` largest variances, of those above 0, of :func:`usable` vectors."""
    spark = vectors.sparkSession
    parts = vectors.select("vector").mapInArrow(_moments, "i bigint, j bigint, part string")
    cells = parts.groupBy("i", "j").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("v")).collect()
    size = max((c["j"] for c in cells), default=0)
    held = np.zeros((size + 1, size + 1), dtype=object)
    for c in cells:
        held[c["i"], c["j"]] = held[c["j"], c["i"]] = int(c["v"])
    n, sums = held[0, 0], held[0, 1:]
    scatter = n * held[1:, 1:] - np.outer(sums, sums)  # n * n times the covariance
    trace = sum(scatter[i, i] for i in range(size))
    if not trace:
        return Components(n, sums.tolist(), np.zeros((0, size)), np.zeros(0), np.zeros(0))
    roots = largest_roots(characteristic_polynomial(spark, scatter), limit)

    def directions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            solve = partial(null_vectors, scatter)
            found = [solve(*map(int, v.split())).ravel() for v in frame["value"]]
            yield frame[["place"]].assign(vectors=found)

    solved = _spread(spark, [f"{r} {times}" for r, times in roots], directions, "place int, vectors array<double>")
    stacked = np.concatenate([np.array(r["vectors"]).reshape(-1, size) for r in sorted(solved, key=lambda r: r["place"])])
    values = [r for r, times in roots for _ in range(times)]
    variances = [r / (n * n << ROOT_BITS) for r in values]
    explained = [r / (trace << ROOT_BITS) for r in values]
    return Components(n, sums.tolist(), stacked[:limit], np.array(variances[:limit]), np.array(explained[:limit]))


def _projected(found: Components) -> Callable[[Batches], Batches]:
    weights = (found.directions / np.sqrt(found.variances)[:, None]).T
    sums = np.array(found.sums)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = found.n * _scaled(batch).astype(np.int64) - sums
            if np.square(apart.astype(float)).sum(axis=1).max() >= 2**63:
                raise OverflowError("the squared deviations of this many vectors exceed 64 bits")
            white = apart / found.n @ weights
            bounds = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.square(apart).sum(axis=1)), pa.ListArray.from_arrays(bounds, white.ravel())],
                names=["vec_id", "deviation", "whitened"],
            )

    return run


def _white_moments(batches: Batches) -> Batches:
    total = 0.0
    for batch in batches:
        if batch.num_rows:
            white = batch.column("whitened").flatten().to_numpy().reshape(batch.num_rows, -1)
            held = np.hstack([np.ones((batch.num_rows, 1)), white])
            total = total + held.T @ held
    if not isinstance(total, float):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "part"])


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of whitened vectors lies from the identity, at its worst entry."""
    parts = whitened.select("whitened").mapInArrow(_white_moments, "i bigint, j bigint, part double")
    cells = {(c["i"], c["j"]): c["v"] for c in parts.groupBy("i", "j").agg(F.sum("part").alias("v")).collect()}
    n = cells.get((0, 0), 1.0)
    return max((abs(v / n - cells[0, i] * cells[0, j] / n**2 - (i == j)) for (i, j), v in cells.items() if i), default=0.0)


def whiten(vectors: DataFrame, limit: int = 32) -> tuple[DataFrame, Components]:
    """Whitened vectors (vec_id, deviation, whitened) of all usable rows, and the components.

    ``deviation`` is the exact squared distance from the mean, times the square
    of the number of vectors. Without any variance there are no components and
    no rows.
    """
    held = usable(vectors)
    found = fit(held, limit)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, deviation bigint, whitened array<double>"
    if not len(found.variances):
        return vectors.sparkSession.createDataFrame([], schema), found
    return keep(held.mapInArrow(_projected(found), schema), "whitened"), found
