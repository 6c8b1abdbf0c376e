"""Whitening of embeddings: uncorrelated components of unit variance, from exact sums.

Entries are rounded to integers, so the scatter matrix of all distinct vectors is an exact
integer matrix, however many rows there are. Its eigenvalues are the roots of its
characteristic polynomial, which is computed exactly as well: modulo many primes, by
reduction to Hessenberg form, and put together by the Chinese remainder theorem. All
roots are real, so sign changes of the shifted polynomial count those above a bound; this
isolates each root to any precision. Its component spans the null space of the scatter
matrix less the root, and is found by inverse iteration in long fixed-point numbers.

Spark adds up the matrix, spreads the primes and the components over tasks, and
projects the rows. Only sums of the size of the matrix reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries are counted in steps of 1/64, from an origin that keeps them positive.
STEPS, ORIGIN = 64, 1_000_000
MAX_COMPONENTS = 16
#: Bits behind the point of roots, relative to the largest, and of fixed-point numbers.
ROOT_BITS, BITS = 96, 320
#: Largest prime tried as a modulus; products of two residues fit into 64 bits.
TOP = 2**31 - 1
#: Rows whose products are added up at once.
ROWS = 4096
SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def complete_vectors(embeddings: DataFrame, vector: str) -> DataFrame:
    """``vec_id`` and ``x``, the entries in whole steps from the origin, of the rows whose vector is neither
    NULL nor empty and has only finite entries. Entries beyond 2**52 steps count as that many."""
    steps = F.transform(
        vector, lambda c: F.floor(F.greatest(F.lit(-(2.0**52)), F.least(F.lit(2.0**52), c.cast("double") * STEPS))) + ORIGIN)
    finite = F.forall(vector, lambda c: F.abs(c) < math.inf)
    return embeddings.where((F.size(vector) > 0) & finite).select("vec_id", steps.alias("x"))


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length of a vector, of several the greatest; 0 without vectors."""
    row = vectors.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return row.d if row else 0


def scatter(vectors: DataFrame, dims: int) -> tuple[int, list[int], np.ndarray]:
    """Of the distinct vectors: their number ``n``, the sums ``S`` per dimension, and the sum over them
    of (n*x - S)(n*x - S)' / n, all exact. The matrix is the covariance times n squared."""
    upper = np.triu_indices(dims)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                y = np.stack(batch.x.iloc[start : start + ROWS]) - ORIGIN
                # Floating-point sums are exact up to 2**53, and faster.
                y = y.astype(float if np.abs(y).max() < 2**20 else object)
                part = np.array([len(y), *map(int, y.sum(axis=0)), *map(int, (y.T @ y)[upper])], dtype=object)
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(len(total)), "value": [str(v) for v in total]})

    cells = vectors.select("x").distinct().mapInPandas(add, "cell int, value string")
    sums = cells.groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("string").alias("value"))
    values = [int(row.value) for row in sums.orderBy("cell").collect()]
    n, moved = values[0], np.array(values[1 : dims + 1], dtype=object)
    products = np.zeros((dims, dims), dtype=object)
    products[upper] = values[dims + 1 :]
    products = np.triu(products) + np.triu(products, 1).T
    return n, [int(s) + n * ORIGIN for s in moved], n * products - np.outer(moved, moved)


def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes up to ``top``."""
    small = np.ones(math.isqrt(top) + 1, bool)
    small[:2] = False
    for i in range(2, math.isqrt(len(small)) + 1):
        small[i * i :: i] &= not small[i]
    factors, found = np.flatnonzero(small), []
    while len(found) < count:
        if (top % factors[factors < top]).all():
            found.append(top)
        top -= 1
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial of an integer matrix modulo the prime ``p``, lowest power first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, d - 1):  # clear column k - 1 below row k by similar matrices
        rows = np.flatnonzero(h[k:, k - 1])
        if not len(rows):
            continue
        pivot = k + rows[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    lead = [np.array([1], np.int64)]  # polynomials of the leading blocks
    for k in range(d):
        new = np.zeros(k + 2, np.int64)
        new[1:] = lead[k]
        new[: k + 1] = (new[: k + 1] - h[k, k] * lead[k]) % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            new[: i + 1] = (new[: i + 1] - int(h[i, k]) * below % p * lead[i]) % p
        lead.append(new)
    return lead[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, for a matrix without negative eigenvalues."""
    d, trace = len(matrix), int(np.trace(matrix))
    # The k-th coefficient is at most C(d, k) (trace / d)^k.
    bits = max((math.log2(math.comb(d, k)) + k * max(0.0, math.log2(max(trace, 1) / d)) for k in range(d + 1)))
    primes = primes_below(TOP, int(bits + 2) // 30 + 1)
    sent = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch.p, "rest": [polynomial_modulo(sent.value, int(p)) for p in batch.p]})

    parts = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(parts)
    total, product = [0] * (d + 1), 1
    for p, rest in rows.mapInPandas(reduce, "p long, rest array<long>").collect():
        inverse = pow(product, -1, p)
        total = [t + product * ((r - t) * inverse % p) for t, r in zip(total, rest)]
        product *= p
    return [t - product if 2 * t > product else t for t in total]


def roots_above(coefficients: list[int], bound: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``bound``, each as often as it
    occurs: the sign changes of the polynomial shifted by the bound."""
    shifted = list(coefficients)
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += bound * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value_at(coefficients: list[int], at: int) -> int:
    """The value of a polynomial."""
    value = 0
    for c in reversed(coefficients):
        value = value * at + c
    return value


def isolate_root(coefficients: list[int], number: int, top: int) -> tuple[int, int, int]:
    """The ``number``-th largest root, rounded up to an integer, with how many roots are larger
    and how many are the same after rounding. ``top`` is no less than any root."""
    low, high, above_low, above_high = -1, top, len(coefficients) - 1, 0
    while high - low > 1 and above_low - above_high > 1:
        middle = (low + high) // 2
        above = roots_above(coefficients, middle)
        if above < number:
            high, above_high = middle, above
        else:
            low, above_low = middle, above
    side = value_at(coefficients, high)
    while high - low > 1 and side:  # one simple root is left: the polynomial changes its sign there
        middle = (low + high) // 2
        if value_at(coefficients, middle) * side < 0:
            low = middle
        else:
            high = middle
    return high, above_high, above_low - above_high


def null_space(matrix: np.ndarray, root: int, shift: int, size: int) -> np.ndarray:
    """``size`` orthonormal columns that the integer ``matrix`` stretches by ``root / 2**shift``, by
    inverse iteration from fixed starts."""
    d, one = len(matrix), 1 << BITS
    a = matrix * one
    a[np.diag_indices(d)] -= (root << BITS) >> shift
    scale = max(1, int(np.abs(a).max()) >> BITS)
    a = a // scale
    steps = []
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors = a[k + 1 :, k] * one // a[k, k]
        a[k + 1 :, k:] -= (factors[:, None] * a[k, k:]) >> BITS
        steps.append((pivot, factors))
    x = np.array([[pow(3 + j, i + 1, 1009) - 504 for j in range(size)] for i in range(d)], dtype=object) * one
    for _ in range(3):
        for k, (pivot, factors) in enumerate(steps):
            x[[k, pivot]] = x[[pivot, k]]
            x[k + 1 :] -= (factors[:, None] * x[k]) >> BITS
        for k in range(d - 1, -1, -1):
            x[k] = (x[k] * one - (a[k, k + 1 :, None] * x[k + 1 :]).sum(axis=0)) // a[k, k]
        x = x * one // np.abs(x).max(axis=0)
        for j in range(size):  # keep the columns apart
            for i in range(j):
                x[:, j] -= x[:, i] * int((x[:, i] * x[:, j]).sum()) // int((x[:, i] ** 2).sum())
            x[:, j] = x[:, j] * one // max(1, int(np.abs(x[:, j]).max()))
    columns = (x / one).astype(float)
    return columns / np.linalg.norm(columns, axis=0)


def components(spark: SparkSession, matrix: np.ndarray, most: int = MAX_COMPONENTS) -> list[tuple[float, np.ndarray]]:
    """The largest eigenvalues of an integer scatter matrix that aren't 0, at most ``most``, with their unit
    eigenvectors, by falling eigenvalue."""
    polynomial = characteristic_polynomial(spark, matrix)
    rank = len(matrix) - next(i for i, c in enumerate(polynomial) if c)
    trace = int(np.trace(matrix))
    if not rank:
        return []
    # Roots times 2**shift are whole numbers to the precision wanted.
    shift = max(0, ROOT_BITS - trace.bit_length() + len(matrix).bit_length())
    scaled = [c << shift * (len(matrix) - i) for i, c in enumerate(polynomial)]
    sent = spark.sparkContext.broadcast((matrix, scaled))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrix, scaled = sent.value
        for batch in batches:
            for number in batch.number:
                root, above, same = isolate_root(scaled, int(number), trace << shift)
                vector = null_space(matrix, root, shift, same)[:, number - above - 1]
                yield pd.DataFrame({"number": [number], "root": [root / (1 << shift)], "vector": [vector]})

    numbers = spark.range(1, min(most, rank) + 1, numPartitions=min(most, rank)).select(F.col("id").cast("int").alias("number"))
    rows = numbers.mapInPandas(solve, "number int, root double, vector array<double>").orderBy("number").collect()
    return [(row.root, np.array(row.vector)) for row in rows]


def projection(n: int, sums: list[int], axes: np.ndarray):
    """A function on whole-step vectors: their exact ``deviation`` and their ``whitened`` coordinates."""
    moved = np.array([s - n * ORIGIN for s in sums], dtype=object)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(xs: pd.Series) -> pd.DataFrame:
        y = np.stack(xs) - ORIGIN
        small = n * int(np.abs(y).max()) + int(np.abs(moved).max()) < 2**62
        exact = y * n - moved.astype(np.int64) if small else y.astype(object) * n - moved
        far = exact.astype(float)
        squares, fits = (exact * exact).sum(axis=1), (far * far).sum(axis=1) < 2.0**63
        deviation = pd.Series([int(s) if ok else None for s, ok in zip(squares, fits)], dtype="Int64")
        return pd.DataFrame({"deviation": deviation, "whitened": list(far / n @ axes)})

    return project


def whiten(embeddings: DataFrame, vector: str = "embedding", most: int = MAX_COMPONENTS) -> DataFrame:
    """Per row of ``embeddings`` with a complete vector and component: ``vec_id``, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (sum over dimensions of (n*x - S) squared; NULL beyond 64 bits),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (largest entry by which
    the covariance of the whitened vectors differs from the identity).

    Vectors of another than the most frequent length lack entries, or have none to compare, and are left
    out like those with NULL or non-finite entries. Repeated rows and ids are kept, but the covariance
    counts every distinct vector once. Components without variance can't be scaled and are left
    out: fewer than two distinct vectors give no rows."""
    rows = complete_vectors(embeddings, vector)
    dims = usual_length(rows)
    rows = rows.where(F.size("x") == dims)
    n, sums, matrix = scatter(rows, dims) if dims else (0, [], np.zeros((0, 0), dtype=object))
    found = components(embeddings.sparkSession, matrix, most) if dims else []
    if not found:
        return embeddings.sparkSession.createDataFrame([], SCHEMA)
    # The covariance is matrix / n**2: an eigenvalue of it is root / n**2.
    roots = np.array([root for root, _ in found])
    axes = np.array([axis for _, axis in found]).T * n / np.sqrt(roots)
    covariance = axes.T @ (matrix / n**2).astype(float) @ axes
    explained = F.array(*[F.lit(root / int(np.trace(matrix))) for root in roots.tolist()])
    return (
        rows.select("vec_id", projection(n, sums, axes)("x").alias("out"))
        .select("vec_id", "out.deviation", F.posexplode("out.whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).cast("int").alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(float(np.abs(covariance - np.eye(len(found))).max())).alias("identity_error"),
        )
    )
