"""Exact eigenvalues and precise eigenvectors of an integer scatter matrix.

The characteristic polynomial is computed modulo many primes, each by reduction to
Hessenberg form, as a Spark job over the primes, and put together by Chinese remaindering.
A scatter matrix has only real roots. For such a polynomial Descartes' rule of signs is exact:
the roots above a point are the sign changes of the polynomial shifted to it. Bisection by that
count isolates every root, repeated ones included, to any precision. Inverse iteration in
decimal arithmetic then gives the eigenvectors.

The cost depends on the number of dimensions only.
"""

from __future__ import annotations

import math
from decimal import Context, Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

ROOT_BITS = 200  # relative precision of an isolated root
_DIGITS = 90


def _primes(bits: int) -> list[int]:
    """Primes below 2**31, the largest first, whose product has more than ``bits`` bits."""
    found, have, p = [], 0.0, 2**31 - 1
    while have <= bits + 1:
        # These bases decide for every number below 3,215,031,751.
        s = ((p - 1) & -(p - 1)).bit_length() - 1
        if all((x := pow(b, (p - 1) >> s, p)) == 1 or any(pow(x, 1 << r, p) == p - 1 for r in range(s))
               for b in (2, 3, 5, 7)):
            found.append(p)
            have += math.log2(p)
        p -= 2
    return found


def _inverses(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    return np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(values, primes)], np.int64)


def polynomial_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo each prime, highest power first."""
    d, every, q = len(matrix), np.arange(len(primes)), primes[:, None]
    h = np.array([(matrix % int(p)).astype(np.int64) for p in primes]).reshape(len(primes), d, d)
    for k in range(d - 2):
        pivot = (h[:, k + 1:, k] != 0).argmax(axis=1) + k + 1
        h[every, k + 1], h[every, pivot] = h[every, pivot], h[every, k + 1]
        h[every, :, k + 1], h[every, :, pivot] = h[every, :, pivot], h[every, :, k + 1]
        factor = h[:, k + 2:, k] * _inverses(h[:, k + 1, k], primes)[:, None] % q
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, None, k + 1] % q[:, None]) % q[:, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % q[:, None]).sum(axis=2)) % q
    # Polynomial k belongs to the leading k rows and columns; lowest power first.
    known = np.zeros((len(primes), d + 1, d + 1), np.int64)
    known[:, 0, 0] = 1
    for k in range(1, d + 1):
        known[:, k, 1:] = known[:, k - 1, :-1]
        path = np.ones(len(primes), np.int64)
        for i in range(k, 0, -1):
            part = (h[:, i - 1, k - 1] * path % primes)[:, None] * known[:, i - 1] % q
            known[:, k] = (known[:, k] - part) % q
            if i > 1:
                path = path * h[:, i - 1, i - 2] % primes
    return known[:, d, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """``[e_0, e_1, ...]`` with ``det(x - matrix) = sum of (-1)**k * e_k * x**(d - k)``.

    ``matrix`` holds whole numbers of any size and is symmetric without negative eigenvalues,
    so every ``e_k`` is at least 0 and at most that of equal eigenvalues with the same sum.
    """
    d, trace = len(matrix), int(np.trace(matrix))
    if not trace:
        return [1] + [0] * d
    most = max(math.comb(d, k) * trace**k // d**k + 1 for k in range(d + 1))
    primes = _primes(most.bit_length())

    def run(frames):
        for frame in frames:
            values = frame["p"].to_numpy(np.int64)
            for at in range(0, len(values), 8):
                some = values[at:at + 8]
                yield pd.DataFrame({"p": some, "c": list(polynomial_modulo(matrix, some))})

    rows = spark.createDataFrame(pd.DataFrame({"p": primes})).mapInPandas(run, "p long, c array<long>").collect()
    whole, sums = math.prod(primes), [0] * (d + 1)
    for row in rows:
        others = whole // row.p
        unit = others * pow(others, -1, row.p)
        for k, c in enumerate(row.c):
            sums[k] += unit * (c if k % 2 == 0 else -c)
    return [s % whole for s in sums]


def _scaled(sums: list[int], places: int) -> list[int]:
    """Signed coefficients of the polynomial whose roots are ``2**places`` times as large."""
    return [(-e if k % 2 else e) << places * k for k, e in enumerate(sums)]


def _above(sums: list[int], point: int, places: int) -> int:
    """How many roots are larger than ``point / 2**places``."""
    c = _scaled(sums, places)
    for end in range(len(c), 1, -1):
        for k in range(1, end):
            c[k] += point * c[k - 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(sums: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots, falling, as ``(point, places)``: ``point / 2**places``.

    Repeated roots are listed as often as they occur. Each is exact to ``ROOT_BITS`` bits.
    """
    positive = max((k for k, e in enumerate(sums) if e), default=0)
    found = []
    for k in range(1, min(count, positive) + 1):
        # The root lies above low and not above high = 2 * low.
        low, places = 1 << sums[1].bit_length(), 0
        while _above(sums, low, places) < k:
            if low > 1:
                low >>= 1
            else:
                places += 1
        high = 2 * low
        over, under = _above(sums, high, places), _above(sums, low, places)
        for _ in range(ROOT_BITS):
            low, high, places = 2 * low, 2 * high, places + 1
            middle = (low + high) // 2
            if under - over == 1:  # one root is left: the sign tells on which side
                value = 0
                for c in _scaled(sums, places):
                    value = value * middle + c
                now = under if value and (value < 0) == under % 2 else over
            else:
                now = _above(sums, middle, places)
            if now >= k:
                low, under = middle, now
            else:
                high, over = middle, now
        found.append((high, places))
    return found


def eigenvectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> tuple[list[Decimal], np.ndarray]:
    """The roots as decimals, and a unit eigenvector in each row, orthogonal where roots repeat.

    The first entry of a vector that is largest in size is positive.
    """
    d, rng = len(matrix), np.random.default_rng(1)
    values, vectors = [], np.zeros((len(roots), d), object)
    with localcontext(Context(prec=_DIGITS)):
        exact = np.array([[Decimal(int(x)) for x in row] for row in matrix], object).reshape(d, d)
        for i, (point, places) in enumerate(roots):
            value = Decimal(point) / (1 << places)
            values.append(value)
            upper, order, steps = exact.copy(), np.arange(d), np.zeros((d, d), object)
            upper[range(d), range(d)] -= value
            for k in range(d):
                best = k + int(np.argmax(np.abs(upper[k:, k])))
                for x in (upper, steps, order):
                    x[[k, best]] = x[[best, k]]
                if not upper[k, k]:
                    upper[k, k] = value.scaleb(-_DIGITS)
                steps[k + 1:, k] = upper[k + 1:, k] / upper[k, k]
                upper[k + 1:, k:] -= steps[k + 1:, k, None] * upper[k, k:]
            vector = np.array([Decimal(int(x)) for x in rng.integers(1, 1000, d)], object)
            for _ in range(4):
                vector = vector[order]
                for k in range(d):
                    vector[k + 1:] -= steps[k + 1:, k] * vector[k]
                for k in range(d - 1, -1, -1):
                    vector[k] = (vector[k] - (upper[k, k + 1:] * vector[k + 1:]).sum()) / upper[k, k]
                vector /= max(abs(vector))
                for other in vectors[:i]:
                    vector = vector - (vector * other).sum() * other
                vector /= (vector * vector).sum().sqrt()
            vectors[i] = vector if vector[np.argmax(np.abs(vector))] > 0 else -vector
    return values, vectors
