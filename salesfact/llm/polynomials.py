"""Eigenvalues and eigenvectors of symmetric integer matrices to any precision.

The characteristic polynomial is computed exactly: modulo many primes the matrix is reduced to
Hessenberg form, whose polynomial follows from a short recurrence, and the residues are joined by
the Chinese remainder theorem.  All its roots are real, so Descartes' rule of signs counts those
above any number exactly.  That isolates each root; inverse iteration in long integers then finds
its null space.  All of it depends on the size of the matrix only, never on the data behind it.
"""

from __future__ import annotations

import random
from math import comb, isqrt

import numpy as np

PRIME_BITS = 31             # products of two residues fit into 64 bits
ROOT_BITS = 96              # leading bits of a root that are right
_POINT = 160                # binary places of the numbers in inverse iteration


def primes_for(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``bound``."""
    found, product, number = [], 1, (1 << PRIME_BITS) + 1
    while product <= bound:
        number -= 2
        odd = number - 1
        twos = (odd & -odd).bit_length() - 1
        odd >>= twos
        # Miller-Rabin with these bases makes no mistake below 3,215,031,751.
        for base in (2, 3, 5, 7):
            power = pow(base, odd, number)
            if power != 1 and all(pow(power, 1 << n, number) != number - 1 for n in range(twos)):
                break
        else:
            found.append(number)
            product *= number
    return found


def coefficient_bound(matrix: np.ndarray) -> int:
    """What no coefficient of a positive semidefinite matrix's polynomial exceeds (Maclaurin)."""
    size = len(matrix)
    mean = -(-int(np.trace(matrix)) // size)
    return max(comb(size, k) * mean ** k for k in range(size + 1))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, the constant one first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % prime).sum(1)) % prime
    # By size of the upper left corner, the polynomial of that corner.
    corner = np.zeros((size + 1, size + 1), np.int64)
    corner[0, 0] = 1
    for k in range(1, size + 1):
        weight, product = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weight[i] = int(h[i, k - 1]) * product % prime
            product = product * int(h[i, i - 1]) % prime
        corner[k, 1:] = corner[k - 1, :-1]
        corner[k] = (corner[k] - (weight[:, None] * corner[:k] % prime).sum(0)) % prime
    return corner[size]


def joined_residues(residues: dict[int, np.ndarray]) -> list[int]:
    """The integers, of either sign, with these residues by prime (Chinese remainder theorem)."""
    modulus = 1
    for prime in residues:
        modulus *= prime
    total = 0
    for prime, residue in residues.items():
        others = modulus // prime
        total = total + residue.astype(object) * (others * pow(others, -1, prime))
    return [value - modulus if 2 * value > modulus else value
            for value in (int(t) % modulus for t in total)]


def roots_above(polynomial: list[int], number: int, places: int) -> int:
    """How many roots of a real-rooted polynomial exceed number / 2**places, by Descartes' rule."""
    shifted = [c << places * (len(polynomial) - 1 - k) for k, c in enumerate(polynomial)]
    for low in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, low - 1, -1):
            shifted[k] += number * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _positive_at(polynomial: list[int], number: int, places: int) -> bool | None:
    value, scale = 0, 0
    for c in reversed(polynomial):
        value = value * number + (c << scale)
        scale += places
    return None if value == 0 else value > 0


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, as integers over 2**places, and places.

    ``polynomial`` is monic with no negative and only real roots.  A root of multiplicity m is
    there m times; zero roots are left out, so fewer than ``count`` may come back.
    """
    while polynomial[0] == 0:
        polynomial = polynomial[1:]
    degree = len(polynomial) - 1
    if not degree:
        return [], 0
    # No root is below the ratio of the last two coefficients, nor above the sum of all roots.
    places = max(0, ROOT_BITS + polynomial[1].bit_length() - polynomial[0].bit_length() + 1)
    top = (-polynomial[-2] << places) + 1
    roots: list[int] = []
    for nth in range(1, min(count, degree) + 1):
        low, high, above_low, above_high = 0, roots[-1] + 2 if roots else top, degree, 0
        if roots:
            above_high = roots_above(polynomial, high, places)
            if above_high >= nth:       # the same root, or one as close as makes no difference
                roots.append(roots[-1])
                continue
        while high - low > 1 + (low >> ROOT_BITS):
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = roots_above(polynomial, middle, places)
            else:
                # One root is left between, and the sign tells on which side of it the middle is.
                positive = _positive_at(polynomial, middle, places)
                above = above_low if positive == (above_low % 2 == 0) else above_high
            if above >= nth:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(low)
    return roots, places


def null_vectors(matrix: np.ndarray, roots: list[int], places: int) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric integer matrix, one column for each root."""
    size, chance = len(matrix), random.Random(1)
    one = 1 << _POINT
    found: list[np.ndarray] = []
    for root in roots:
        a = matrix.astype(object) * (1 << places)
        a[np.arange(size), np.arange(size)] -= root
        order, factors = [], []
        for k in range(size):
            pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
            a[[k, pivot]] = a[[pivot, k]]
            a[k, k] = a[k, k] or 1
            factor = a[k + 1:, k] * one // a[k, k]
            a[k + 1:, k:] -= factor[:, None] * a[k, k:] // one
            order.append(pivot)
            factors.append(factor)
        x = np.array([chance.randrange(1, one) for _ in range(size)], object)
        for _ in range(4):
            for k, (pivot, factor) in enumerate(zip(order, factors)):
                x[[k, pivot]] = x[[pivot, k]]
                x[k + 1:] -= factor * x[k] // one
            x = x * one
            for k in range(size - 1, -1, -1):
                x[k] = (x[k] - (a[k, k + 1:] * x[k + 1:]).sum()) // a[k, k]
            x = x * one // isqrt(int((x * x).sum()))
            for other in found:
                x = x - other * int((x * other).sum()) // (one * one)
            x = x * one // isqrt(int((x * x).sum()))
        found.append(x)
    return np.array([[float(v / one) for v in x] for x in found]).reshape(len(roots), size).T
