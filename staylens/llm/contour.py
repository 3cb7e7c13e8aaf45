"""Largest eigenpairs of a symmetric matrix by contour integration.

The spectrum is cut into intervals with a few eigenvalues each.  For an interval, a
circle around it in the complex plane is integrated numerically: each point on it
costs one solve with the shifted matrix, and their sum projects a random block onto
the wanted eigenvectors.  Rayleigh-Ritz then reads the eigenpairs off the projected
block.  The number of eigenvalues in an interval is known beforehand from the signs
of the pivots of the shifted matrix, so a missed one is noticed and searched again.
"""

from __future__ import annotations

import numpy as np

#: Points on the upper half of each circle, and eigenvalues aimed at per interval.
POINTS, PER_INTERVAL = 8, 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side diagonal of a similar tridiagonal matrix."""
    a = matrix.astype(float)
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of the shifted matrix."""
    pivot, positive = diagonal[0] - shift, 0
    tiny = np.finfo(float).tiny
    for k in range(len(diagonal)):
        if k:
            pivot = diagonal[k] - shift - side[k - 1] / (pivot if abs(pivot) > tiny else -tiny)
        positive += pivot > 0
    return positive


def intervals(matrix: np.ndarray, wanted: int, floor: float) -> list[tuple[float, float, int]]:
    """Ranges (low, high, number) that hold the ``wanted`` largest eigenvalues above
    ``floor``, largest first.  Equal eigenvalues always share a range."""
    diagonal, side = tridiagonal(matrix)
    high = float(np.abs(matrix).sum(axis=1).max()) * 1.01 + floor
    wanted, done, found = min(wanted, count_above(diagonal, side, floor)), 0, []
    while done < wanted:
        aim, low, top = min(done + PER_INTERVAL, wanted), floor, high
        while (top - low) > 1e-12 * high:
            middle = (low + top) / 2
            count = count_above(diagonal, side, middle)
            if count == aim:
                low = middle
                break
            low, top = (low, middle) if count < aim else (middle, top)
        count = count_above(diagonal, side, low)
        found.append((low, high, count - done))
        done, high = count, low
    return found


def project(matrix: np.ndarray, block: np.ndarray, low: float, high: float) -> np.ndarray:
    """Keep, nearly, the part of ``block`` whose eigenvalues lie in the range."""
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    total = np.zeros_like(block)
    for angle, weight in zip(np.pi / 2 * (1 - nodes), weights):
        step = radius * np.exp(1j * angle)
        total += weight / 2 * (step * np.linalg.solve((centre + step) * np.eye(len(matrix)) - matrix, block)).real
    return total


def rayleigh_ritz(matrix: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best approximate eigenpairs within the span of ``block``, largest first."""
    basis = np.linalg.qr(block)[0]
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], (basis @ inner)[:, ::-1]


def largest_eigenpairs(matrix: np.ndarray, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Directions without any spread, below a rounding error of the trace, are left
    out, so there may be fewer.
    """
    size, scale = len(matrix), float(np.trace(matrix))
    if not size or not scale > 0:
        return np.zeros(0), np.zeros((size, 0))
    matrix, rng, vectors = matrix / scale, np.random.default_rng(seed), []
    for low, high, number in intervals(matrix, wanted, size * 1e-14):
        width = min(size, 2 * number + 8)
        block = rng.standard_normal((size, width))
        for attempt in range(1, 41):
            values, block = rayleigh_ritz(matrix, project(matrix, block, low, high))
            inside = (values > low) & (values <= high)
            error = np.abs(matrix @ block[:, inside] - block[:, inside] * values[inside]).max(initial=0)
            if inside.sum() == number and error < 1e-15 * (size + 10):
                break
            if attempt % 10 == 0:  # too narrow a block: search again with a wider one
                width = min(size, 2 * width)
                block = rng.standard_normal((size, width))
        if inside.sum() != number or error > 1e-12:
            raise ArithmeticError(f"{number} eigenvalues lie between {low * scale} and {high * scale}, {inside.sum()} were found "
                                  f"with an error of {error * scale}")
        vectors.append(block[:, inside])
    if not vectors:
        return np.zeros(0), np.zeros((size, 0))
    values, together = rayleigh_ritz(matrix, np.hstack(vectors))  # also makes neighbours from two ranges orthogonal
    return values[:wanted] * scale, together[:, :wanted]
