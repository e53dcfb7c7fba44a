"""Singular values and right singular vectors of a small square matrix.

The matrix is made bidiagonal by Householder reflections. The differential
quotient-difference algorithm with shifts (dqds) finds the values to high relative
accuracy, small ones included, and a twisted factorisation at each value gives its
vector without iteration.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
TINY = float(np.finfo(float).tiny)


def reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector u with (1 - 2 u u') x along the first axis; zero if x is there already."""
    u = x.copy()
    if not np.any(u[1:]):
        return np.zeros_like(u)
    u[0] += np.copysign(np.linalg.norm(u), u[0])
    return u / np.linalg.norm(u)


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of the bidiagonal matrix U' a V."""
    a, d = np.array(a, float), len(a)
    v = np.eye(d)
    for k in range(d):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < d - 2:
            u = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One transform of the squares q and e; also the smallest remainder, negative if the shift was too large."""
    new_q, new_e, rest = [], [], q[0] - shift
    least = rest
    for i in range(len(e)):
        new_q.append(max(rest + e[i], TINY))
        ratio = q[i + 1] / new_q[i]
        new_e.append(e[i] * ratio)
        rest = rest * ratio - shift
        least = min(least, rest)
        if least < 0:
            break
    return [*new_q, rest], new_e, least


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    found, blocks = [], [([x * x for x in diagonal.tolist()], [x * x for x in upper.tolist()], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        least = 0.0
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * EPS * (moved + q[i]) or e[i] <= TINY), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], moved))
                q, e, least = q[cut + 1 :], e[cut + 1 :], 0.0
                continue
            if q[0] < q[-1]:
                # The same values, read from the other end: small ones leave at the end.
                q, e = flipped(q, e)
            # Remainders are never below the smallest value, and near it soon; a shift beyond it is taken back.
            shift = least * (1 - 1e-3) if least > EPS * (moved + min(q)) else 0.0
            new = qd_step(q, e, shift)
            while new[2] < 0:
                shift = shift / 4 if shift > EPS * moved else 0.0
                new = qd_step(q, e, shift)
                if not shift:
                    break
            (q, e, least), moved = new, moved + shift
        found += [max(moved + x, 0.0) for x in q]
    return np.sort(found)[::-1]


def flipped(q: list[float], e: list[float]) -> tuple[list[float], list[float]]:
    """Squares of the bidiagonal matrix that is the given one with rows and columns reversed and transposed."""
    return q[::-1], e[::-1]


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, value: float) -> list[np.ndarray]:
    """Candidates for the eigenvector of B'B at ``value``, the best first; B has the given diagonals.

    B'B - value is factorised from the top and from the bottom. Where both meet with
    the smallest remainder, the vector follows from products alone.
    """
    d = len(diagonal)
    q = np.maximum(diagonal * diagonal, TINY)
    low = upper * np.where(diagonal[:-1] == 0, np.sqrt(TINY), diagonal[:-1]) / q[:-1]
    least = 1e-250 * float(q.max())
    safe = lambda x: x if abs(x) > least else least
    top, down = np.zeros(d), np.zeros(d - 1)
    top[0] = -value
    for i in range(d - 1):
        down[i] = q[i] * low[i] / safe(top[i] + q[i])
        top[i + 1] = down[i] * low[i] * top[i] - value
    bottom, up = np.zeros(d), np.zeros(d - 1)
    bottom[-1] = safe(q[-1] - value)
    for i in range(d - 2, -1, -1):
        ratio = q[i] / safe(q[i] * low[i] ** 2 + bottom[i + 1])
        up[i] = low[i] * ratio
        bottom[i] = safe(bottom[i + 1] * ratio - value)
    found = []
    for k in np.argsort(np.abs(top + bottom + value), kind="stable"):
        z = np.zeros(d)
        z[k] = 1
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, d - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.abs(z).max()
        found.append(z / np.linalg.norm(z))
    return found


def largest(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Squares of the ``count`` largest singular values of ``a``, their right vectors as columns, and the sum of all squares."""
    diagonal, upper, v = bidiagonal(a)
    squares = squared_values(diagonal, upper)
    vectors: list[np.ndarray] = []
    for value in squares[:count]:
        for z in twisted_vectors(diagonal, upper, value):
            # Vectors of nearly equal values may lean towards each other; those of one value need another twist.
            for _ in range(2):
                for other in vectors:
                    z = z - (other @ z) * other
            if np.linalg.norm(z) > 0.01:
                vectors.append(z / np.linalg.norm(z))
                break
    return squares[: len(vectors)], v @ np.array(vectors).reshape(-1, len(a)).T, float(squares.sum())
