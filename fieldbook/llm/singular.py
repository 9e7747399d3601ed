"""Singular values and right singular vectors of a small matrix by differential quotient differences.

Householder reflections make the matrix bidiagonal, the dqds iteration finds
its singular values to high relative accuracy, and each vector comes from a
factorisation that is twisted where the vector is largest.
"""

from __future__ import annotations

import numpy as np

#: Relative distance below which singular values count as one and get a common basis.
CLOSE = 1e-9


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v for which x - 2 v (v . x) has zeros behind its first entry; zeros if x has them already."""
    v = x.copy()
    if not np.any(x[1:]):
        return np.zeros_like(x)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / np.linalg.norm(v)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of a square ``matrix`` = U B V'."""
    a, n = matrix.astype(np.float64).copy(), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), right


def _transformed(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds step, with the smallest value it met; None if the shift was too large."""
    d = least = q[0] - shift
    new_q, new_e = [], []
    for k, off in enumerate(e):
        top = d + off
        if d < 0 or top <= 0:
            return None
        ratio = q[k + 1] / top
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, falling."""
    # A zero on the diagonal would stop the iteration; this much is far below rounding.
    floor = max(float(np.max(diagonal**2, initial=0)), float(np.max(upper**2, initial=0)), 1e-200) * 1e-40
    waiting = [(np.maximum(diagonal**2, floor).tolist(), (upper**2).tolist(), 0.0)]
    found: list[float] = []
    while waiting:
        q, e, taken = waiting.pop()
        least = 0.0
        while len(q) > 1:
            small = [k for k, off in enumerate(e) if off <= 1e-32 * (q[k] + q[k + 1]) or off <= 1e-17 * taken]
            if small:  # the matrix falls into two at a negligible entry
                k = small[-1]
                waiting.append((q[: k + 1], e[:k], taken))
                q, e, least = q[k + 1 :], e[k + 1 :], 0.0
                continue
            if q[0] < q[-1]:  # small values are found soonest at the end
                q, e, least = q[::-1], e[::-1], 0.0
            shift = 0.75 * least
            while (step := _transformed(q, e, shift)) is None:
                shift = shift / 4 if shift > 1e-12 * least else 0.0
            q, e, least = step
            taken += shift
        found.append(q[0] + taken)
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B for the given eigenvalues, as columns."""
    n, tiny = len(diagonal), np.finfo(float).tiny ** 0.5
    d = np.maximum(diagonal**2, tiny)
    low = upper * np.where(diagonal[:-1] == 0, 1 / tiny, 1 / np.where(diagonal[:-1] == 0, 1, diagonal[:-1]))

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) < tiny, tiny, x)

    down, up = np.zeros((n, len(squares))), np.zeros((n, len(squares)))
    forward, back = np.zeros((n, len(squares))), np.zeros((n, len(squares)))
    down[0], up[-1] = -squares, d[-1] - squares
    for i in range(n - 1):  # from the top
        forward[i] = d[i] * low[i] / safe(down[i] + d[i])
        down[i + 1] = forward[i] * low[i] * down[i] - squares
    for i in range(n - 2, -1, -1):  # and from the bottom
        ratio = d[i] / safe(d[i] * low[i] ** 2 + up[i + 1])
        back[i] = low[i] * ratio
        up[i] = up[i + 1] * ratio - squares
    twist = np.abs(down + up + squares).argmin(axis=0)
    z = np.zeros((n, len(squares)))
    z[twist, np.arange(len(squares))] = 1
    for i in range(n - 2, -1, -1):
        z[i] = np.where(i < twist, -forward[i] * z[i + 1], z[i])
    for i in range(n - 1):
        z[i + 1] = np.where(i >= twist, -back[i] * z[i], z[i + 1])
    return z / np.linalg.norm(z, axis=0)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, falling, and the first ``count`` right singular vectors as columns."""
    diagonal, upper, right = bidiagonal(matrix)
    squares = squared_values(diagonal, upper)
    z = _twisted(diagonal, upper, squares[:count])
    if not np.all(np.isfinite(z)):
        z = np.nan_to_num(z)
    # Values that can't be told apart share a plane, in which any basis at right angles will do.
    band = np.diag(diagonal) + np.diag(upper, 1)
    gram = band.T @ band
    start = 0
    for end in range(1, z.shape[1] + 1):
        if end < z.shape[1] and squares[end - 1] - squares[end] <= CLOSE * squares[end - 1]:
            continue
        if end - start > 1:
            plane = np.random.default_rng(start).standard_normal((len(z), end - start))
            moved = gram - np.eye(len(z)) * (squares[start:end].mean() + 1e-13 * squares[0])
            for _ in range(4):
                plane -= z[:, :start] @ (z[:, :start].T @ plane)
                plane = np.linalg.qr(np.linalg.lstsq(moved, plane, rcond=None)[0])[0]
            z[:, start:end] = plane
        start = end
    return squares, right @ z
