"""Largest singular value and direction of a small dense matrix, by way of its bidiagonal form.

Householder reflections make the matrix upper bidiagonal. The squares of its entries give the
singular values by quotient-difference steps with shifts (dqds), and a twisted factorisation at a
found value gives the direction. One direction is found at a time, on what the earlier ones leave, so
directions stay orthogonal also where singular values are equal.
"""

from __future__ import annotations

import numpy as np

# On squares: entries this small against their neighbours change no singular value in double precision.
NEGLIGIBLE = (100 * np.finfo(float).eps) ** 2
SMALLEST_PIVOT = 1e-150


def _mirror(x: np.ndarray) -> np.ndarray:
    """The unit vector v whose reflection 1 - 2vv' turns x into a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right transformation V of the bidiagonal B, with matrix = U B V'.

    The matrix has at least as many rows as columns.
    """
    m, n = matrix.copy(), matrix.shape[1]
    right = np.eye(n)
    for k in range(n):
        v = _mirror(m[k:, k])
        m[k:, k:] -= 2 * np.outer(v, v @ m[k:, k:])
        if k < n - 2:
            v = _mirror(m[k, k + 1:])
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diagonal(m).copy(), np.diagonal(m, 1)[:n - 1].copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One quotient-difference step; None if the shift is above the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        pivot = d + e[i]
        ratio = q[i + 1] / pivot
        new_q.append(pivot)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of all singular values of a bidiagonal matrix, largest first."""
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            if not e:
                found.append(moved + q[0])
                break
            cut = next((i for i in range(len(e)) if e[i] <= NEGLIGIBLE * (moved + min(q[i], q[i + 1]))
                        or e[i] < np.finfo(float).tiny), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[0] < q[-1]:  # values come out smallest first, at the end
                q, e = q[::-1], e[::-1]
            # the smaller value of the last two rows is never below the smallest of all
            a, b = q[-2] + (e[-2] if len(e) > 1 else 0), q[-1] + e[-1]
            least = max(0.0, (a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(q[-2] * e[-1])))
            for shift in (least * (1 - 1e-12), least * 0.9, least * 0.5, 0.0):
                if (after := _step(q, e, float(shift))) is not None:
                    q, e = after
                    moved += float(shift)
                    break
    return np.sort(found)[::-1]


def direction(diagonal: np.ndarray, upper: np.ndarray, square: float) -> np.ndarray:
    """Unit right singular vector of a bidiagonal matrix B for the squared singular value `square`.

    B'B - square is factorised from the top and from the bottom. The two meet where the remaining
    pivot is smallest, and the vector follows from there in both directions.
    """
    n, q, e = len(diagonal), diagonal**2, upper**2
    beside = diagonal[:-1] * upper

    def pivot(x: float) -> float:
        return x if abs(x) > SMALLEST_PIVOT else -SMALLEST_PIVOT

    top, s = np.empty(n), np.empty(n)
    s[0] = -square
    for i in range(n - 1):
        top[i] = pivot(s[i] + q[i])
        s[i + 1] = s[i] * (e[i] / top[i]) - square
    bottom, p = np.empty(n), np.empty(n)
    p[-1] = q[-1] - square
    for i in range(n - 2, -1, -1):
        bottom[i + 1] = pivot(e[i] + p[i + 1])
        p[i] = p[i + 1] * (q[i] / bottom[i + 1]) - square
    meet = int(np.argmin(np.abs(s + p + square)))
    out = np.zeros(n)
    out[meet] = 1
    for i in range(meet - 1, -1, -1):
        out[i] = -beside[i] / top[i] * out[i + 1]
    for i in range(meet, n - 1):
        out[i + 1] = -beside[i] / bottom[i + 1] * out[i]
    return out / np.linalg.norm(out)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the largest singular values, falling, and their unit right directions as columns.

    Gives `count` of them, or as many as the matrix has columns.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    rest, basis = matrix / scale, np.eye(matrix.shape[1])
    squares, directions = [], []
    while len(squares) < count and rest.shape[1]:
        diagonal, upper, right = bidiagonal(rest)
        squares.append(squared_singular_values(diagonal, upper)[0])
        found = right @ direction(diagonal, upper, squares[-1])
        directions.append(basis @ found)
        v = _mirror(found)
        beside = (np.eye(len(v)) - 2 * np.outer(v, v))[:, 1:]
        rest, basis = rest @ beside, basis @ beside
    return np.array(squares) * scale**2, np.array(directions).reshape(len(squares), matrix.shape[1]).T
