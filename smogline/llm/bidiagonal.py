"""Singular values and right singular vectors of a small square matrix.

The matrix is made bidiagonal by Householder reflections. The differential
quotient-difference algorithm with shifts (dqds) then finds the squared
singular values to high relative accuracy, and each vector comes from a
twisted factorisation, joined where the matrix is closest to singular.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v for which x - 2 v (v . x) has only its first component."""
    v = x.copy()
    size = np.linalg.norm(x)
    v[0] += size if x[0] >= 0 else -size
    length = np.linalg.norm(v)
    return v / length if length > 0 else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, for matrix = U B V^T with orthogonal U and V."""
    work, n = matrix.astype(np.float64).copy(), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k < n - 1:
            v = _reflector(work[k, k + 1:])
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first, by dqds."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if scale == 0:
        return np.zeros(len(diagonal))
    # A zero on the diagonal would end the recurrence; this stands for zero at double precision.
    q = [max(x, 1e-60) for x in ((diagonal / scale) ** 2).tolist()]
    e = ((upper / scale) ** 2).tolist()
    found, shifted = [], 0.0
    while q:
        last = len(q) - 1
        if last == 0 or e[-1] <= _EPS ** 2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            if last:
                e.pop()
            continue
        # The smaller eigenvalue of the last two rows estimates the least one; a shift beyond it shows up as a negative pivot.
        a, b, c = q[-2] + e[-1], q[-1], e[-1] * q[-1]
        half = (a - b) / 2
        shift = max(0.0, b - c / (abs(half) + np.sqrt(half * half + c)) if half >= 0 else (a + b) / 2 - np.sqrt(half * half + c))
        while (step := _qd_step(q, e, shift)) is None:
            shift = shift / 4 if shift > 1e-30 else 0.0
        q, e = step
        shifted += shift
    return np.sort(np.array(found))[::-1] * scale ** 2


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential step; None if the shift exceeds the least squared singular value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, x in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + x)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] > 0 else 1.0
        new_e.append(x * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def _twisted(q: np.ndarray, ratio: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B^T B - value from the top and from the bottom, and the pivot where they would be joined.

    B^T B is L D L^T with D = `q` and the lower diagonal `ratio` of L.
    """
    n, tiny = len(q), _EPS * _EPS * max(q.max(), value)
    whole = lambda x: x if abs(x) > tiny else tiny
    down, up, gamma = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n)
    s, tops = -value, np.zeros(n)
    for i in range(n):
        tops[i] = s
        if i < n - 1:
            pivot = whole(s + q[i])
            down[i] = q[i] * ratio[i] / pivot
            s = down[i] * ratio[i] * s - value
    p = q[-1] - value
    gamma[-1] = tops[-1] + q[-1]
    for i in range(n - 2, -1, -1):
        share = q[i] / whole(q[i] * ratio[i] ** 2 + p) if ratio[i] else 0.0
        up[i] = share * ratio[i]
        p = (p * share if ratio[i] else q[i]) - value
        gamma[i] = tops[i] + p + value
    return down, up, gamma


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B^T B (as columns) for its leading eigenvalues `values`.

    Where values are equal or nearly so, one factorisation gives several
    vectors, depending on where it is joined. Of these, the part that is not
    spanned by the vectors found before is taken where it fits best.
    """
    n, scale = len(diagonal), max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    found = np.zeros((n, 0))
    if scale == 0:
        return found
    diagonal = np.where(np.abs(diagonal) > 1e-30 * scale, diagonal, 1e-30 * scale)
    q, ratio = diagonal ** 2, np.where(np.abs(upper) > n * _EPS * scale, upper, 0.0) / diagonal[:-1]
    for value in values:
        down, up, gamma = _twisted(q, ratio, value)
        best, least = None, np.inf
        for k in np.argsort(np.abs(gamma), kind="stable"):
            z = np.zeros(n)
            z[k] = 1.0
            for i in range(k - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(k, n - 1):
                z[i + 1] = -up[i] * z[i]
            left = z - found @ (found.T @ z)
            size, rounding = np.linalg.norm(left), _EPS * q.max() * np.linalg.norm(z)
            if size > 0 and (error := (abs(gamma[k]) + rounding) / size) < least:
                best, least = left / size, error
            if least <= n * _EPS * q.max():
                break
        best = best - found @ (found.T @ best)
        found = np.column_stack([found, best / np.linalg.norm(best)])
    return found


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values and right singular vectors (columns) of up to `most` components.

    Components that are zero at double precision are left out. Of both signs
    of a vector, the one with a positive largest component is given.
    """
    diagonal, upper, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, upper)
    values = values[:most][values[:most] > values.max(initial=0) * (len(matrix) * _EPS) ** 2 * 100]
    vectors = right @ right_vectors(diagonal, upper, values)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]) if len(values) else 1
    return values, vectors * signs
