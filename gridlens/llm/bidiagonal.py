"""Singular values and right singular vectors of a small triangular factor.

Householder reflections make the matrix bidiagonal, the dqds recurrence finds its
singular values, and twisted factorisations give the vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection maps ``x`` onto its first axis; zero if ``x`` lies there."""
    v = x.copy()
    rest = np.linalg.norm(x[1:])
    if rest == 0:
        return np.zeros_like(x)
    v[0] += np.copysign(np.hypot(x[0], rest), x[0])
    return v / np.linalg.norm(v)


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V, where ``r`` is U B V^T."""
    b, n = r.astype(float), r.shape[1]
    v = np.eye(n)
    for i in range(n):
        h = _reflector(b[i:, i])
        b[i:, i:] -= 2 * np.outer(h, h @ b[i:, i:])
        if i < n - 2:
            h = _reflector(b[i, i + 1:])
            b[i:, i + 1:] -= 2 * np.outer(b[i:, i + 1:] @ h, h)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ h, h)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One transform of the qd array, and its least intermediate value; None if ``shift`` was too large."""
    d = q[0] - shift
    least, new_q, new_e = d, [], []
    for i in range(len(e)):
        if d < 0:
            return None
        total = d + e[i]
        ratio = q[i + 1] / total if total else 1.0
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else (new_q + [d], new_e, least)


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal matrix (``a``, ``b``), falling."""
    found: list[float] = []
    floor = EPS ** 2 * float(np.sum(a ** 2) + np.sum(b ** 2))
    parts = [(list(map(float, a ** 2)), list(map(float, b ** 2)), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        guess = 0.0
        while q:
            if len(q) == 1:
                found.append(q[0] + moved)
                break
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= max(floor, EPS ** 2 * (moved + q[i + 1]))), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], moved))
                q, e, guess = q[cut + 1:], e[cut + 1:], 0.0
                continue
            step = _dqds(q, e, guess)
            while step is None:
                guess = guess / 4 if guess > floor else 0.0
                step = _dqds(q, e, guess)
            moved += guess
            q, e, least = step
            # The last 2 x 2 block of the array tells where the least value lies.
            mean, gap = (q[-2] + e[-1] + q[-1]) / 2, (q[-2] + e[-1] - q[-1]) / 2
            low = q[-2] * q[-1] / (mean + np.hypot(gap, np.sqrt(q[-1] * e[-1])) or 1.0)
            guess = min(low, max(least, 0.0)) * (1 - 1e-3 if e[-1] > 1e-3 * q[-1] else 1 - 1e-9)
    return np.sort(np.array(found))[::-1]


def _twisted(diag: np.ndarray, off: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers of the factorisations from above and below of T - ``value``, and every twist's pivot."""
    n, tiny = len(diag), EPS ** 2 * float(np.abs(diag).max()) or 1.0
    down, up = np.zeros(n), np.zeros(n)
    down[0], up[-1] = diag[0] - value, diag[-1] - value
    lower, upper = np.zeros(n), np.zeros(n)
    for i in range(n - 1):
        lower[i] = off[i] / (down[i] or tiny)
        down[i + 1] = diag[i + 1] - value - off[i] * lower[i]
        j = n - 1 - i
        upper[j] = off[j - 1] / (up[j] or tiny)
        up[j - 1] = diag[j - 1] - value - off[j - 1] * upper[j]
    return lower, upper, down + up - (diag - value)


def _vector(lower: np.ndarray, upper: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(lower))
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(twist + 1, len(z)):
        z[i] = -upper[i] * z[i - 1]
    return z / np.linalg.norm(z)


def right_vectors(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``r``, falling, and the right vectors of the first ``count`` as columns.

    Every vector comes from the twist with the least pivot and is made orthogonal to
    the earlier ones. Where values almost coincide, that may leave nothing of it;
    then the next twist is taken.
    """
    a, b, v = bidiagonalise(r)
    values = squared_singular_values(a, b)
    diag, off = a ** 2, a[:-1] * b
    diag[1:] += b ** 2
    basis = np.zeros((len(diag), 0))
    for value in values[:count]:
        lower, upper, pivots = _twisted(diag, off, value)
        for twist in np.argsort(np.abs(pivots), kind="stable"):
            z = _vector(lower, upper, int(twist))
            for _ in range(2):
                z = z - basis @ (basis.T @ z)
            if (left := np.linalg.norm(z)) > 1e-3:
                basis = np.column_stack([basis, z / left])
                break
    return values, v @ basis
