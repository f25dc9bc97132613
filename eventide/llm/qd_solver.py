"""Eigenvectors of a covariance from the triangular factor of its centred rows.

Products of rows are never formed, so small directions keep their digits: the triangle is reduced to two
diagonals by Householder reflections, their singular values come from differential quotient-difference
sweeps (dqds), and the directions from twisted factorisations.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Values closer than this share of the larger are solved as one group, whose directions are kept apart.
CLOSE = 1e-3


def triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of ``rows``, with as many rows as columns."""
    width = rows.shape[1]
    return np.linalg.qr(np.vstack([rows, np.zeros((max(width - len(rows), 0), width))]), mode="r")


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection moves ``x`` onto its first axis; zeros where ``x`` lies on it."""
    v = x.copy()
    if not np.any(v[1:]):
        return np.zeros_like(v)
    v /= np.abs(v).max()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor of ``square = U B V'``."""
    a, size = square.astype(float), len(square)
    right = np.eye(size)
    for k in range(size):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            w = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One differential sweep with a shift, and the least pivot; it is negative if the shift was too large."""
    d, least, new_q, new_e = q[0] - shift, q[0] - shift, [], []
    for k in range(len(q) - 1):
        total = d + e[k]
        ratio = q[k + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift if total else q[k + 1] - shift
        least = min(least, d)
    return [*new_q, d], new_e, least


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first, each to high relative accuracy."""
    q, e = (diagonal ** 2).tolist(), (upper ** 2).tolist()
    found, parts = [], [(q, e, 0.0)]
    while parts:
        q, e, sum_of_shifts = parts.pop()
        while len(q) > 1:
            split = next((k for k in reversed(range(len(e))) if e[k] <= EPS ** 2 * (sum_of_shifts + min(q[k], q[k + 1]))
                          or e[k] <= EPS ** 2 * sum_of_shifts), None)
            if split is not None:
                parts.append((q[: split + 1], e[:split], sum_of_shifts))
                q, e = q[split + 1:], e[split + 1:]
                continue
            # The least eigenvalue of the last two rows estimates the next value from above.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            root = ((a - b) ** 2 / 4 + c) ** 0.5
            shift = max(0.0, ((a * b - c) / ((a + b) / 2 + root)) if a + b else 0.0)
            while True:
                new_q, new_e, least = _sweep(q, e, shift)
                if least >= 0 or shift == 0:
                    break
                shift = shift / 4 if shift > EPS * (sum_of_shifts + min(q)) else 0.0
            q, e, sum_of_shifts = new_q, new_e, sum_of_shifts + shift
        found.append(max(q[0], 0.0) + sum_of_shifts)
    return np.array(sorted(found, reverse=True))


def _twisted_solve(diagonal: np.ndarray, off: np.ndarray, value: float, target: np.ndarray | None) -> np.ndarray:
    """Solve ``(T - value) z = target`` from both ends towards the row where the two factorisations meet best.

    Without a target, the right side is that row's unit vector, which gives the direction itself.
    """
    size, tiny = len(diagonal), EPS * EPS * (np.abs(diagonal).max() + abs(value)) + np.finfo(float).tiny
    away = lambda x: x if abs(x) > tiny else tiny
    down, up = np.empty(size), np.empty(size)
    down[0], up[-1] = away(diagonal[0] - value), away(diagonal[-1] - value)
    for k in range(1, size):
        down[k] = away(diagonal[k] - value - off[k - 1] ** 2 / down[k - 1])
        up[-k - 1] = away(diagonal[-k - 1] - value - off[-k] ** 2 / up[-k])
    pivots = down + up - (diagonal - value)
    twist = int(np.argmin(np.abs(pivots)))
    side = np.zeros(size) if target is None else target.copy()
    if target is None:
        side[twist] = away(pivots[twist])
    for k in range(1, twist + 1):
        side[k] -= off[k - 1] / down[k - 1] * side[k - 1]
    for k in range(size - 2, twist - 1, -1):
        side[k] -= off[k] / up[k + 1] * side[k + 1]
    z = np.empty(size)
    z[twist] = side[twist] / away(pivots[twist])
    for k in range(twist - 1, -1, -1):
        z[k] = (side[k] - off[k] * z[k + 1]) / down[k]
    for k in range(twist + 1, size):
        z[k] = (side[k] - off[k - 1] * z[k - 1]) / up[k]
    return z / np.linalg.norm(z)


def directions(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of ``B'B`` for its ``values`` (largest first), as columns."""
    squares = diagonal ** 2 + np.concatenate([[0.0], upper ** 2])
    products, rng = diagonal[:-1] * upper, np.random.default_rng(0)
    found = np.zeros((len(diagonal), len(values)))
    group = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * values[k - 1]:
            group = k
        z = _twisted_solve(squares, products, value, None)
        if k > group or (k + 1 < len(values) and value - values[k + 1] <= CLOSE * value):
            earlier = found[:, group:k]
            z = z if k == group else rng.standard_normal(len(z))
            for _ in range(4):
                z -= earlier @ (earlier.T @ z)
                z = _twisted_solve(squares, products, value, z / np.linalg.norm(z))
            for _ in range(2):
                z -= earlier @ (earlier.T @ z)
                z /= np.linalg.norm(z)
        found[:, k] = z
    return found


def principal_directions(square: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``square' square`` (all, largest first) and the unit eigenvectors of the first ``most``.

    Directions without any variance beyond rounding get no eigenvector.
    """
    scale = np.abs(square).max(initial=0.0) or 1.0
    diagonal, upper, right = bidiagonal(square / scale)
    values = squared_singular_values(diagonal, upper)
    real = min(most, int(np.sum(values > values[0] * (len(values) * EPS) ** 2))) if values[0] else 0
    return values * scale ** 2, right @ directions(diagonal, upper, values[:real])
