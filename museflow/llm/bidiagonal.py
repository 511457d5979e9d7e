"""Singular values and right singular vectors of a small matrix through its bidiagonal form.

Householder reflections make the matrix bidiagonal, the dqds recurrence finds
the squares of its singular values to high relative accuracy, and twisted
factorisations give the vector of each value without iterating.
"""

import numpy as np

EPS = float(np.finfo(np.float64).eps)
# Values closer than this, relative to their size, get vectors made orthogonal to each other explicitly.
CLUSTER_GAP = 1e-6


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float, float]:
    """(v, beta, a) with (I - beta v v') x = (a, 0, ..., 0)."""
    v = x.astype(np.float64).copy()
    length = float(np.sqrt(v @ v))
    if length == 0 or not v[1:].any():
        return v, 0.0, float(v[0])
    a = -length if v[0] > 0 else length
    v[0] -= a
    return v, 2.0 / float(v @ v), a


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of square ``r`` = U B V'."""
    m = r.astype(np.float64).copy()
    n = len(m)
    right = np.eye(n)
    for k in range(n):
        v, beta, a = _reflector(m[k:, k])
        m[k:, k:] -= beta * np.outer(v, v @ m[k:, k:])
        m[k:, k] = 0
        m[k, k] = a
        if k < n - 2:
            v, beta, a = _reflector(m[k, k + 1:])
            m[k:, k + 1:] -= beta * np.outer(m[k:, k + 1:] @ v, v)
            m[k, k + 1:] = 0
            m[k, k + 1] = a
            right[:, k + 1:] -= beta * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference transform; None if the shift exceeds the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        total = d + e[k]
        ratio = q[k + 1] / total if total > 0 else 0.0
        new_q.append(total)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift if total > 0 else q[k + 1] - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, in rising order (dqds)."""
    found = []
    pending = [([float(a) ** 2 for a in diagonal], [float(b) ** 2 for b in above], 0.0)]
    while pending:
        q, e, moved = pending.pop()
        while q:
            n = len(q)
            if n == 1:
                found.append(moved + q[0])
                break
            if e[-1] <= EPS ** 2 * (moved + q[-1]) or e[-1] < 1e-300:
                found.append(moved + q.pop())
                e.pop()
                continue
            split = next((k for k in range(n - 2) if e[k] <= EPS ** 2 * (moved + min(q[k], q[k + 1])) or e[k] < 1e-300), None)
            if split is not None:
                pending.append((q[:split + 1], e[:split], moved))
                q, e = q[split + 1:], e[split + 1:]
                continue
            # The least eigenvalue of the last two rows bounds the least of all from above; back off where it is too large.
            a, b, c = q[-2], q[-1], e[-1]
            half = (a + b + c) / 2
            shift = a * b / (half + max(half * half - a * b, 0.0) ** 0.5) if half > 0 else 0.0
            for factor in (1 - 1e-9, 0.75, 0.25, 0.0):
                step = _dqds_step(q, e, shift * factor)
                if step is not None:
                    (q, e), moved = step, moved + shift * factor
                    break
    return np.sort(np.array(found))


def _twisted_vector(d: np.ndarray, l: np.ndarray, value: float) -> np.ndarray:
    """Eigenvector of L D L' for ``value``, from the factorisations that start at both ends and meet at the best row."""
    n, tiny = len(d), 1e-280
    down, up = np.empty(n), np.empty(n)
    lower, upper = np.empty(n - 1), np.empty(n - 1)
    s = -value
    for k in range(n - 1):
        down[k] = s
        pivot = s + d[k]
        pivot = pivot if abs(pivot) > tiny else -tiny
        lower[k] = d[k] * l[k] / pivot
        s = lower[k] * l[k] * s - value
    down[n - 1] = s
    p = d[n - 1] - value
    for k in range(n - 2, -1, -1):
        up[k + 1] = p
        pivot = d[k] * l[k] ** 2 + p
        pivot = pivot if abs(pivot) > tiny else -tiny
        upper[k] = l[k] * d[k] / pivot
        p = p * (d[k] / pivot) - value
    up[0] = p
    best = int(np.nanargmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[best] = 1
    for k in range(best - 1, -1, -1):
        z[k] = -lower[k] * z[k + 1]
    for k in range(best, n - 1):
        z[k + 1] = -upper[k] * z[k]
    return z / np.sqrt(z @ z)


def right_singular_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit vectors, one column per squared singular value (in falling order) of the bidiagonal matrix."""
    n = len(diagonal)
    greatest = float(np.abs(diagonal).max(initial=0)) or 1.0
    a = np.where(np.abs(diagonal) > greatest * 1e-30, diagonal, greatest * 1e-30)
    d, l = a ** 2, above / a[:-1]
    tridiagonal = np.diag(diagonal ** 2 + np.append(0, above ** 2)) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
    vectors, first = np.empty((n, len(values))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * values[k - 1]:
            first = k
        z = _twisted_vector(d, l, value)
        near = vectors[:, first:k]
        if first < k or not np.isfinite(z).all():
            # Close values share their directions: iterate, keeping clear of those already taken.
            rng = np.random.default_rng(k)
            shifted = tridiagonal - value * (1 + 64 * EPS) * np.eye(n)  # just beside the value, so it can be solved
            z = rng.standard_normal(n)
            for _ in range(4):
                z = np.linalg.solve(shifted, z)
                for _ in range(2):
                    z -= near @ (near.T @ z)
                    z /= np.sqrt(z @ z)
        vectors[:, k] = z
    return vectors


def right_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of r'r, falling, with their unit eigenvectors as columns.

    Values that are zero to working precision are left out.
    """
    scale = float(np.abs(r).max(initial=0))
    if scale == 0:
        return np.empty(0), np.empty((len(r), 0))
    diagonal, above, right = bidiagonalise(r / scale)
    values = squared_singular_values(diagonal, above)[::-1]
    values = values[values > (len(r) * EPS) ** 2 * values[0]][:count]
    return values * scale ** 2, right @ right_singular_vectors(diagonal, above, values)
