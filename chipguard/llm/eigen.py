"""Leading eigenpairs of a symmetric matrix that is only known by its products (Jacobi-Davidson).

The wanted vectors are sought in a small subspace (Rayleigh-Ritz). What each
still lacks solves the correction equation: the matrix less the found value,
restricted to directions outside the found vectors. A few steps of MINRES give
an approximate solution, which widens the subspace. Every step multiplies all
open vectors at once, as one product may be a pass over a large table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, b: np.ndarray, steps: int) -> np.ndarray:
    """For each column of `b`, the x of least residual |product(x) - b| in the Krylov space of `steps` products."""
    x, before, old, older = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    beta = np.linalg.norm(b, axis=0)
    v, left = b / np.maximum(beta, 1e-300), beta.copy()
    cos, cos_old, sin, sin_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        after = product(v)
        alpha = (v * after).sum(0)
        after -= alpha * v + beta * before
        gamma = np.linalg.norm(after, axis=0)
        # The next column of the tridiagonal matrix, turned by the last two rotations.
        diagonal = cos * alpha - cos_old * sin * beta
        above, far = sin * alpha + cos_old * cos * beta, sin_old * beta
        length = np.maximum(np.hypot(diagonal, gamma), 1e-300)
        direction = (v - far * older - above * old) / length
        cos_old, sin_old, cos, sin = cos, sin, diagonal / length, gamma / length
        x += cos * left * direction
        left = -sin * left
        older, old, before, v, beta = old, direction, v, after / np.maximum(gamma, 1e-300), gamma
    return x


def outside(vectors: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """The part of each column that is orthogonal to all (orthonormal) bases."""
    for _ in range(2):
        for b in bases:
            vectors = vectors - b @ (b.T @ vectors)
    return vectors


def leading_eigenpairs(product: Product, size: int, wanted: int, steps: int = 5, precision: float = 32 * np.finfo(float).eps,
                       turns: int = 200, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` greatest eigenvalues, falling, and their unit vectors as columns.

    A pair is locked once its residual is below `precision` times the greatest value, and later
    vectors stay orthogonal to it. The search ends when all are locked. It fails after `turns`
    widenings, which a symmetric product never needs.
    """
    wanted = min(wanted, size)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, min(size, wanted + 4))))[0]
    image = product(basis)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    for _ in range(turns):
        inner = basis.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        missing = wanted - len(values)
        residual = outside(image[:, :missing] - basis[:, :missing] * ritz[:missing], vectors)
        greatest = max(np.abs(ritz).max(), *np.abs(values), 1e-300)
        # A subspace that spans everything can't be widened: only rounding is left.
        whole = basis.shape[1] + len(values) == size
        done = int(np.cumprod((np.linalg.norm(residual, axis=0) <= precision * greatest) | whole).sum())
        values, vectors = np.append(values, ritz[:done]), np.hstack([vectors, basis[:, :done]])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], vectors[:, order]
        basis, image, ritz, residual = basis[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        if basis.shape[1] > 4 * wanted:
            basis, image = basis[:, :2 * wanted], image[:, :2 * wanted]
        near, shift = basis[:, :residual.shape[1]], ritz[:residual.shape[1]]

        def corrected(t: np.ndarray) -> np.ndarray:
            t = outside(t, vectors, near)
            return outside(product(t) - t * shift, vectors, near)

        wider = outside(minres(corrected, -outside(residual, near), steps), vectors, basis)
        left, weight, _ = np.linalg.svd(wider / np.maximum(np.linalg.norm(wider, axis=0), 1e-300), full_matrices=False)
        room = size - len(values) - basis.shape[1]
        fresh = np.linalg.qr(outside(left[:, weight > 1e-8][:, :room], vectors, basis))[0]
        basis, image = np.hstack([basis, fresh]), np.hstack([image, product(fresh)])
    raise ArithmeticError(f"{wanted - len(values)} eigenpairs did not settle; is the product symmetric?")
