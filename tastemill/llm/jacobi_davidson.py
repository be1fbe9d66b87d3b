"""Matrix-free solver for the largest eigenpairs of a symmetric matrix, using only matrix-vector products.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). All unconverged pairs are updated
together, because a product costs one pass over the data regardless of the number of vectors.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Multiplies the matrix by each column of its argument.
LinearOperator = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(np.float64).eps
# Extra pairs refined alongside the requested ones, so that the last requested pair is not mistaken for the next.
_GUARD_VECTORS = 4
_BLOCKS_BEFORE_RESTART = 6
_BLOCKS_AFTER_RESTART = 3
_MAX_INNER_STEPS = 12
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, their unit eigenvectors as columns, and each pair's residual norm."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.divide(
        numerators, denominators, out=np.zeros_like(numerators), where=denominators != 0
    )


def minres(
    matmul: LinearOperator, rhs: np.ndarray, rtol: float, max_steps: int
) -> np.ndarray:
    """Solve one symmetric, possibly indefinite, system per column with MINRES (Paige and Saunders, 1975).

    `matmul` may apply a different matrix to each column. Stops once every relative residual is at most `rtol`.
    """
    rhs_norm = np.linalg.norm(rhs, axis=0)
    solution, prev_lanczos, direction, prev_direction = (
        np.zeros_like(rhs) for _ in range(4)
    )
    lanczos = _safe_divide(rhs, rhs_norm)
    residual_norm = rhs_norm
    beta, sine, delta_bar, epsilon = (np.zeros_like(rhs_norm) for _ in range(4))
    cosine = -np.ones_like(rhs_norm)
    for _ in range(max_steps):
        if (residual_norm <= rtol * rhs_norm).all():
            break
        next_lanczos = matmul(lanczos) - beta * prev_lanczos
        alpha = np.einsum("ij,ij->j", lanczos, next_lanczos)
        next_lanczos -= alpha * lanczos
        beta = np.linalg.norm(next_lanczos, axis=0)
        # Givens rotations keep the tridiagonal Lanczos matrix in triangular form.
        delta = cosine * delta_bar + sine * alpha
        gamma_bar = sine * delta_bar - cosine * alpha
        gamma = np.hypot(gamma_bar, beta)
        prev_direction, direction = direction, _safe_divide(
            lanczos - epsilon * prev_direction - delta * direction, gamma
        )
        epsilon, delta_bar = sine * beta, -cosine * beta
        cosine = _safe_divide(gamma_bar, gamma)
        sine = _safe_divide(beta, gamma)
        solution += cosine * residual_norm * direction
        residual_norm = sine * residual_norm
        prev_lanczos = lanczos
        lanczos = _safe_divide(next_lanczos, beta)
    return solution


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _orthonormalise_against(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthonormalise `vectors` against an orthonormal `basis`. The second pass removes rounding errors."""
    vectors = _safe_divide(vectors, np.linalg.norm(vectors, axis=0))
    for threshold in (1e-8, 0.5):
        directions, singular_values, _ = np.linalg.svd(
            _project_out(basis, vectors), full_matrices=False
        )
        vectors = directions[:, singular_values > threshold]
    return vectors


class _SearchSpace:
    """Orthonormal Ritz `vectors` sorted by descending `values` and orthogonal to the `locked` eigenvectors.

    `images` caches the product of the matrix with `vectors`.
    """

    def __init__(self, matmul: LinearOperator, dimension: int):
        self._product = matmul
        self.locked = self.vectors = self.images = np.empty((dimension, 0))
        self.values = np.empty(0)

    def extend(self, vectors: np.ndarray) -> None:
        """Expand the search space with `vectors` and recompute the Ritz pairs (Rayleigh-Ritz)."""
        new = _orthonormalise_against(np.hstack([self.locked, self.vectors]), vectors)
        if new.size:
            self.vectors, self.images = np.hstack([self.vectors, new]), np.hstack(
                [self.images, self._product(new)]
            )
        projected = self.vectors.T @ self.images
        values, rotation = np.linalg.eigh((projected + projected.T) / 2)
        self.values, rotation = values[::-1], rotation[:, ::-1]
        self.vectors, self.images = self.vectors @ rotation, self.images @ rotation

    def restart(self, vectors: np.ndarray) -> None:
        """Restart from `vectors`, recomputing their matrix products to discard accumulated rounding errors."""
        self.vectors, self.images = self.vectors[:, :0], self.images[:, :0]
        self.extend(vectors)

    def residuals(self, count: int) -> np.ndarray:
        return _project_out(
            self.locked, (self.images - self.vectors * self.values)[:, :count]
        )

    def lock(self, count: int) -> None:
        """Lock (deflate) the leading `count` vectors. All later vectors are kept orthogonal to them."""
        self.locked = np.hstack([self.locked, self.vectors[:, :count]])
        self.values, self.vectors, self.images = (
            self.values[count:],
            self.vectors[:, count:],
            self.images[:, count:],
        )

    def corrections(self, count: int, iteration: int) -> np.ndarray:
        """Solve the correction equation (I - QQ')(A - value I)(I - QQ') t = -residual for the leading pairs.

        Q holds the leading and locked vectors. Early Ritz values are poor shifts, so the tolerance starts loose and
        tightens with each iteration.
        """
        basis = np.hstack([self.locked, self.vectors[:, :count]])
        shifts = self.values[:count]

        def projected_matmul(vectors: np.ndarray) -> np.ndarray:
            vectors = _project_out(basis, vectors)
            return _project_out(basis, self._product(vectors) - shifts * vectors)

        rhs = -_project_out(basis, self.residuals(count))
        return minres(
            projected_matmul,
            rhs,
            0.5**iteration / 5,
            min(1 + iteration, _MAX_INNER_STEPS),
        )


def largest_eigenpairs(
    matmul: LinearOperator, dimension: int, count: int, seed: int = 0
) -> Eigenpairs:
    """Return the `count` largest eigenpairs of a positive semidefinite matrix, or all of them if it has fewer.

    A pair is locked once its residual is within the rounding error of a matrix product. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace. The returned residuals are recomputed from a final product.
    """
    count = min(count, dimension)
    space = _SearchSpace(matmul, dimension)
    block_size = count + _GUARD_VECTORS
    space.extend(np.random.default_rng(seed).standard_normal((dimension, block_size)))
    norm = 0.0
    for iteration in range(1, _MAX_ITERATIONS):
        norm = max(norm, space.values[0])
        residual_norms = np.linalg.norm(
            space.residuals(count - space.locked.shape[1]), axis=0
        )
        space.lock(
            int(
                np.cumprod(
                    residual_norms <= 8 * np.sqrt(dimension) * _EPSILON * norm
                ).sum()
            )
        )
        if not (n_unconverged := count - space.locked.shape[1]):
            final = _SearchSpace(matmul, dimension)
            final.extend(space.locked)
            return Eigenpairs(
                final.values,
                final.vectors,
                np.linalg.norm(final.residuals(count), axis=0),
            )
        corrections = space.corrections(n_unconverged + _GUARD_VECTORS, iteration)
        if len(space.values) >= min(
            _BLOCKS_BEFORE_RESTART * block_size, dimension - space.locked.shape[1]
        ):
            space.restart(
                np.hstack(
                    [
                        space.vectors[:, : _BLOCKS_AFTER_RESTART * block_size],
                        corrections,
                    ]
                )
            )
        else:
            space.extend(corrections)
    raise ArithmeticError(
        f"{n_unconverged} of {count} eigenpairs did not converge in {_MAX_ITERATIONS} iterations"
    )
