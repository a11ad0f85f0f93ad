"""Estimate location and scatter within one task using the minimum covariance determinant (MCD).

As in Boudt et al. (2020), the covariance is shrunk towards the robust per-dimension scales only as
far as its condition number requires. Most data needs no regularization.
"""

import math
from statistics import NormalDist
from typing import NamedTuple, Self

import numpy as np

MAX_CONDITION_NUMBER = 1000
# Run a few concentration steps from every start, then iterate the best candidates to convergence.
_TRIAL_STEPS = 3
_N_BEST_CANDIDATES = 10


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3


def truncated_variance_ratio(fraction: float, n_dims: int) -> float:
    """Return the variance of a Gaussian's central `fraction`, relative to its full variance."""
    dof = n_dims + 2
    variance = 2 / (9 * dof)
    cube_root = (chi_square_quantile(fraction, n_dims) / dof) ** (1 / 3)
    return NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root) / fraction


def compute_moments(vectors: np.ndarray) -> np.ndarray:
    """Return the moment matrix (count, sums and cross-products) of one or more sets of vectors."""
    augmented = np.insert(vectors, 0, 1, axis=-1)
    return augmented.mT @ augmented


class GaussianEstimate(NamedTuple):
    """The parameters of a multivariate normal distribution, or of a batch of them."""

    center: np.ndarray
    whitening: np.ndarray
    log_determinant: np.ndarray

    @classmethod
    def of_moments(
        cls, moments: np.ndarray, fraction: float, scales: np.ndarray
    ) -> Self:
        """Estimate a distribution from the moments of its central `fraction`."""
        means = moments / moments[..., :1, :1]
        covariance = means[..., 1:, 1:] - means[..., 1:, :1] * means[..., :1, 1:]
        normalizer = np.outer(scales, scales) * truncated_variance_ratio(
            fraction, len(scales)
        )
        variances, axes = np.linalg.eigh(covariance / normalizer)
        ridge = (variances[..., -1:] - MAX_CONDITION_NUMBER * variances[..., :1]) / (
            MAX_CONDITION_NUMBER - 1
        )
        variances = np.maximum(variances + np.maximum(ridge, 0), np.finfo(float).eps)
        whitening = axes.mT / np.sqrt(variances)[..., None] / scales
        return cls(
            means[..., 0, 1:], whitening, np.log(variances * scales**2).sum(axis=-1)
        )

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each vector from each distribution."""
        whitened = (vectors - self.center[..., None, :]) @ self.whitening.mT
        return np.einsum("...i,...i", whitened, whitened)

    def take(self, indices: np.ndarray | int) -> Self:
        """Select estimates from a batch by index."""
        return GaussianEstimate(*(field[indices] for field in self))


class Subset(NamedTuple):
    """The vectors whose squared Mahalanobis distance from `estimate` is within `cut`."""

    estimate: GaussianEstimate
    cut: float
    scales: np.ndarray
    is_masked: bool


def _robust_scales(deviations: np.ndarray) -> np.ndarray:
    """Return the median nonzero deviation of each dimension, or 1 if all are zero."""
    return np.array(
        [np.median(col[col > 0]) if col.any() else 1.0 for col in deviations.T]
    )


def find_min_determinant_subset(
    vectors: np.ndarray, support: float, n_starts: int
) -> Subset:
    """Search from multiple starts for the `support` fraction with the lowest covariance determinant.

    A tight cluster of outliers can have the lowest determinant and so mask itself. It then pulls
    the center outside the median ball, which contains half of the vectors (Olive and Hawkins,
    2010). Such a subset is flagged `is_masked` and ranks below every unmasked one. The median ball
    is also used as one of the starts.
    """
    n, n_dims = vectors.shape
    subset_size = math.ceil(support * n)
    median = np.median(vectors, axis=0)
    vectors = vectors - median
    scales = _robust_scales(np.abs(vectors))
    dist_to_median = np.linalg.norm(vectors / scales, axis=1)

    def fit_nearest(distances: np.ndarray, count: int) -> GaussianEstimate:
        nearest = np.argpartition(distances, count - 1)[:, :count]
        return GaussianEstimate.of_moments(
            compute_moments(vectors[nearest]), support, scales
        )

    def is_masked(estimates: GaussianEstimate) -> np.ndarray:
        return np.linalg.norm(estimates.center / scales, axis=-1) > np.median(
            dist_to_median
        )

    def argsort_estimates(estimates: GaussianEstimate) -> np.ndarray:
        return np.lexsort([estimates.log_determinant, is_masked(estimates)])

    random_starts = fit_nearest(
        np.random.default_rng(0).random((n_starts, n)), min(n_dims + 1, n)
    )
    candidates = fit_nearest(
        np.vstack([dist_to_median, random_starts.squared_distances(vectors)]),
        subset_size,
    )
    for _ in range(_TRIAL_STEPS - 1):
        candidates = fit_nearest(candidates.squared_distances(vectors), subset_size)
    candidates = candidates.take(argsort_estimates(candidates)[:_N_BEST_CANDIDATES])
    min_log_det = np.inf
    while (candidates.log_determinant < min_log_det - 1e-9).any():
        min_log_det = np.minimum(min_log_det, candidates.log_determinant)
        candidates = fit_nearest(candidates.squared_distances(vectors), subset_size)

    best = candidates.take(argsort_estimates(candidates)[0])
    cutoff = (
        np.sort(best.squared_distances(vectors))[
            subset_size - 1 : subset_size + 1
        ].mean()
        + 1e-9
    )
    return Subset(
        best._replace(center=best.center + median),
        cutoff,
        scales,
        bool(is_masked(best)),
    )
