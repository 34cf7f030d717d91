"""PCA routines for the index, vectorized over stacks of small matrices.

Spark aggregates rows into *moments*: a row count, the sum of each feature and the sum of each pairwise
feature product (upper triangle, row-major). This module only receives these sufficient statistics.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidegauge.functions.arrays import iter_list_positions

# Loadings whose magnitudes are within this tolerance count as tied when choosing a component's sign.
SIGN_TIE_TOLERANCE = 1e-9

# Components with an explained variance ratio below this are treated as floating-point noise.
MIN_VARIANCE_SHARE = 1e-14


def top_principal_components(
    scatter: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues (n, k) and their unit eigenvectors (n, k, p) for n matrices.

    Signs are normalized so that each component's largest-magnitude loading (the first, on a tie)
    is positive. The index sums components, so their signs affect the result. Components with
    negligible variance are returned as all zeros.
    """
    eigvals, eigvecs = np.linalg.eigh(scatter)
    has_variance = eigvals[:, ::-1][:, :k] > MIN_VARIANCE_SHARE * np.abs(eigvals).sum(
        axis=1, keepdims=True
    )
    eigvals = eigvals[:, ::-1][:, :k]
    eigvecs = eigvecs.transpose(0, 2, 1)[:, ::-1][:, :k]
    magnitudes = np.abs(eigvecs)
    max_index = (
        magnitudes >= magnitudes.max(axis=2, keepdims=True) - SIGN_TIE_TOLERANCE
    ).argmax(axis=2, keepdims=True)
    components = eigvecs * np.sign(np.take_along_axis(eigvecs, max_index, axis=2))
    return np.where(has_variance, eigvals, 0.0), np.where(
        has_variance[:, :, None], components, 0.0
    )


def inverse_std(variance: np.ndarray) -> np.ndarray:
    """Return the reciprocal of the standard deviation, or 0 for a constant feature."""
    return 1 / np.sqrt(np.where(variance > 0, variance, np.inf))


def outer_products(vectors: np.ndarray) -> np.ndarray:
    """Return the outer product of each vector with itself."""
    return vectors[:, :, None] * vectors[:, None, :]


def unpack_moments(
    moments: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack moments into row counts, means and mean-centered scatter matrices."""
    count = moments[:, 0]
    mean = moments[:, 1 : n_features + 1] / count[:, None]
    products = np.empty((len(moments), n_features, n_features))
    row, column = np.triu_indices(n_features)
    products[:, row, column] = products[:, column, row] = moments[:, n_features + 1 :]
    return count, mean, products - count[:, None, None] * outer_products(mean)


class PcaStates(NamedTuple):
    """Incremental PCA state carried between batches, for a stack of panels."""

    n_seen: np.ndarray
    running_mean: np.ndarray
    components: np.ndarray
    retained: np.ndarray
    total_scatter: np.ndarray


def init_pca_states(n_panels: int, n_features: int, k: int) -> PcaStates:
    """Return zero-initialized states for ``n_panels`` panels with ``k`` components each."""
    return PcaStates(
        *(
            np.zeros((n_panels, *shape))
            for shape in [(), (n_features,), (k, n_features), (k,), ()]
        )
    )


def update_pca_states(
    states: PcaStates,
    panel_indices: np.ndarray,
    count: np.ndarray,
    mean: np.ndarray,
    scatter: np.ndarray,
) -> None:
    """Update the given panels' states, in place, with one batch each.

    This is the mean-updating step of Ross, Lim, Lin and Yang, "Incremental Learning for Robust
    Visual Tracking" (2008), applied to scatter matrices instead of rows. Variance outside the
    retained components is discarded, so the result depends on batch order.
    """
    n_before = states.n_seen[panel_indices]
    n_after = n_before + count
    mean_shift = mean - states.running_mean[panel_indices]
    added_scatter = scatter + (n_before * count / n_after)[
        :, None, None
    ] * outer_products(mean_shift)
    components = states.components[panel_indices]
    prior_scatter = components.transpose(0, 2, 1) @ (
        states.retained[panel_indices][:, :, None] * components
    )
    states.retained[panel_indices], states.components[panel_indices] = (
        top_principal_components(prior_scatter + added_scatter, components.shape[1])
    )
    states.total_scatter[panel_indices] += np.trace(added_scatter, axis1=1, axis2=2)
    states.running_mean[panel_indices] += mean_shift * (count / n_after)[:, None]
    states.n_seen[panel_indices] = n_after


class IndexModels(NamedTuple):
    """Scalers and components of a stack of panels. ``shares`` is NaN where nothing varies."""

    mean: np.ndarray
    inverse_scale: np.ndarray
    components: np.ndarray
    shares: np.ndarray


def fit_models(
    moments: np.ndarray, n_batches: np.ndarray, n_features: int, k: int
) -> IndexModels:
    """Standardize each panel over all of its rows, then fit incremental PCA on its batches in order.

    ``moments`` has one row per batch, and each panel's batches must be contiguous.
    """
    n_rows, mean, scatter = unpack_moments(
        np.add.reduceat(moments, np.cumsum(n_batches) - n_batches), n_features
    )
    inverse_scale = inverse_std(
        np.diagonal(scatter, axis1=1, axis2=2) / n_rows[:, None]
    )
    states = init_pca_states(len(n_batches), n_features, k)
    for panel_indices, batch_indices in iter_list_positions(n_batches):
        count, batch_mean, batch_scatter = unpack_moments(
            moments[batch_indices], n_features
        )
        scale = inverse_scale[panel_indices]
        update_pca_states(
            states,
            panel_indices,
            count,
            batch_mean * scale,
            batch_scatter * outer_products(scale),
        )
    total_scatter = np.where(states.total_scatter > 0, states.total_scatter, np.nan)
    return IndexModels(
        mean, inverse_scale, states.components, states.retained / total_scatter[:, None]
    )
