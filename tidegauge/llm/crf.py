"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Each item has named features, whose weights contribute to the score of label 1, and an edge type (``tie``)
linking it to the previous item, which selects a transition weight matrix.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Crf(NamedTuple):
    """CRF parameters: feature weights and ``transitions[edge type][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]


def viterbi(
    model: Crf, features: Sequence[Sequence[str]], edge_types: Sequence[int]
) -> list[int]:
    """Return the most likely label sequence for one chain, breaking ties in favour of label 0."""
    emissions = [sum(map(model.weights.get, names, repeat(0.0))) for names in features]
    if not emissions:
        return []
    score0 = 0.0
    score1 = emissions[0]
    backpointers = []
    for emission, edge_type in zip(emissions[1:], edge_types[1:]):
        (t00, t01), (t10, t11) = model.transitions[edge_type]
        backpointers.append((score1 + t10 > score0 + t00, score1 + t11 > score0 + t01))
        score0, score1 = (
            max(score0 + t00, score1 + t10),
            max(score0 + t01, score1 + t11) + emission,
        )
    labels = [int(score1 > score0)]
    for backpointer in reversed(backpointers):
        labels.append(int(backpointer[labels[-1]]))
    return labels[::-1]


def pair_marginals(
    potentials: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run forward-backward on all chains at once, given log potentials indexed by (item, previous label, label).

    Returns the summed log partition function and each item's pairwise marginal probabilities.
    Every chain starts from label 0.
    """
    starts = np.cumsum(lengths) - lengths
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max())
    ]
    alpha, beta = np.zeros((2, len(potentials), 2))
    alpha[starts, 1] = -np.inf
    for indices in indices_by_step:
        alpha[indices] = np.logaddexp(
            *(alpha[indices - 1, :, None] + potentials[indices - 1]).transpose(1, 0, 2)
        )
    for indices in reversed(indices_by_step):
        beta[indices - 1] = np.logaddexp(
            *(potentials[indices] + beta[indices, None, :]).transpose(2, 0, 1)
        )
    log_joint = alpha[:, :, None] + potentials + beta[:, None, :]
    log_z = np.logaddexp(*log_joint[starts, 0].T)
    return log_z.sum(), np.exp(log_joint - np.repeat(log_z, lengths)[:, None, None])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS until the relative improvement is within ``tolerance``."""
    params = np.zeros(n_params)
    history = deque(maxlen=20)
    loss, gradient = objective(params)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= tolerance * (1 + abs(loss)):
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial


def train(
    chains: pa.ListArray,
    n_edge_types: int,
    l2_penalty: float = 0.5,
    tolerance: float = 1e-4,
) -> Crf:
    """Fit a CRF by L2-regularised maximum likelihood on chains of items with ``features``, ``tie`` and ``label``."""
    lengths, items = chains.value_lengths().to_numpy(), chains.flatten()
    if not len(items):
        raise ValueError("there is nothing to learn from")
    lengths, encoded = (
        lengths[lengths > 0],
        items.field("features").flatten().dictionary_encode(),
    )
    feature_names = encoded.dictionary.to_pylist()
    feature_idx = encoded.indices.to_numpy().astype(np.intp)
    item_idx = np.repeat(
        np.arange(len(items)), items.field("features").value_lengths().to_numpy()
    )
    labels, edge_types = (
        items.field(name).to_numpy().astype(np.intp) for name in ("label", "tie")
    )
    has_previous = np.ones(len(items), bool)
    has_previous[np.cumsum(lengths) - lengths] = False
    edge_one_hot = np.eye(n_edge_types)[edge_types] * has_previous[:, None]
    observed = np.eye(4)[2 * np.roll(labels, 1) * has_previous + labels].reshape(
        -1, 2, 2
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = (
            edge_one_hot @ params[len(feature_names) :].reshape(n_edge_types, 4)
        ).reshape(-1, 2, 2)
        potentials[:, :, 1] += np.bincount(item_idx, params[feature_idx], len(items))[
            :, None
        ]
        log_z, expected = pair_marginals(potentials, lengths)
        residuals = expected - observed
        feature_gradient = np.bincount(
            feature_idx,
            (residuals[:, 0, 1] + residuals[:, 1, 1])[item_idx],
            len(feature_names),
        )
        gradient = np.append(
            feature_gradient, edge_one_hot.T @ residuals.reshape(-1, 4)
        )
        return (
            log_z - (observed * potentials).sum() + l2_penalty * params @ params / 2,
            gradient + l2_penalty * params,
        )

    best_params = _minimise_lbfgs(
        objective, len(feature_names) + 4 * n_edge_types, tolerance
    )
    return Crf(
        dict(zip(feature_names, best_params.tolist())),
        best_params[len(feature_names) :].reshape(n_edge_types, 2, 2).tolist(),
    )
