"""A two-state linear-chain conditional random field (CRF), vectorized over many chains.

Chains are concatenated and delimited by ``bounds``. Each chain is split into segments, and each
recurrence step processes all items at the same position in their segment. Results match those of
unsegmented chains, but a chain of a million items takes only a few thousand steps.
"""

from __future__ import annotations

import math
import warnings
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import lengths_to_bounds, local_indices, iter_runs

UNKNOWN_STATE = -1
IMPOSSIBLE_LOG_POTENTIAL = -1e4
SHORTEST_SEGMENT = 16

MAX_ITERATIONS = 1_000
RELATIVE_TOLERANCE = 1e-6
LBFGS_HISTORY_SIZE = 30


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature weights for state 1 and log-potentials for state transitions."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of state 1, using forward-backward."""
        return _forward_backward(
            self.potentials(features), self.transitions, bounds
        ).states[:, 1]

    def viterbi(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most probable state sequence of each chain. Ties resolve to state 0."""
        potentials = self.potentials(features)
        last_indices = bounds[1:] - 1
        best_scores = potentials + _compute_messages(
            potentials, self.transitions, bounds, np.maximum
        )
        backpointers = (best_scores[:, :, None] + self.transitions).argmax(axis=1)
        backpointers[last_indices] = best_scores[last_indices].argmax(
            axis=1, keepdims=True
        )
        return _viterbi_backtrack(backpointers)

    def potentials(self, features: np.ndarray) -> np.ndarray:
        """Return each item's unary log-potentials for both states."""
        return np.column_stack([np.zeros(len(features)), features @ self.weights])


class Posterior(NamedTuple):
    """Log-partition summed over chains, per-item state marginals and expected transition counts."""

    log_partition: float
    states: np.ndarray
    transitions: np.ndarray


def add_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append the previous and next items' features, zero-padded at chain ends, and a bias term."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[bounds[:-1]] = next_features[bounds[1:] - 1] = 0
    return np.column_stack(
        [features, prev_features, next_features, np.ones(len(features))]
    )


def fit_crf(
    features: np.ndarray,
    states: np.ndarray,
    bounds: np.ndarray,
    prior: LinearChainCRF,
    penalty: float,
) -> LinearChainCRF:
    """Maximize the log-likelihood of ``states`` with an L2 ``penalty`` centred on ``prior``.

    ``UNKNOWN_STATE`` entries are marginalized out. If no state is known, the result is the prior.
    """
    label_mask = IMPOSSIBLE_LOG_POTENTIAL * (states[:, None] == [1, 0])
    prior_params = np.append(prior.weights, prior.transitions)

    def unpack(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(params)
        delta = params - prior_params
        potentials = model.potentials(features)
        unclamped = _forward_backward(potentials, model.transitions, bounds)
        clamped = _forward_backward(potentials + label_mask, model.transitions, bounds)
        loss = (
            unclamped.log_partition
            - clamped.log_partition
            + penalty * delta @ delta / 2
        )
        weight_gradient = (unclamped.states[:, 1] - clamped.states[:, 1]) @ features
        return (
            loss,
            np.append(weight_gradient, unclamped.transitions - clamped.transitions)
            + penalty * delta,
        )

    return unpack(_minimize_lbfgs(loss_and_gradient, prior_params))


def _steps(bounds: np.ndarray) -> list[np.ndarray]:
    """Group item indices by position within their sequence, in order, skipping position 0."""
    positions = local_indices(bounds)
    order = np.argsort(positions, kind="stable")
    return [order[run] for step, run in iter_runs(positions[order]) if step]


def _compute_messages(
    potentials: np.ndarray,
    transitions: np.ndarray,
    bounds: np.ndarray,
    reduce_fn: np.ufunc,
) -> np.ndarray:
    """Return the scores of all paths into each item and state, reduced with ``reduce_fn``."""

    def propagate(incoming: np.ndarray, indices: np.ndarray) -> np.ndarray:
        scores = incoming + potentials[indices]
        return reduce_fn(
            scores[..., :1] + transitions[0], scores[..., 1:] + transitions[1]
        )

    positions = local_indices(bounds)
    messages = np.zeros_like(potentials)
    segment_length = max(math.isqrt(positions.max(initial=0)), SHORTEST_SEGMENT)
    starts = np.flatnonzero(positions % segment_length == 0)
    interior_starts = starts[positions[starts] > 0]

    # Propagate from both states to get each segment's transfer matrix, valid for any input message.
    transfer_matrices = np.where(np.eye(2), 0, -np.inf)[:, None]
    for offset in range(segment_length, 0, -1):
        transfer_matrices = propagate(transfer_matrices, interior_starts - offset)
    for segments in _steps(np.searchsorted(starts, bounds)):
        indices = starts[segments]
        incoming, transfer = (
            messages[indices - segment_length],
            transfer_matrices[:, np.searchsorted(interior_starts, indices)],
        )
        messages[indices] = reduce_fn(
            incoming[:, :1] + transfer[0], incoming[:, 1:] + transfer[1]
        )

    for indices in _steps(np.append(starts, len(positions))):
        messages[indices] = propagate(messages[indices - 1], indices - 1)
    return messages


def _viterbi_backtrack(backpointers: np.ndarray) -> np.ndarray:
    """Decode all states from ``backpointers``: each item's best state given the next item's state.

    An item's state is either fixed regardless of the next state, or it copies or flips that state.
    It therefore equals the state of the next fixed item, inverted once for each flip in between.
    """
    fixed_indices = np.flatnonzero(backpointers[:, 0] == backpointers[:, 1])
    next_fixed = np.repeat(fixed_indices, np.diff(fixed_indices, prepend=-1))
    prefix_sums = lengths_to_bounds(backpointers[:, 0])
    return (prefix_sums[next_fixed + 1] - prefix_sums[:-1]) % 2


def _forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> Posterior:
    forward = potentials + _compute_messages(
        potentials, transitions, bounds, np.logaddexp
    )
    reversed_bounds = len(potentials) - bounds[::-1]
    backward = _compute_messages(
        potentials[::-1], transitions.T, reversed_bounds, np.logaddexp
    )[::-1]
    log_partitions = np.logaddexp(*forward[bounds[1:] - 1].T)
    forward -= np.repeat(log_partitions, np.diff(bounds))[:, None]

    indices = np.flatnonzero(local_indices(bounds))
    prefix_scores = forward[indices - 1].T.copy()
    suffix_scores = (potentials + backward)[indices].T.copy()
    expected_counts = np.exp(
        prefix_scores[:, None] + transitions[..., None] + suffix_scores
    ).sum(axis=2)
    return Posterior(
        log_partitions.sum(), np.exp(np.minimum(forward + backward, 0)), expected_counts
    )


def _minimize_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimize the loss using limited-memory BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= RELATIVE_TOLERANCE * max(loss, 1):
            return params
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    warnings.warn(
        f"the fit did not converge in {MAX_ITERATIONS} iterations", stacklevel=2
    )
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result
