"""A linear-chain conditional random field (CRF), vectorized over a batch of sequences.

Sequences are concatenated and delimited by ``offsets``. Each has an implicit OUTSIDE tag at both ends.
All sequences are processed one time step at a time, so the longest one sets the number of iterations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
_ONE_HOT_TAGS = np.eye(3)


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature weights per tag and tag-to-tag transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: list[np.ndarray]) -> np.ndarray:
        """Compute emission scores per token and tag by summing the token's feature weights."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def viterbi(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring tags for each sequence.

        If a token's OUTSIDE emission leads by more than any transitions could offset, it is OUTSIDE on the
        best path regardless of its neighbours. Splitting the chain at these tokens skips most prose.
        """
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0) + (
            transitions - transitions[OUTSIDE]
        ).max(axis=1)
        upper_bounds = np.maximum(
            emissions[:, BEGIN] + max_gain[BEGIN],
            emissions[:, INSIDE] + max_gain[INSIDE],
        )
        candidates = np.flatnonzero(upper_bounds > emissions[:, OUTSIDE])
        starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
        )
        run_offsets = np.r_[starts, len(candidates)]

        scores = emissions[candidates].astype(float)
        backpointers = np.zeros((len(candidates), 3), np.int8)
        scores[starts] += transitions[OUTSIDE]
        later_steps = _steps(run_offsets)[1:]
        for indices in later_steps:
            path_scores = scores[indices - 1, :, None] + transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            scores[indices] += path_scores.max(axis=1)
        best_tags = (scores + transitions[:, OUTSIDE]).argmax(axis=1)
        for indices in reversed(later_steps):
            best_tags[indices - 1] = backpointers[indices, best_tags[indices]]
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        tags[candidates] = best_tags
        return tags


def fit(
    features: list[np.ndarray],
    n_features: int,
    tags: np.ndarray,
    offsets: np.ndarray,
    epochs: int = 60,
    l2_penalty: float = 0.02,
) -> LinearChainCRF:
    """Maximise the L2-regularised log-likelihood of ``tags`` with RMSProp and forward-backward gradients."""
    model = LinearChainCRF(np.zeros((n_features, 3), np.float32), np.zeros((3, 3)))
    mean_squares = [np.full(param.shape, 1.0) for param in model]
    steps = _steps(offsets)
    targets = _ONE_HOT_TAGS[tags]
    first_indices = steps[0]
    last_indices = offsets[1:][np.diff(offsets) > 0] - 1

    def shift_states(states: np.ndarray) -> np.ndarray:
        shifted = np.roll(states, 1, axis=0)
        shifted[first_indices] = _ONE_HOT_TAGS[OUTSIDE]
        return shifted

    for _ in range(epochs):
        potentials = np.exp(model.emissions(features), dtype=float)
        exp_transitions = np.exp(model.transitions)
        forward = _normalize_rows(potentials * exp_transitions[OUTSIDE])
        backward = np.tile(exp_transitions[:, OUTSIDE], (len(tags), 1))
        for indices in steps[1:]:
            forward[indices] = _normalize_rows(
                forward[indices - 1] @ exp_transitions * potentials[indices]
            )
        for indices in reversed(steps[1:]):
            backward[indices - 1] = _normalize_rows(
                (potentials[indices] * backward[indices]) @ exp_transitions.T
            )

        residuals = targets - _normalize_rows(forward * backward)
        prev_forward = shift_states(forward)
        weighted_backward = potentials * backward
        weighted_backward /= (
            prev_forward @ exp_transitions * weighted_backward
        ) @ np.ones((3, 1))
        transition_grad = (
            shift_states(targets).T @ targets
            - prev_forward.T @ weighted_backward * exp_transitions
        )
        transition_grad[:, OUTSIDE] += residuals[last_indices].sum(axis=0)
        weight_grad = np.column_stack(
            [
                sum(np.bincount(ids, residual, n_features) for ids in features)
                for residual in residuals.T.copy()
            ]
        )
        for param, grad, mean_square in zip(
            model, (weight_grad, transition_grad), mean_squares, strict=True
        ):
            grad -= l2_penalty * param
            mean_square += 0.2 * (grad**2 - mean_square)
            param += 0.1 * grad / np.sqrt(mean_square + 1e-4)
    return model


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by time step: all first tokens, then all second tokens, and so on."""
    lengths = np.diff(offsets)
    sorted_starts = offsets[:-1][np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [
        sorted_starts[:count] + step
        for step, count in enumerate(active_counts.tolist())
    ]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((3, 1)))
