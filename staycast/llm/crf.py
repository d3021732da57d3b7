"""A linear-chain conditional random field (CRF) with binary tags, vectorised across sequences.

The probability of a tag sequence is proportional to ``exp(sum of scores of 1s + coupling * number of adjacent 1s)``.
A token's score is the sum of its feature weights. With two tags, the coupling weight replaces the transition matrix.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_MAX_SCORE = 30.0
# Intermediate arrays use over 100 bytes per token, so process tokens in batches of roughly this size.
_TOKENS_PER_BATCH = 2**15


class Sequences(NamedTuple):
    """Packed sequences. Token ``t`` has ``features[:, kinds[t]]``; sequence ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def pieces(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield batches of whole sequences as (sequence slice, token slice, batch-relative bounds)."""
        batch_starts = np.flatnonzero(
            np.diff(self.bounds[1:] // _TOKENS_PER_BATCH, prepend=-1)
        )
        for start, end in pairwise([*batch_starts.tolist(), len(self.bounds) - 1]):
            bounds = self.bounds[start : end + 1]
            yield slice(start, end), slice(bounds[0], bounds[-1]), bounds - bounds[0]


def _forward(odds: np.ndarray, bounds: np.ndarray, coupling: float) -> np.ndarray:
    """Compute normalised forward messages: the factor by which preceding tokens scale each token's odds of tag 1.

    The recurrence is applied to all tokens at once, then reapplied wherever its input changed. Messages decay within
    a few tokens, so this converges in a few iterations regardless of sequence length.
    """
    gain = np.expm1(coupling)
    is_boundary = np.zeros(len(odds) + 1, bool)
    is_boundary[bounds] = True
    message = np.ones(len(odds))
    message[1:] += gain * odds[:-1] / (1 + odds[:-1])
    message[is_boundary[:-1]] = 1
    changed = np.arange(len(odds))
    prev_probs = odds / (1 + odds)
    while len(changed):
        forward_odds = odds[changed] * message[changed]
        filtered_probs = forward_odds / (1 + forward_odds)
        should_propagate = (
            np.abs(gain * (filtered_probs - prev_probs)) > _TOLERANCE
        ) & ~is_boundary[changed + 1]
        changed = changed[should_propagate] + 1
        forward_odds = odds[changed] * message[changed]
        prev_probs = forward_odds / (1 + forward_odds)
        message[changed] = 1 + gain * filtered_probs[should_propagate]
    return message


def _forward_backward(
    odds: np.ndarray, bounds: np.ndarray, coupling: float
) -> tuple[np.ndarray, float]:
    forward_messages = _forward(odds, bounds, coupling)
    backward_messages = _forward(odds[::-1], len(odds) - bounds, coupling)[::-1]
    forward_odds = odds * forward_messages
    marginals = 1 - 1 / (1 + forward_odds * backward_messages)
    # P(previous tag = 1 | current tag = 1).
    conditional_probs = np.append(0, 1 - 1 / (1 + forward_odds * np.exp(coupling)))
    conditional_probs[bounds] = 0
    return marginals, float((marginals * conditional_probs[:-1]).sum())


def compute_marginals(
    sequences: Sequences, weights: np.ndarray, coupling: float
) -> tuple[np.ndarray, float]:
    """Run forward-backward to get each token's probability of tag 1 and the expected number of adjacent pairs of 1s."""
    odds = np.exp(
        np.clip(weights[sequences.features].sum(axis=0), -_MAX_SCORE, _MAX_SCORE)
    )
    marginals = np.empty(len(sequences.kinds))
    expected_pairs = 0.0
    for _, token_slice, bounds in sequences.pieces():
        marginals[token_slice], batch_pairs = _forward_backward(
            odds[sequences.kinds[token_slice]], bounds, coupling
        )
        expected_pairs += batch_pairs
    return marginals, expected_pairs


def fit(
    sequences: Sequences,
    tags: np.ndarray,
    n_features: int,
    l2_penalty: float = 0.3,
    n_iterations: int = 40,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and the coupling by L2-regularised maximum likelihood.

    Uses Rprop with per-feature step sizes because feature frequencies differ by many orders of magnitude.
    """
    used_ids, features = np.unique(sequences.features, return_inverse=True)
    reindexed = sequences._replace(features=features.reshape(sequences.features.shape))
    n_templates, n_kinds = reindexed.features.shape
    prev_tags = np.append(False, tags)
    prev_tags[sequences.bounds] = False
    observed_pairs = np.count_nonzero(tags & prev_tags[:-1])

    params = np.zeros(len(used_ids) + 1)
    step_sizes = np.full(len(used_ids) + 1, 0.2)
    direction = np.zeros(len(used_ids) + 1)
    for _ in range(n_iterations):
        marginals, expected_pairs = compute_marginals(
            reindexed, params[:-1], params[-1]
        )
        residuals = np.bincount(
            reindexed.kinds, np.subtract(tags, marginals, out=marginals), n_kinds
        )
        feature_grad = np.bincount(
            reindexed.features.ravel(), np.tile(residuals, n_templates), len(used_ids)
        )
        grad_sign = np.sign(
            np.append(feature_grad, observed_pairs - expected_pairs)
            - l2_penalty * params
        )
        sign_agreement = grad_sign * direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            0.5,
        )
        direction = np.where(sign_agreement < 0, 0, grad_sign)
        params += step_sizes * direction

    weights = np.zeros(n_features)
    weights[used_ids] = params[:-1]
    return weights, float(params[-1])
