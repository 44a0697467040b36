"""A linear-chain conditional random field with two tags, outside and inside a span.

The score of a tag sequence is the sum of the feature weights and bias of each inside token, plus
``cohesion`` for each adjacent pair of inside tokens. With both sequence boundaries fixed to
outside, this is as expressive as a full 2x2 transition matrix.
"""

from typing import NamedTuple

import numpy as np

_MAX_SCORE = 40.0

# The prior assumes that a token is unlikely to be inside a span.
_PRIOR_BIAS = -4.0


class ChainCrf(NamedTuple):
    """CRF parameters: one weight per feature and two transition parameters."""

    weights: np.ndarray
    bias: float
    cohesion: float


class Sequences(NamedTuple):
    """Token ``tokens[i]`` has feature ``features[i]``; ``bounds`` holds the sequence offsets."""

    tokens: np.ndarray
    features: np.ndarray
    bounds: np.ndarray


def compute_marginals(
    crf: ChainCrf, sequences: Sequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute P(token inside) and P(token and next token inside) using forward-backward."""
    tokens, features, bounds = sequences
    scores = crf.bias + np.bincount(tokens, crf.weights[features], bounds[-1])
    # Zero-odds sentinel tokens before and after each sequence keep the sequences independent.
    odds = np.insert(np.exp(np.minimum(scores, _MAX_SCORE)), bounds, 0)
    is_token = np.insert(np.ones(bounds[-1], bool), bounds, False)
    pair_potential = np.exp(crf.cohesion)
    backward_messages = _forward_messages(odds[::-1], pair_potential)[::-1]
    forward = odds * _forward_messages(odds, pair_potential)
    backward = np.append((odds * backward_messages)[1:], 0)
    unary = forward * backward_messages
    pairwise = pair_potential * forward * backward
    return (unary / (1 + unary))[is_token], (
        pairwise / (1 + forward + backward + pairwise)
    )[is_token]


def _forward_messages(odds: np.ndarray, pair_potential: float) -> np.ndarray:
    """Compute the factor by which the preceding tokens scale each token's odds of being inside.

    Uses fixed-point iteration: apply the forward recursion to all positions at once, then repeat
    wherever the input changed. The result is identical to a sequential left-to-right pass, but
    takes only a few iterations because a token's influence decays quickly.
    """
    messages = np.ones(len(odds) + 1)
    pending = np.arange(len(odds))
    while len(pending):
        forward_odds = odds[pending] * messages[pending]
        new_messages = (1 + pair_potential * forward_odds) / (1 + forward_odds)
        pending += 1
        changed = new_messages != messages[pending]
        messages[pending] = new_messages
        pending = pending[changed]
    return messages[:-1]


def fit_crf(
    sequences: Sequences,
    is_inside: np.ndarray,
    sequence_counts: np.ndarray,
    num_features: int,
    l2_penalty: float = 0.1,
    num_steps: int = 80,
) -> ChainCrf:
    """Maximize the L2-regularized likelihood of tagged sequences, weighted by ``sequence_counts``.

    Rprop adapts the step size per parameter, which suits features with very different frequencies.
    """
    token_weights = np.repeat(sequence_counts, np.diff(sequences.bounds))
    is_pair_inside = is_inside & np.append(is_inside[1:], False)
    is_pair_inside[sequences.bounds[1:] - 1] = False
    prior = np.append(np.zeros(num_features), [_PRIOR_BIAS, 0.0])
    params = prior.copy()
    step_sizes = np.full(len(prior), 0.2)
    prev_sign = np.zeros(len(prior))
    for _ in range(num_steps):
        token_probs, pair_probs = compute_marginals(
            ChainCrf(params[:-2], *params[-2:]), sequences
        )
        errors = token_weights * (is_inside - token_probs)
        feature_grad = np.bincount(
            sequences.features, errors[sequences.tokens], num_features
        )
        grad = np.append(
            feature_grad, [errors.sum(), token_weights @ (is_pair_inside - pair_probs)]
        )
        grad_sign = np.sign(grad - l2_penalty * (params - prior))
        sign_changed = grad_sign * prev_sign < 0
        step_sizes = np.minimum(
            step_sizes * np.where(sign_changed, 0.5, np.where(prev_sign, 1.2, 1)), 1
        )
        prev_sign = np.where(sign_changed, 0, grad_sign)
        params += step_sizes * prev_sign
    return ChainCrf(params[:-2], *params[-2:])
