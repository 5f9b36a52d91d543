"""A linear-chain conditional random field (CRF) with binary tags, 0 and 1.

The score of a tag sequence is the sum of the feature weights of tokens tagged 1, plus a *transition
weight* for each adjacent pair tagged 1. Sequences are concatenated; ``has_prev`` marks the tokens
that belong to the same sequence as the previous token.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_SCORE = 60.0


def marginals(
    scores: np.ndarray, transition_weight: float, has_prev: np.ndarray
) -> np.ndarray:
    """Compute each token's marginal probability of tag 1 with the forward-backward algorithm."""
    return _forward_backward(scores, transition_weight, has_prev)[0]


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    has_prev: np.ndarray,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the feature and transition weights by maximising the L2-penalised likelihood of ``tags``.

    ``features`` holds feature ids, with one row per template and one column per token. Id 0 means
    no feature.
    """
    n_features = features.max() + 1
    n_positive_pairs = np.sum(tags[1:] & tags[:-1] & has_prev[1:])

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        sums = sum(np.bincount(template, values, n_features) for template in features)
        sums[0] = 0
        return sums

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        transition_weight = _clip_scores(params[-1])
        scores = _clip_scores(sum(weights[template] for template in features))
        probs, pair_probs, log_partition = _forward_backward(
            scores, transition_weight, has_prev
        )
        nll = log_partition - scores[tags].sum() - transition_weight * n_positive_pairs
        grad = np.append(
            sum_by_feature(probs - tags), pair_probs.sum() - n_positive_pairs
        )
        return nll + penalty * (params @ params) / 2, grad + penalty * params

    # Frequent features have large gradients, so scale down their steps.
    scale = 1 / np.sqrt(
        1 + np.append(sum_by_feature(np.where(tags, 1, tags.mean())), n_positive_pairs)
    )
    params = _minimise_lbfgs(loss_and_grad, scale, steps)
    return params[:-1], float(params[-1])


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -_MAX_SCORE, _MAX_SCORE)


def _forward_backward(
    scores: np.ndarray, transition_weight: float, has_prev: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return ``P(tag[t] = 1)``, ``P(tag[t - 1] = tag[t] = 1)`` and the log partition function."""
    emissions = np.exp(_clip_scores(scores))
    transitions = np.where(has_prev, math.exp(transition_weight), 1.0)
    forward = _forward_filter_odds(emissions, transitions)
    backward = _forward_filter_odds(emissions[::-1], np.roll(transitions, -1)[::-1])[
        ::-1
    ]
    odds = forward * backward / emissions
    probs = odds / (1 + odds)
    prev_odds = transitions * np.roll(forward, 1) * has_prev
    return probs, probs * prev_odds / (1 + prev_odds), np.log1p(forward).sum()


def _forward_filter_odds(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Solve ``odds[t] = emissions[t] * (1 + transitions[t] * odds[t - 1]) / (1 + odds[t - 1])``.

    The recurrence is vectorised across blocks of tokens. The first pass multiplies each block's
    transition matrices to get the initial odds of every block; the second computes per-token odds.
    """
    width = math.isqrt(len(emissions)) // 4 + 1
    potentials = [
        np.pad(v, (0, -len(v) % width)).reshape(-1, width).T.copy()
        for v in (emissions, transitions)
    ]
    n_blocks = potentials[0].shape[1]
    to_zero, to_one = np.eye(2)[:, :, None] * np.ones(n_blocks)
    for emission, transition in zip(*potentials):
        to_zero, to_one = to_zero + to_one, emission * (to_zero + transition * to_one)
        total = to_zero[0] + to_zero[1]
        to_zero, to_one = to_zero / total, to_one / total

    initial_odds = [0.0]
    for a, b, c, d in zip(*to_one.tolist(), *to_zero.tolist()):
        initial_odds.append((a + b * initial_odds[-1]) / (c + d * initial_odds[-1]))
    odds = np.array(initial_odds[:-1])
    result = np.empty((width, n_blocks))
    for i, (emission, transition) in enumerate(zip(*potentials)):
        odds = result[i] = emission * (1 + transition * odds) / (1 + odds)
    return result.T.ravel()[: len(emissions)]


def _minimise_lbfgs(
    loss_and_grad: Callable, scale: np.ndarray, steps: int
) -> np.ndarray:
    """Run L-BFGS from zero with a backtracking line search, preconditioned by ``scale``."""
    params = np.zeros(len(scale))
    history = deque(maxlen=8)
    loss, grad = loss_and_grad(params)
    for _ in range(steps):
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction -= alphas[-1] * y
        if history:
            s, y = history[-1]
            direction *= scale * (s @ y) / (y @ (scale * y))
        else:
            direction *= scale / max(np.abs(scale * grad).max(), 1)
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction += s * (alpha - y @ direction / (s @ y))

        new_loss, new_grad = loss_and_grad(params + direction)
        while (
            new_loss > loss + 1e-4 * (grad @ direction)
            and np.abs(direction).max() > 1e-9
        ):
            direction /= 2
            new_loss, new_grad = loss_and_grad(params + direction)
        if loss - new_loss <= 1e-4 * loss:
            break
        history.append((direction, new_grad - grad))
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params
