"""Logistic regression for a small feature set, fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 300


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with the logistic (sigmoid) function."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_weights(
    examples: DataFrame, prior: Sequence[float], max_rows: int
) -> list[float]:
    """Fit weights on up to ``max_rows`` rows (``features``, ``label``), sampled by ``draw`` hash.

    A unit-variance Gaussian prior keeps the weights close to ``prior`` when the sample is small.
    """
    sample = examples.orderBy(F.xxhash64("draw"), "label").limit(max_rows).toArrow()
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(prior))
    labels = sample["label"].to_numpy()
    weights = np.array(prior)
    # Use an upper bound on the Hessian so that the Newton steps cannot overshoot.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    for _ in range(_STEPS):
        errors = probability(features @ weights) - labels
        weights = weights - inv_hessian_bound @ (features.T @ errors + weights - prior)
    return weights.tolist()
