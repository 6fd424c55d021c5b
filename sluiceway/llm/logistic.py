"""Regularised logistic regression on a bounded sample with binary features."""

import numpy as np

_MAX_SWEEPS = 60
_FULL_SWEEP_EVERY = 6
_MAX_STEP = 0.5
_CONVERGENCE_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    feature_bitmaps: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    *,
    l1: float,
    l2: float = 0.0,
    prior: float = 0.5,
) -> tuple[float, np.ndarray]:
    """Minimise the summed log loss by coordinate descent and return the intercept and weights.

    Args:
        feature_bitmaps: One row of packed bits per feature, marking the examples that have it.
        scales: The value of each feature where it is present.
        l1: The lasso penalty, which sets the weights of uninformative features to exactly 0.
        l2: The ridge penalty.
        prior: The label of one pseudo-observation with no features. It keeps the intercept finite
            and is the prediction when there are no examples.
    """
    intercept = float(np.log((labels.sum() + prior) / ((1 - labels).sum() + 1 - prior)))
    weights = np.zeros(len(feature_bitmaps))
    logits = np.full(len(labels), intercept)
    probs = sigmoid(logits)

    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_EVERY == 0
        prev_scaled_weights = weights * scales
        for feature in (
            range(len(weights)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows = np.flatnonzero(np.unpackbits(feature_bitmaps[feature]).view(bool))
            scale = scales[feature]
            weight = weights[feature]
            row_probs = probs[rows]
            gradient = scale * (row_probs - labels[rows]).sum() + l2 * weight
            hessian = scale**2 * (row_probs * (1 - row_probs)).sum() + l2 + 1e-9
            newton_update = weight - gradient / hessian
            soft_thresholded = np.sign(newton_update) * max(
                abs(newton_update) - l1 / hessian, 0.0
            )
            max_step = _MAX_STEP / abs(scale)
            if step := min(max(soft_thresholded - weight, -max_step), max_step):
                weights[feature] += step
                logits[rows] += step * scale
                probs[rows] = sigmoid(logits[rows])

        probs_with_prior = np.append(probs, sigmoid(intercept))
        newton_update = (labels.sum() + prior - probs_with_prior.sum()) / (
            probs_with_prior @ (1 - probs_with_prior) + 1e-9
        )
        step = float(np.clip(newton_update, -_MAX_STEP, _MAX_STEP))
        intercept = intercept + step
        logits = logits + step
        probs = sigmoid(logits)
        if (
            is_full_sweep
            and np.abs(weights * scales - prev_scaled_weights).max(initial=abs(step))
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return intercept, weights
