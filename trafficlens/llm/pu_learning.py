"""Logistic regression for positive-unlabelled (PU) learning.

With a class prior p, the negative-class risk is estimated as the risk of treating the unlabelled examples
as negative, minus p times the same risk on the positives. This estimate falls below zero only when the
model overfits the positives, so the non-negative estimator clips it at zero and takes a gradient ascent
step (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator",
NeurIPS 2017).
"""

from __future__ import annotations

import numpy as np

TRAINING_STEPS = 400
LEARNING_RATE = 0.15
# Adam's decay rates for the first and second moment estimates.
ADAM_BETAS = (0.9, 0.99)
# L1 regularization strength: each unit of weight costs as much as this many positive examples' loss.
WEIGHT_PENALTY = 0.25


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_non_negative_pu(
    example_ids: np.ndarray,
    feature_ids: np.ndarray,
    is_positive: np.ndarray,
    n_features: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit a non-negative PU model on sparse binary features and return its weights and bias.

    Example ``example_ids[i]`` has feature ``feature_ids[i]``. Examples that are not positive are
    unlabelled; at least one of each is required. Weights are sparse and non-negative, so adding
    benign text cannot lower a score.
    """
    pos_loss_weights = prior * is_positive / is_positive.sum()
    neg_loss_weights = ~is_positive / (~is_positive).sum() - pos_loss_weights
    l1_penalty = WEIGHT_PENALTY * prior / is_positive.sum()

    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, TRAINING_STEPS + 1):
        logits = (
            np.bincount(example_ids, parameters[feature_ids], len(is_positive))
            + parameters[-1]
        )
        scores = sigmoid(logits)
        if neg_loss_weights @ np.logaddexp(0, logits) >= 0:
            logit_grad = pos_loss_weights * (scores - 1) + neg_loss_weights * scores
        else:
            logit_grad = -neg_loss_weights * scores
        grad = np.append(
            np.bincount(feature_ids, logit_grad[example_ids], n_features) + l1_penalty,
            logit_grad.sum(),
        )

        moment1 += (1 - ADAM_BETAS[0]) * (grad - moment1)
        moment2 += (1 - ADAM_BETAS[1]) * (grad**2 - moment2)
        direction = (
            moment1
            / (1 - ADAM_BETAS[0] ** step)
            / (np.sqrt(moment2 / (1 - ADAM_BETAS[1] ** step)) + 1e-12)
        )
        parameters -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
