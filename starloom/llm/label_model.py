"""Weak supervision: estimate the accuracy of labelers that vote or abstain, without ground truth.

Uses the Dawid and Skene (1979) model: labeler errors are independent given the latent class.
Abstentions carry no information. Items with identical votes are interchangeable, so Spark counts
the vote patterns across the corpus once, and expectation-maximization runs on that small aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FOR, ABSTAIN, AGAINST = 1, 0, -1

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
_MIN_CLASS_PRIOR = 0.05
# Assume every labeler beats chance by at least this margin, which prevents label switching.
_MIN_MARGIN_OVER_CHANCE = 0.1


@dataclass(frozen=True)
class LabelModelPriors:
    """Priors for the label model, weighted as ``strength`` pseudo-observations.

    ``ceiling`` caps the accuracies so that no single labeler can override the others. If
    ``symmetric``, the class prior (``share``) stays fixed and each labeler has one accuracy for
    both classes. This is required for labelers that only ever vote one way.
    """

    share: float
    sensitivity: float
    specificity: float
    ceiling: float
    symmetric: bool = False
    strength: float = 20.0


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior (``share``) and each labeler's sensitivity and specificity."""

    share: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        prior_log_odds, for_weights, against_weights = self._log_odds()
        return sigmoid(
            prior_log_odds
            + (votes == FOR) @ for_weights
            + (votes == AGAINST) @ against_weights
        )

    def posterior_column(self, votes: Column) -> Column:
        """Return ``posterior`` as a Spark expression over an array column of votes."""
        prior_log_odds, for_weights, against_weights = self._log_odds()
        log_odds = F.lit(prior_log_odds)
        for i, (for_weight, against_weight) in enumerate(
            zip(for_weights.tolist(), against_weights.tolist())
        ):
            log_odds += F.lit([against_weight, 0.0, for_weight])[votes[i] - AGAINST]
        return 1 / (1 + F.exp(-log_odds))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            float(np.log(self.share / (1 - self.share))),
            np.log(self.sensitivity / (1 - self.specificity)),
            np.log((1 - self.sensitivity) / self.specificity),
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, priors: LabelModelPriors
) -> LabelModel:
    """Fit the model to vote patterns (one column per labeler), weighted by their ``counts``."""
    ones = np.ones(votes.shape[1])
    model = LabelModel(
        priors.share, priors.sensitivity * ones, priors.specificity * ones
    )
    posterior = model.posterior(votes)
    for _ in range(_MAX_ITERATIONS):
        model = _maximization_step(
            votes, counts * posterior, counts * (1 - posterior), priors
        )
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return model


def vote(for_condition: Column | bool, against_condition: Column | bool) -> Column:
    """Build a labeler's vote: ``ABSTAIN`` if neither condition is true, ``AGAINST`` if both are."""
    return (
        F.when(F.lit(against_condition), AGAINST)
        .when(F.lit(for_condition), FOR)
        .otherwise(ABSTAIN)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that cannot overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximization_step(
    votes: np.ndarray,
    pos_counts: np.ndarray,
    neg_counts: np.ndarray,
    priors: LabelModelPriors,
) -> LabelModel:
    """Run the M-step, given the expected positive and negative counts for each vote pattern."""
    pseudo_counts = priors.strength * np.array(
        [[priors.sensitivity], [priors.specificity]]
    )
    n_correct = (
        np.array([pos_counts @ (votes == FOR), neg_counts @ (votes == AGAINST)])
        + pseudo_counts
    )
    n_votes = np.array([pos_counts, neg_counts]) @ (votes != ABSTAIN) + priors.strength
    if priors.symmetric:
        accuracy = np.clip(
            n_correct.sum(0) / n_votes.sum(0),
            (1 + _MIN_MARGIN_OVER_CHANCE) / 2,
            priors.ceiling,
        )
        return LabelModel(priors.share, accuracy, accuracy)
    n_items = pos_counts.sum() + neg_counts.sum() + priors.strength
    class_prior = (pos_counts.sum() + priors.strength * priors.share) / n_items
    sensitivity = np.clip(n_correct[0] / n_votes[0], 0.5, priors.ceiling)
    specificity = np.clip(
        n_correct[1] / n_votes[1],
        1 + _MIN_MARGIN_OVER_CHANCE - sensitivity,
        priors.ceiling,
    )
    return LabelModel(
        np.clip(class_prior, _MIN_CLASS_PRIOR, 1 - _MIN_CLASS_PRIOR),
        sensitivity,
        specificity,
    )
