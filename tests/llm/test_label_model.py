"""Tests that the label model recovers the accuracies of simulated labelers."""

import numpy as np
import pytest

from starloom.llm.label_model import LabelModelPriors, fit_label_model

ASSUMPTIONS = LabelModelPriors(
    share=0.5, sensitivity=0.7, specificity=0.7, ceiling=0.99
)


def simulate_vote_patterns(prevalence, sensitivity, specificity, num_items=200_000):
    rng = np.random.default_rng(0)
    true_labels = rng.random((num_items, 1)) < prevalence
    is_correct = rng.random((num_items, len(sensitivity))) < np.where(
        true_labels, sensitivity, specificity
    )
    votes = np.where(is_correct == true_labels, 1, -1) * (
        rng.random(is_correct.shape) < 0.7
    )
    return np.unique(votes, axis=0, return_counts=True)


def test_recovers_prevalence_sensitivity_and_specificity():
    sensitivity = [0.95, 0.9, 0.7, 0.8, 0.97]
    specificity = [0.6, 0.9, 0.95, 0.8, 0.4]
    model = fit_label_model(
        *simulate_vote_patterns(0.75, sensitivity, specificity), ASSUMPTIONS
    )
    assert model.share == pytest.approx(0.75, abs=0.01)
    assert model.sensitivity == pytest.approx(sensitivity, abs=0.015)
    assert model.specificity == pytest.approx(specificity, abs=0.015)


def test_one_reliable_labeler_outweighs_two_weak_labelers():
    accuracy = [0.95, 0.62, 0.62, 0.8]
    symmetric_priors = LabelModelPriors(0.5, 0.7, 0.7, ceiling=0.99, symmetric=True)
    model = fit_label_model(
        *simulate_vote_patterns(0.5, accuracy, accuracy), symmetric_priors
    )
    assert model.sensitivity == pytest.approx(accuracy, abs=0.015)
    assert model.posterior(np.array([[1, -1, -1, 0]])) > 0.8


def test_falls_back_to_priors_without_votes():
    model = fit_label_model(np.empty((0, 2)), np.empty(0), ASSUMPTIONS)
    assert [model.share, *model.sensitivity] == pytest.approx([0.5, 0.7, 0.7])
