"""Test CRF training, and check forward-backward against brute-force enumeration."""

from itertools import pairwise, product

import numpy as np
from numpy.testing import assert_allclose

from broadsheet.llm.crf import Lattice, Observations, fit_crf, minimise


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 0, 5])
    n_labels = 3
    scores = 3 * rng.normal(size=(lengths.sum(), n_labels))
    transitions = rng.normal(size=(n_labels, n_labels))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    log_partition = 0.0
    for indices in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        weights = {
            labels: np.exp(
                scores[indices, list(labels)].sum()
                + sum(transitions[t] for t in pairwise(labels))
            )
            for labels in product(range(n_labels), repeat=len(indices))
        }
        total_weight = sum(weights.values())
        log_partition += np.log(total_weight)
        for labels, weight in weights.items():
            marginals[indices, list(labels)] += weight / total_weight
            for transition in pairwise(labels):
                transition_counts[transition] += weight / total_weight

    lattice = Lattice(scores, transitions, lengths)
    assert_allclose(lattice.marginals, marginals)
    assert_allclose(lattice.expectations()[0], log_partition)
    assert_allclose(lattice.expectations()[1], transition_counts)


def test_long_sequence_with_extreme_scores_is_numerically_stable():
    scores = 500 * np.random.default_rng(2).normal(size=(20_000, 2))
    marginals = Lattice(scores, 8 * np.eye(2), np.array([len(scores)])).marginals
    assert_allclose(marginals.sum(axis=1), 1)


def test_transitions_propagate_labels_to_uninformative_positions():
    # Only the first observation in each sequence identifies the label; the rest are identical.
    type_ids = np.tile([0, 2, 2, 1, 2, 2], 30)
    labels = np.tile([0, 0, 0, 1, 1, 1], 30)
    observations = Observations(np.full(60, 3), type_ids, np.arange(3), np.arange(3))
    marginals = fit_crf(observations, labels, n_labels=2, n_features=9).marginals(
        observations
    )
    assert marginals[np.arange(len(labels)), labels].min() > 0.85


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.geomspace(1, 1000, 6)
    optimum = np.arange(6.0)

    def loss_and_gradient(x):
        return (scales * (x - optimum) ** 2).sum(), 2 * scales * (x - optimum)

    assert_allclose(
        minimise(loss_and_gradient, np.zeros(6), max_steps=200), optimum, atol=1e-2
    )
