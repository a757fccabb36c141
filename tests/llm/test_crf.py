"""Test linear-chain CRF inference against brute-force enumeration of all label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import crf
from tallyworks.llm.arrays import lengths_to_bounds
from tallyworks.llm.crf import (
    UNKNOWN_STATE,
    LinearChainCRF,
    fit_crf,
    add_neighbour_features,
)


def enumerate_label_sequences(model, features):
    paths = np.array(list(product([0, 1], repeat=len(features))))
    transition_scores = [
        sum(model.transitions[a, b] for a, b in pairwise(path)) for path in paths
    ]
    weights = np.exp(paths @ (features @ model.weights) + transition_scores)
    return paths, weights / weights.sum()


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 6), min_size=1, max_size=5), st.integers(0, 10_000))
def test_marginals_and_viterbi_match_brute_force(lengths, seed):
    rng = np.random.default_rng(seed)
    bounds = lengths_to_bounds(lengths)
    model = LinearChainCRF(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(bounds[-1], 3))
    marginals = model.marginals(features, bounds)
    best_path = model.viterbi(features, bounds)
    for start, end in pairwise(bounds):
        paths, probs = enumerate_label_sequences(model, features[start:end])
        assert np.allclose(marginals[start:end], probs @ paths)
        assert best_path[start:end].tolist() == paths[probs.argmax()].tolist()


@pytest.mark.parametrize("seed", range(5))
def test_segmented_inference_matches_unsegmented(monkeypatch, seed):
    rng = np.random.default_rng(seed)
    bounds = lengths_to_bounds([1, 19, 20, 21, 401, 40, 1, 41])
    model = LinearChainCRF(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(bounds[-1], 3))
    marginals = model.marginals(features, bounds)
    best_path = model.viterbi(features, bounds)
    monkeypatch.setattr(crf, "SHORTEST_SEGMENT", bounds[-1])
    assert np.allclose(marginals, model.marginals(features, bounds))
    assert np.array_equal(best_path, model.viterbi(features, bounds))


def test_last_observation_propagates_through_long_chain_in_few_steps(monkeypatch):
    original_steps, recorded_steps = crf._steps, []

    def steps_spy(bounds):
        recorded_steps.extend(steps := original_steps(bounds))
        return steps

    monkeypatch.setattr(crf, "_steps", steps_spy)
    features = np.zeros((250_000, 1))
    bounds = np.array([0, 250_000])
    features[-1] = np.log(3)
    constant_state_model = LinearChainCRF(np.ones(1), 50 * (np.eye(2) - 1))
    assert np.allclose(constant_state_model.marginals(features, bounds), 0.75)
    assert constant_state_model.viterbi(features, bounds).all()
    assert len(recorded_steps) < 5_000


def test_fit_recovers_true_parameters_from_partial_labels():
    rng = np.random.default_rng(0)
    true_model = LinearChainCRF(
        np.array([1.5, -1.0]), np.array([[0.0, -1.0], [-1.0, 0.0]])
    )
    features = rng.normal(size=(8_000, 2))
    bounds = np.arange(0, 8_001, 4)
    states = []
    for start, end in pairwise(bounds):
        paths, probs = enumerate_label_sequences(true_model, features[start:end])
        states.extend(rng.choice(paths, p=probs))
    states = np.where(rng.random(len(states)) < 0.2, UNKNOWN_STATE, states)

    prior = LinearChainCRF(np.zeros(2), np.zeros((2, 2)))
    fitted = fit_crf(features, states, bounds, prior, 0.1)
    assert np.allclose(fitted.weights, true_model.weights, atol=0.15)
    assert np.allclose(
        fitted.transitions - fitted.transitions[0, 0], true_model.transitions, atol=0.15
    )


def test_fit_returns_prior_when_all_states_are_unknown():
    prior = LinearChainCRF(np.array([2.0]), np.eye(2))
    fitted = fit_crf(
        np.ones((3, 1)), np.full(3, UNKNOWN_STATE), np.array([0, 3]), prior, 1.0
    )
    assert np.allclose(fitted.weights, 2) and np.allclose(fitted.transitions, np.eye(2))


def test_fit_warns_when_max_iterations_is_reached(monkeypatch):
    monkeypatch.setattr(crf, "MAX_ITERATIONS", 1)
    prior = LinearChainCRF(np.zeros(1), np.zeros((2, 2)))
    with pytest.warns(UserWarning, match="did not converge"):
        fit_crf(np.ones((3, 1)), np.ones(3), np.array([0, 3]), prior, 0.01)


def test_neighbour_features_do_not_cross_chain_boundaries():
    actual = add_neighbour_features(
        np.array([[1.0], [2.0], [3.0]]), np.array([0, 2, 3])
    )
    assert actual.tolist() == [[1, 0, 2, 1], [2, 1, 0, 1], [3, 0, 0, 1]]
