"""Tests for tokenization, and for CRF forward-backward against brute-force enumeration."""

from itertools import pairwise, product

import numpy as np
import pytest

from comptoir.llm.crf import Chain, Crf, affixes
from comptoir.llm.tokens import Tokens

TEXTS = [b"ab cd ab efg h cd", b"", b"h", b"cd efg xy ab"]


def build_chain(texts: list[bytes]) -> Chain:
    return Chain(
        Tokens(texts, str.isalpha), lambda *args: affixes(*args, lengths=(1, 2))
    )


def labelling_probabilities(crf: Crf, text: bytes) -> dict[tuple, float]:
    chain = build_chain([text])
    buckets = chain.feature % crf.weights.shape[1]
    emission_scores = [
        crf.weights[:, buckets[chain.owner == word]].sum(1) for word in chain.word
    ]
    potentials = {
        labels: np.exp(
            sum(score[label] for score, label in zip(emission_scores, labels))
            + sum(crf.transitions[transition] for transition in pairwise(labels))
        )
        for labels in product(range(3), repeat=len(emission_scores))
    }
    total = sum(potentials.values())
    return {labels: potential / total for labels, potential in potentials.items()}


@pytest.fixture(params=[0, 30], ids=["loose", "sticky"])
def crf(request) -> Crf:
    rng = np.random.default_rng(0)
    return Crf(
        rng.normal(size=(3, 32)), rng.normal(size=(3, 3)) + request.param * np.eye(3)
    )


def test_tokens_have_code_point_offsets_and_hashes_that_ignore_case_and_position():
    tokens = Tokens(["😀 Été, x".encode(), b"", b"\xff" + "éTÉ".encode()], str.isalpha)
    assert np.array(tokens.offsets()).T.tolist() == [[2, 5], [7, 8], [1, 4]]
    assert tokens.counts.tolist() == [2, 0, 1]
    (expected_hash,) = Tokens(["été".encode()], str.isalpha).hashes
    assert (tokens.hashes == expected_hash).tolist() == [True, False, True]


def test_marginals_match_sums_over_all_labellings(crf):
    expected = [
        sum(
            p * np.eye(3)[:, labels]
            for labels, p in labelling_probabilities(crf, text).items()
        )
        for text in TEXTS
        if text
    ]
    np.testing.assert_allclose(
        crf.marginals(build_chain(TEXTS)), np.hstack(expected), atol=1e-9
    )


def test_gradient_matches_finite_differences(crf):
    true_labels, epsilon = (0, 2, 2, 1), 1e-5
    active_buckets, weight_grads, transition_grads = crf.gradient(
        build_chain(TEXTS[3:]), np.array(true_labels)
    )
    cases = [
        (crf.weights, (1, bucket), grad)
        for bucket, grad in zip(active_buckets, weight_grads[1])
    ]
    cases += [(crf.transitions, *entry) for entry in np.ndenumerate(transition_grads)]
    baseline_prob = labelling_probabilities(crf, TEXTS[3])[true_labels]
    for parameters, index, grad in cases:
        parameters[index] += epsilon
        perturbed_prob = labelling_probabilities(crf, TEXTS[3])[true_labels]
        parameters[index] -= epsilon
        assert np.log(perturbed_prob / baseline_prob) / epsilon == pytest.approx(
            grad, abs=1e-3
        )
