"""Evaluate the learning jobs on held-out labels."""

import math
from collections import Counter
from pathlib import Path

import pytest
from selfsame.plans.learning.rules import learned_blocking_rules
from selfsame.plans.learning.weights import (
    AGREEMENT_FLAGS,
    SCORED_PAIRS,
    unsupervised_match_weights,
)
from selfsame.sources.warehouse import read_table
from tests.support import listed, run_reference_sql


def precision_and_recall(outcomes):
    """Compute precision and recall from (prediction, label) pairs."""
    confusion_matrix = Counter(outcomes)
    true_positives = confusion_matrix[True, True]
    return true_positives / (
        true_positives + confusion_matrix[True, False]
    ), true_positives / (true_positives + confusion_matrix[False, True])


def test_match_weights_equal_reference_em_fit(spark, source, target):
    pairs = listed(
        run_reference_sql(source, "sorted_neighbourhood_pairs"), *AGREEMENT_FLAGS
    )
    match_prior, m, u = 0.1, [0.9] * len(AGREEMENT_FLAGS), [0.1] * len(AGREEMENT_FLAGS)

    def posterior(pair):
        p_match = match_prior
        p_non_match = 1 - match_prior
        for agrees, m_prob, u_prob in zip(pair, m, u):
            p_match *= m_prob if agrees else 1 - m_prob
            p_non_match *= u_prob if agrees else 1 - u_prob
        return p_match / (p_match + p_non_match)

    def estimate_agreement_rates(weights):
        weighted_agreements = (
            sum(weight for weight, agrees in zip(weights, flags) if agrees)
            for flags in zip(*pairs)
        )
        return [(weight + 1) / (sum(weights) + 2) for weight in weighted_agreements]

    for _ in range(20):
        weights = list(map(posterior, pairs))
        match_prior = (sum(weights) + 1) / (len(pairs) + 2)
        m, u = estimate_agreement_rates(weights), estimate_agreement_rates(
            [1 - weight for weight in weights]
        )

    fitted = {
        f"same_{row.field_name}": row
        for row in unsupervised_match_weights(spark, source, target.name).collect()
    }
    assert [fitted[flag].m_probability for flag in AGREEMENT_FLAGS] == pytest.approx(m)
    assert [fitted[flag].u_probability for flag in AGREEMENT_FLAGS] == pytest.approx(u)
    for flag, m_prob, u_prob in zip(AGREEMENT_FLAGS, m, u):
        assert 2 ** fitted[flag].agree_weight == pytest.approx(m_prob / u_prob)
        assert 2 ** fitted[flag].disagree_weight == pytest.approx(
            (1 - m_prob) / (1 - u_prob)
        )
    assert fitted[AGREEMENT_FLAGS[0]].match_share == pytest.approx(match_prior)
    scored_pairs = listed(
        target.read(SCORED_PAIRS), *AGREEMENT_FLAGS, "match_probability"
    )
    assert [row[-1] for row in scored_pairs] == pytest.approx(
        list(map(posterior, pairs))
    )
