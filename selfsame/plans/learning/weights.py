"""Unsupervised match weights: the Fellegi-Sunter (1969) model, fitted by expectation-maximisation (EM)."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from selfsame.operators.relational import count_by
from selfsame.plans.linking.near_duplicates import (
    COMPARED_FIELDS,
    sorted_neighbourhood_pairs,
)
from selfsame.sources.scratch import materialise, scratch_scope
from selfsame.sources.warehouse import open_warehouse

SCORED_PAIRS = "scored_neighbour_pairs"
AGREEMENT_FLAGS = [f"same_{field}" for field in COMPARED_FIELDS]

WEIGHTS_SCHEMA = """
    field_name string, m_probability double, u_probability double, agree_weight double, disagree_weight double,
    match_share double"""


class MixtureModel(NamedTuple):
    """The proportion of matches, and each field's agreement probability among matches (m) and non-matches (u)."""

    share: float
    m: np.ndarray
    u: np.ndarray

    @property
    def agree_weights(self) -> np.ndarray:
        return np.log2(self.m / self.u)

    @property
    def disagree_weights(self) -> np.ndarray:
        return np.log2((1 - self.m) / (1 - self.u))

    def posterior(self, agreements: np.ndarray) -> np.ndarray:
        """Return the posterior match probability for each row of agreement flags."""
        total_weights = np.where(
            agreements, self.agree_weights, self.disagree_weights
        ).sum(axis=1)
        odds = self.share / (1 - self.share) * np.exp2(total_weights)
        return odds / (1 + odds)


@scratch_scope()
def unsupervised_match_weights(
    spark: SparkSession, source: str, target: str | None = None, iterations: int = 20
) -> DataFrame:
    """Estimate each field's match weights from sorted neighbourhood candidate pairs.

    Pairs with the same agreement pattern have the same posterior, so Spark counts the 64 patterns once and
    EM iterates over those counts. Each pair's final probability is written to ``scored_neighbour_pairs``.
    """
    pairs = materialise(sorted_neighbourhood_pairs(spark, source))
    patterns = np.arange(2 ** len(AGREEMENT_FLAGS))
    agreements = patterns[:, None] >> np.arange(len(AGREEMENT_FLAGS)) & 1
    counts = dict(count_by(pairs, [_encode_agreement_pattern()]).collect())
    model = fit_mixture(
        agreements,
        np.array([counts.get(pattern, 0) for pattern in patterns]),
        iterations,
    )

    probability = get(
        lit(model.posterior(agreements).tolist()), _encode_agreement_pattern()
    )
    open_warehouse(spark, target).overwrite(
        SCORED_PAIRS, pairs.withColumn("match_probability", probability)
    )
    estimates = np.column_stack(
        [model.m, model.u, model.agree_weights, model.disagree_weights]
    ).tolist()
    rows = [
        (field, *values, model.share)
        for field, values in zip(COMPARED_FIELDS, estimates)
    ]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


def fit_mixture(
    agreements: np.ndarray, pair_counts: np.ndarray, iterations: int
) -> MixtureModel:
    """Fit the model to the pair count of each agreement pattern. Laplace smoothing avoids estimates of 0 or 1."""
    num_fields = agreements.shape[1]
    model = MixtureModel(
        share=0.1, m=np.full(num_fields, 0.9), u=np.full(num_fields, 0.1)
    )
    for _ in range(iterations):
        match_counts = pair_counts * model.posterior(agreements)
        non_match_counts = pair_counts - match_counts
        model = MixtureModel(
            share=float((match_counts.sum() + 1) / (pair_counts.sum() + 2)),
            m=(match_counts @ agreements + 1) / (match_counts.sum() + 2),
            u=(non_match_counts @ agreements + 1) / (non_match_counts.sum() + 2),
        )
    return model


def _encode_agreement_pattern() -> Column:
    """Encode a pair's agreement flags as an integer bitmask."""
    return sum(
        col(flag).cast("int") * 2**bit for bit, flag in enumerate(AGREEMENT_FLAGS)
    )
