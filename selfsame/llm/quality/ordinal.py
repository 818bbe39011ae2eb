"""Ordinal grade prediction using cumulative-link regression on hashed text features (McCullagh, 1980).

A single weight vector maps each text to a latent score, and ordered thresholds divide the scores into grades:
``P(grade >= k) = sigmoid(weights . features - threshold[k])``. Because all grades share the weights, rare grades need
few examples and the tail probabilities never cross.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from selfsame.llm.batches import map_rows
from selfsame.llm.corpus import sample_labelled_documents, prepare_texts
from selfsame.llm.fitting import minimise, sigmoid
from selfsame.llm.hashing import scramble, sliding_reduce, word_hashes


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, a threshold for each grade but the lowest, and a weight per hashed feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, text: str) -> np.ndarray:
        """Return the probability of each grade."""
        indices, values = hashed_features(text, len(self.weights))
        return -np.diff(
            sigmoid(self.weights[indices] @ values - self.thresholds),
            prepend=1,
            append=0,
        )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Grade every document in one pass, without shuffling the text.

    Returns ``doc_id``, ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``) and ``kept``
    (whether that probability reaches ``min_probability``). Null or blank text gets the lowest grade with probability 1.
    The package's conventions for ids, extra columns and empty tables apply.
    """
    blank_probabilities = np.eye(len(model.grades))[0]
    tail_mask = model.grades >= min_grade

    def grade(doc_id: int, text: str) -> Iterator[tuple]:
        probabilities = (
            model.probabilities(text) if text.strip() else blank_probabilities
        )
        tail_probability = min(1.0, float(probabilities @ tail_mask))
        yield doc_id, float(
            probabilities @ model.grades
        ), tail_probability, tail_probability >= min_probability

    return map_rows(
        prepare_texts(docs),
        grade,
        "doc_id bigint, expected_grade double, tail_probability double, kept boolean",
    )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_training_rows: int = 10_000,
    n_features: int = 1 << 14,
    l2_penalty: float = 0.05,
) -> OrdinalModel:
    """Fit the model to ``ratings`` (``doc_id`` and an integer ``grade``) by L2-regularised maximum likelihood.

    Features for a sample of at most ``max_training_rows`` rated documents are collected to the driver. Null ratings
    are skipped. With only one distinct grade the model always predicts it; with no ratings it predicts grade 0.
    """

    def extract_features(doc_id: int, text: str, grade: int) -> Iterator[tuple]:
        yield doc_id, grade, *hashed_features(text, n_features)

    sample = sample_labelled_documents(
        prepare_texts(docs), ratings, "grade", max_training_rows
    )
    schema = "doc_id bigint, grade int, slots array<int>, values array<float>"
    examples = map_rows(sample, extract_features, schema).toArrow().sort_by("doc_id")
    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1, int),
            np.empty(0),
            np.zeros(n_features),
        )
    return OrdinalModel(
        grades, *_fit_maximum_likelihood(examples, levels, n_features, l2_penalty)
    )


def hashed_features(text: str, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices and values for a text's words, bytes, bigram repeat distances and length.

    Values are square roots of relative frequencies, so each of the four groups has unit L2 norm at any text length.
    """
    words = word_hashes(text)
    byte_counts = np.bincount(np.frombuffer(text.encode(), np.uint8))
    feature_groups = [
        np.unique(words % np.uint64(n_features), return_counts=True),
        (np.flatnonzero(byte_counts), byte_counts[byte_counts > 0]),
        np.unique(
            _log_repeat_distances(sliding_reduce(words, 2, scramble)),
            return_counts=True,
        ),
        (np.array([len(words).bit_length()]), np.ones(1)),
    ]
    hashes = np.concatenate(
        [
            scramble(keys.astype(np.uint64), group)
            for group, (keys, _) in enumerate(feature_groups)
        ]
    )
    frequencies = np.concatenate(
        [counts / max(1, counts.sum()) for _, counts in feature_groups]
    )
    return (hashes % np.uint64(n_features)).astype(np.int32), np.sqrt(
        frequencies, dtype=np.float32
    )


def _log_repeat_distances(items: np.ndarray) -> np.ndarray:
    """Return the bit length of each item's distance from its previous occurrence (0 if none), in no particular order."""
    order = np.argsort(items, kind="stable")
    return np.frexp(np.diff(order) * (np.diff(items[order]) == 0))[1]


def _fit_maximum_likelihood(
    examples: pa.Table, levels: np.ndarray, n_features: int, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the thresholds and weights. Threshold increments are fitted in log space to keep the thresholds ordered."""
    indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("slots", "values")
    )
    row_sizes = pc.list_value_length(examples["slots"]).to_numpy()
    row_offsets = np.cumsum(row_sizes) - row_sizes
    n_thresholds = levels.max()

    def get_increments(parameters: np.ndarray) -> np.ndarray:
        return np.append(parameters[0], np.exp(parameters[1:n_thresholds]))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        increments = get_increments(parameters)
        weights = parameters[n_thresholds:]
        bounds = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        scores = np.add.reduceat(weights[indices] * values, row_offsets)
        p_at_least = sigmoid(scores - bounds[levels])
        p_above = sigmoid(scores - bounds[levels + 1])
        likelihood = np.maximum(p_at_least - p_above, np.finfo(float).tiny)
        grad_lower = p_at_least * (1 - p_at_least) / likelihood
        grad_upper = -p_above * (1 - p_above) / likelihood

        grad_bounds = np.bincount(levels, grad_lower, n_thresholds + 2) + np.bincount(
            levels + 1, grad_upper, n_thresholds + 2
        )
        grad_increments = np.cumsum(grad_bounds[n_thresholds:0:-1])[::-1] * np.append(
            1, increments[1:]
        )
        grad_weights = l2_penalty * weights - np.bincount(
            indices, np.repeat(grad_lower + grad_upper, row_sizes) * values, n_features
        )
        return l2_penalty * (weights @ weights) / 2 - np.log(
            likelihood
        ).sum(), np.append(grad_increments, grad_weights)

    solution = minimise(objective, np.zeros(n_thresholds + n_features), tolerance=1e-5)
    return np.cumsum(get_increments(solution)), solution[n_thresholds:]
