"""Word shingling and exact weighted Jaccard similarity between shingle multisets."""

from collections.abc import Sequence

import numpy as np

from selfsame.llm.hashing import (
    scramble,
    sliding_reduce,
    expand_run_lengths,
    word_hashes,
)

# Number of shared shingles processed per matrix multiplication.
_CHUNK_COLUMNS = 2048


def shingle_counts(text: str, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes and their counts. A text shorter than a shingle counts as one."""
    words = word_hashes(text)
    shingles = (
        sliding_reduce(words, min(shingle_words, len(words)), scramble)
        if len(words)
        else np.zeros(1, np.uint64)
    )
    return np.unique(shingles, return_counts=True)


def shingle_occurrence_hashes(text: str, shingle_words: int) -> np.ndarray:
    """Hash each shingle occurrence, so that set Jaccard on the hashes equals weighted Jaccard on the shingles."""
    shingles, counts = shingle_counts(text, shingle_words)
    shingle_idx, occurrence_idx = expand_run_lengths(counts)
    return scramble(shingles[shingle_idx], occurrence_idx)


def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def pairwise_jaccard(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix. Only off-diagonal entries are meaningful.

    Elements that occur in only one set add no cost beyond sorting.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_boundary = np.concatenate([[True], np.diff(elements[order]) != 0, [True]])
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    rows = expand_run_lengths(sizes)[0][order[is_shared]]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for first_column in range(0, columns.max(initial=-1) + 1, _CHUNK_COLUMNS):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _CHUNK_COLUMNS]
        )
        incidence = np.zeros(
            (len(sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
