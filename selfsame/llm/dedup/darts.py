"""DartMinHash (Christiani, 2020): signatures of weighted sets, in time linear in set size plus signature length.

Each element has a unit-rate Poisson process of points ("darts" in the paper) over the weight-rank plane. Dart
positions depend only on hashes, so they are the same for every set. A dart hits a set if its weight is at most the
weight of its element. Each dart maps to one bucket, and the signature holds the minimum-rank hit in each bucket. Two
signatures therefore match in a bucket with probability equal to the sets' weighted Jaccard similarity.
"""

import math

import numpy as np

from selfsame.llm.hashing import scramble, expand_run_lengths

# Poisson(1) CDF of the number of darts in a unit-area cell.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(17)])


def dart_signature(
    elements: np.ndarray, weights: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the minimum-rank dart in each bucket. ``elements`` must be distinct hashes with positive ``weights``."""
    # This rank limit usually fills every bucket. If not, double it and retry; existing darts keep their positions.
    max_rank = num_buckets * (math.log(num_buckets) + 3) / weights.sum()
    while True:
        darts, ranks = generate_darts(elements, weights, max_rank)
        buckets = (darts % np.uint64(num_buckets)).astype(np.intp)
        min_ranks = np.full(num_buckets, np.inf)
        np.minimum.at(min_ranks, buckets, ranks)
        if np.isfinite(min_ranks).all():
            signature = np.empty(num_buckets, np.uint64)
            is_min_rank = ranks == min_ranks[buckets]
            signature[buckets[is_min_rank]] = darts[is_min_rank]
            return signature
        max_rank *= 2


def generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_rank: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints and ranks of all darts up to ``max_rank`` that hit the weighted set.

    The weight axis is split into regions that double in width, and each region into unit-area cells along the rank
    axis. Only cells that start below both limits are visited, so even a high-weight element needs few cells.
    """
    hits, ranks, width = [], [], 1
    while len(elements):
        element_index, rank_index = expand_run_lengths(
            np.full(len(elements), math.ceil(max_rank * width))
        )
        cell_hashes = scramble(scramble(elements, width)[element_index], rank_index)
        cell_index, dart_index = expand_run_lengths(
            np.searchsorted(_POISSON_CDF, _hashes_to_uniform(cell_hashes))
        )
        darts = scramble(cell_hashes[cell_index], dart_index)
        dart_ranks = (rank_index[cell_index] + _hashes_to_uniform(darts)) / width
        dart_weights = width - 1 + width * _hashes_to_uniform(scramble(darts))
        is_hit = (dart_ranks <= max_rank) & (
            dart_weights <= weights[element_index[cell_index]]
        )
        hits.append(darts[is_hit])
        ranks.append(dart_ranks[is_hit])

        width *= 2
        elements = elements[weights > width - 1]
        weights = weights[weights > width - 1]
    return np.concatenate(hits), np.concatenate(ranks)


def _hashes_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
