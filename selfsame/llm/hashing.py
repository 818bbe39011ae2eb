"""Hash functions for words, windows and passages that are deterministic across processes."""

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def digest(data: bytes) -> bytes:
    """Return a collision-resistant 128-bit digest of ``data``."""
    return blake2b(data, digest_size=16).digest()


def scramble(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Mix each hash with ``salt`` into a pseudorandom unsigned 64-bit integer using SplitMix64."""
    mixed = values * _GOLDEN_GAMMA + np.asarray(salt).astype(np.uint64, copy=False)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _FIRST_MULTIPLIER
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _SECOND_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(31))


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes. The combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each ``width``-byte window from prefix sums, mixed to make its bits uniform."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(data, np.uint8) * np.full(len(data), _GOLDEN_GAMMA).cumprod(),
        out=prefix_sums[1:],
    )
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return scramble(
        window_sums
        * np.full(
            len(window_sums), pow(int(_GOLDEN_GAMMA), -1, 1 << 64), np.uint64
        ).cumprod()
    )


def word_hashes(text: str) -> np.ndarray:
    """Hash each lower-cased word, splitting on ASCII whitespace."""
    words = text.lower().encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - (np.cumsum(counts) - counts)[run_idx]
