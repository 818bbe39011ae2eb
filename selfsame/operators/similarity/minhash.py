"""Multi-column string similarity join using MinHash and LSH banding (Broder, 1997)."""

import math
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    arrow_udf,
    col,
    explode,
    isnotnull,
    length,
    size,
    transform,
    xxhash64,
)

from selfsame.functions.logic import all_of
from selfsame.functions.similarity import (
    fingerprint,
    jaccard_from_counts,
    may_reach_jaccard_threshold,
    trigrams,
)
from selfsame.operators.layout import repartition_by_keys, with_columns_evaluated_once
from selfsame.operators.ordering import with_unique_id
from selfsame.operators.similarity.buckets import candidate_pairs, in_shared_buckets
from selfsame.sources.scratch import materialise


def find_similar_rows(
    df: DataFrame,
    hashes_per_band: Mapping[str, int],
    threshold: Fraction,
    recall: float = 0.95,
) -> DataFrame:
    """Return row pairs ``a``, ``b`` with a trigram similarity of at least ``threshold`` in every listed column.

    Each band combines hashes from all columns in ``hashes_per_band``, so rows that share one value, such as a
    collection point, are still spread across buckets by the others. The band count is chosen so that a pair exactly
    at the threshold in every column is found with probability ``recall``; closer pairs are almost always found.
    Candidates are verified, so ``<column>_similarity`` is exact. Each pair appears once, in arbitrary order.
    """
    text_cols = list(hashes_per_band)
    band_match_prob = float(threshold) ** sum(hashes_per_band.values())
    num_bands = (
        math.ceil(math.log(1 - recall) / math.log(1 - band_match_prob))
        if band_match_prob < 1
        else 1
    )

    trigram_cols, fingerprint_cols = (
        {column: f"{column}_{suffix}" for column in text_cols}
        for suffix in ("grams", "print")
    )
    band_keys = [
        _band_keys(trigram_cols[column], num_bands, hashes_per_band[column], seed)
        for seed, column in enumerate(text_cols)
    ]
    sketches = with_unique_id(
        repartition_by_keys(
            df.filter(all_of(length(column) >= 3 for column in text_cols)), df.columns
        )
        .withColumns({trigram_cols[column]: trigrams(column) for column in text_cols})
        .withColumns(
            {
                fingerprint_cols[column]: fingerprint(trigram_cols[column])
                for column in text_cols
            }
        )
        .withColumn(
            "buckets", transform(arrays_zip(*band_keys), lambda band: xxhash64(band))
        ),
        "id",
    )
    signatures = sketches.select(
        "id", *fingerprint_cols.values(), explode("buckets").alias("bucket")
    )
    shared_buckets = materialise(in_shared_buckets(signatures))

    a, b = col("a"), col("b")
    candidate_filter = (a["id"] < b["id"]) & all_of(
        may_reach_jaccard_threshold(a[name], b[name], threshold)
        for name in fingerprint_cols.values()
    )
    pairs = candidate_pairs(
        shared_buckets,
        shared_buckets,
        candidate_filter,
        sketches.select("id", *df.columns, *trigram_cols.values()),
    )
    for column in text_cols:
        trigrams_a = a[trigram_cols[column]]
        trigrams_b = b[trigram_cols[column]]
        similarity_col = f"{column}_similarity"
        pairs = (
            with_columns_evaluated_once(
                pairs, {similarity_col: size(array_intersect(trigrams_a, trigrams_b))}
            )
            .withColumn(
                similarity_col,
                jaccard_from_counts(
                    col(similarity_col), size(trigrams_a), size(trigrams_b), threshold
                ),
            )
            .filter(isnotnull(similarity_col))
        )
    return pairs


def _band_keys(set_col: str, num_bands: int, hashes_per_band: int, seed: int) -> Column:
    """Return an array with one key per band, each combining ``hashes_per_band`` MinHashes. Sets must be non-empty."""
    multipliers = np.random.default_rng(seed).integers(
        2**64, size=(num_bands, hashes_per_band), dtype=np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def combine_minhashes(sets: pa.Array) -> pa.Array:
        values = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        keys = np.zeros((len(sets), num_bands), dtype=np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[:, band] += np.minimum.reduceat(
                values * multiplier, offsets[:-1] - offsets[0]
            )
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, num_bands), keys.view(np.int64).ravel()
        )

    return combine_minhashes(transform(set_col, lambda element: xxhash64(element)))
