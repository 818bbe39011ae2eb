from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from selfsame.llm.dedup import near
from selfsame.llm.dedup.darts import dart_signature, generate_darts
from selfsame.llm.dedup.near import NearDedupConfig, find_near_copies
from selfsame.llm.dedup.shingles import shingle_occurrence_hashes, pairwise_jaccard
from selfsame.llm.hashing import scramble
from selfsame.llm.queries import near_duplicate_classes
from tests.brute_force import components
from tests.llm.corpora import (
    collect_column,
    make_documents,
    replace_words,
    generate_prose,
)
from tests.support import listed

ELEMENTS = scramble(np.arange(300, dtype=np.uint64))


def count_shingles(text):
    words = text.lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def cluster_by_brute_force(texts):
    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    edges = [
        pair
        for pair in combinations(shingle_counts, 2)
        if weighted_jaccard(*map(shingle_counts.get, pair)) >= 0.8
    ]
    clusters = components(shingle_counts, edges)
    return sorted(
        (doc_id, min(cluster), len(cluster), doc_id == min(cluster))
        for cluster in clusters
        for doc_id in cluster
    )


@pytest.mark.parametrize(
    "size, scale", [(300, 1.0), (300, 0.01), (300, 500.0), (2, 3.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    left, right = scale * rng.exponential(size=(2, size))
    match_rate = np.mean(
        dart_signature(ELEMENTS[:size], left, 3_000)
        == dart_signature(ELEMENTS[:size], right, 3_000)
    )
    assert match_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.03
    )


def test_raising_rank_limit_preserves_existing_darts():
    weights = np.linspace(0.1, 9, len(ELEMENTS))
    low_rank_darts, _ = generate_darts(ELEMENTS, weights, 1.5)
    darts, ranks = generate_darts(ELEMENTS, weights, 6)
    assert set(low_rank_darts) == set(darts[ranks <= 1.5])
    assert len(darts) == pytest.approx(6 * weights.sum(), rel=0.05)


def test_pairwise_jaccard_is_exact():
    texts = [
        generate_prose(1, 5_000),
        replace_words(generate_prose(1, 5_000), 7),
        generate_prose(1, 900),
        "a b c d e " * 9,
        "a b c d e " * 5,
        "",
        "x",
    ]
    similarities = pairwise_jaccard(
        [shingle_occurrence_hashes(text, 5) for text in texts]
    )
    for i, j in combinations(range(len(texts)), 2):
        assert similarities[i, j] == weighted_jaccard(
            count_shingles(texts[i]), count_shingles(texts[j])
        )


def test_corpus_clusters_match_brute_force(spark, corpus_folder, corpus_texts):
    assert listed(
        near_duplicate_classes(spark, corpus_folder)
    ) == cluster_by_brute_force(corpus_texts)


def test_clustering_uses_inclusive_threshold_shingle_counts_and_transitive_matches(
    spark,
):
    at_threshold = [generate_prose(1, 104), generate_prose(1, 84)]
    below_threshold = [generate_prose(2, 104), generate_prose(2, 83)]
    chain = [
        generate_prose(3, 104),
        generate_prose(3, 89),
        generate_prose(3, 76).upper(),
    ]
    docs = make_documents(
        spark,
        [*at_threshold, *below_threshold, *chain, "a b c d e " * 20, "a b c d e " * 10],
    )
    assert collect_column(find_near_copies(docs), "class_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        7,
        8,
    ]


def test_skewed_buckets_keep_all_matches_and_prune_template_pages(spark, monkeypatch):
    def spy_links_in_tiles(bucketed_df, *args, links_in_tiles=near._links_in_tiles):
        max_bucket_sizes.append(
            bucketed_df.filter("doc_id >= 122")
            .groupBy("bucket")
            .count()
            .agg({"count": "max"})
            .first()[0]
            or 0
        )
        return links_in_tiles(bucketed_df, *args)

    max_bucket_sizes, rng = [], Random(5)
    monkeypatch.setattr(near, "_links_in_tiles", spy_links_in_tiles)
    borderline = [
        replace_words(
            generate_prose(1, 120), *rng.sample(range(120), rng.randint(1, 4))
        )
        for _ in range(120)
    ]
    near_duplicates = [
        f"{generate_prose(2, 100)} {generate_prose(3, 30)}",
        f"{generate_prose(2, 100)} {generate_prose(3, 29)}",
    ]
    texts = [
        *borderline,
        *near_duplicates,
        *(
            f"{generate_prose(2, 100)} {generate_prose(seed, 30)}"
            for seed in range(10, 110)
        ),
    ]
    result_df = find_near_copies(
        make_documents(spark, texts), NearDedupConfig(block_load=4_000)
    )
    assert listed(result_df) == cluster_by_brute_force(dict(enumerate(texts)))
    assert max_bucket_sizes[0] < 20
