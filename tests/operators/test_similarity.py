"""Test similarity joins against an all-pairs comparison, including cases where oversized buckets must be split."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from selfsame.operators.similarity.edits import (
    BUCKET_SPLIT_THRESHOLD,
    find_single_edit_pairs,
    find_pairs_within_edit_distance,
)
from selfsame.operators.similarity.jaccard import find_similar_sets
from selfsame.operators.similarity.minhash import find_similar_rows
from tests.brute_force import edit_distance, jaccard, trigram_set
from tests.support import make_df, listed

pytestmark = pytest.mark.usefixtures("scalable_plans")


def generate_similar_texts(seed):
    rng = Random(seed)
    prefixes = ["", "", "ANNA "]
    return sorted(
        {
            rng.choice(prefixes) + "".join(rng.choices("AB😀", k=rng.randrange(7)))
            for _ in range(200)
        }
    )


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(1, 2), (2, 2), (2, BUCKET_SPLIT_THRESHOLD)]
)
def test_finds_all_pairs_within_edit_distance(spark, max_edits, crowd):
    blocks = {"one": generate_similar_texts(0), "other": generate_similar_texts(1)}
    df = make_df(
        spark,
        [(block, text) for block in blocks for text in blocks[block]],
        "block string, text string",
    )
    pairs_df = find_pairs_within_edit_distance(df, max_edits, ["block"], crowd)
    assert listed(
        pairs_df.selectExpr("a.block", "a.text AS a", "b.text AS b", "distance")
    ) == [
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= max_edits
    ]


def test_single_edit_pairs_include_adjacent_transpositions(spark):
    def generate_transpositions(text):
        return {
            text[:i] + text[i + 1] + text[i] + text[i + 2 :]
            for i in range(len(text) - 1)
        }

    texts = generate_similar_texts(2)
    pairs_df = find_single_edit_pairs(
        make_df(spark, [(text,) for text in texts], "text string"), crowd=2
    )
    expected = [
        (a, b)
        for a, b in combinations(texts, 2)
        if edit_distance(a, b) == 1 or b in generate_transpositions(a)
    ]
    assert listed(pairs_df.selectExpr("a.text AS a", "b.text AS b")) == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = Random(0)
    rows = [
        (row_id, row_id % 2, rng.sample("ABCDEFGHIJ", rng.randrange(8)))
        for row_id in range(200)
    ]
    df = make_df(spark, rows, "number int, block int, letters array<string>")
    pairs_df = find_similar_sets(df, "letters", ["block"], threshold, tile_rows=10)
    assert listed(
        pairs_df.selectExpr(
            "least(a.number, b.number)", "greatest(a.number, b.number)", "similarity"
        )
    ) == [
        (a, b, round(float(similarity), 9))
        for (a, block_a, letters_a), (b, block_b, letters_b) in combinations(rows, 2)
        if block_a == block_b
        and (similarity := jaccard(set(letters_a), set(letters_b))) >= threshold
    ]


def test_minhash_has_high_recall_near_threshold(spark):
    rng = Random(0)

    def random_text():
        return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=20))

    originals = [(row_id, random_text(), random_text()) for row_id in range(400)]
    mistyped = [
        (row_id, f"{name[:9]}?{name[10:]}", f"{place[:9]}?{place[10:]}")
        for row_id, name, place in originals
    ]
    assert jaccard(
        trigram_set(originals[0][1]), trigram_set(mistyped[0][1])
    ) == Fraction(5, 7)

    df = make_df(spark, originals + mistyped, "number int, name string, place string")
    pairs_df = find_similar_rows(df, {"name": 4, "place": 2}, Fraction(7, 10))
    actual = listed(pairs_df.selectExpr("a.number AS a", "b.number AS b"))
    assert all(a == b for a, b in actual)
    assert len(actual) == len(set(actual)) >= 0.9 * len(originals)
