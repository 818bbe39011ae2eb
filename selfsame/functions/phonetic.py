"""Phonetic name matching with the Match Rating Approach (Moore, Kuhns, Trefftzs and Montgomery, 1977)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrays_zip,
    length,
    regexp_replace,
    reverse,
    size,
    split,
    when,
    zip_with,
)

from selfsame.functions.text import ASCII_WHITE_SPACE, delete_characters

CODE_LENGTH = 6


def match_rating_code(name: Column | str) -> Column:
    """Return the phonetic code of an upper-case name, e.g. ``MRJMTH`` for ``MRJOHNSMITH``.

    Removes whitespace, collapses repeated consonants and drops non-leading vowels. Codes longer than six characters
    are cut to the first and last three. Any character other than A, E, I, O and U is treated as a consonant.
    """
    letters = delete_characters(name, ASCII_WHITE_SPACE)
    full_code = regexp_replace(letters, r"(?!\A)[AEIOU]|([^AEIOU])\1++", "$1")
    return regexp_replace(full_code, r"(?s)\A(...).+?(...)\z", "$1$2")


def match_rating(left_code: Column, right_code: Column) -> Column:
    """Return the similarity rating of two codes, from 0 to 6, or null if their lengths differ by three or more.

    Matching characters are removed left to right, and the remaining ones are then compared right to left.
    """
    char_pairs = arrays_zip(
        _characters(left_code).alias("a"), _characters(right_code).alias("b")
    )
    unmatched_pairs = F.filter(
        char_pairs, lambda pair: ~pair["a"].eqNullSafe(pair["b"])
    )
    left_reversed, right_reversed = (
        reverse(array_compact(unmatched_pairs[side])) for side in "ab"
    )
    mismatches = F.filter(
        zip_with(left_reversed, right_reversed, lambda a, b: a.eqNullSafe(b)),
        lambda is_match: ~is_match,
    )
    return when(
        F.abs(length(left_code) - length(right_code)) < 3,
        CODE_LENGTH - size(mismatches),
    )


def minimum_rating(left_code: Column, right_code: Column) -> Column:
    """Return the minimum rating for two codes to match. Shorter codes require a higher rating."""
    total_length = length(left_code) + length(right_code)
    return (
        when(total_length <= 4, 5)
        .when(total_length <= 7, 4)
        .when(total_length <= 11, 3)
        .otherwise(2)
    )


def _characters(code: Column) -> Column:
    return array_remove(split(code, ""), "")
