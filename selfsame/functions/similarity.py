"""String and set similarity measures. Sets are represented as arrays of distinct elements."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    bit_count,
    call_function,
    concat,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
    zip_with,
)


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams of a string."""
    trigram_arrays = (
        regexp_extract_all(substr(text, lit(start)), lit("(?s)..."), 0)
        for start in (1, 2, 3)
    )
    return array_distinct(concat(*trigram_arrays))


def words(text: Column | str) -> Column:
    """Return the distinct space-separated tokens of a string."""
    return array_distinct(regexp_extract_all(text, lit("[^ ]+"), 0))


def is_adjacent_transposition(left: Column, right: Column) -> Column:
    """Return whether two strings differ by exactly one transposition of adjacent code points."""
    left_chars = split(left, "")
    right_chars = split(right, "")
    diff_mask = array_join(
        zip_with(
            left_chars, right_chars, lambda a, b: when(a == b, "=").otherwise("x")
        ),
        "",
    )
    return diff_mask.rlike("^=*xx=*$") & (
        sort_array(left_chars) == sort_array(right_chars)
    )


def bit_at(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def fingerprint(elements: Column | str) -> Column:
    """Return a struct of the set's size and a 64-bit bitmap in which each element's hash toggles one bit."""
    bits = aggregate(
        elements,
        lit(0).cast("bigint"),
        lambda acc, x: acc.bitwiseXOR(bit_at(xxhash64(x))),
    )
    return struct(size(elements).alias("size"), bits.alias("bits"))


def may_reach_jaccard_threshold(
    left: Column, right: Column, threshold: Fraction
) -> Column:
    """Return false if two fingerprints prove that the Jaccard similarity of their sets is below ``threshold``.

    The Hamming distance between the bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    min_diff_size = bit_count(left["bits"].bitwiseXOR(right["bits"]))
    min_diff_size = greatest(min_diff_size, F.abs(left["size"] - right["size"]))
    return (
        min_diff_size * max_diff_ratio.denominator
        <= (left["size"] + right["size"]) * max_diff_ratio.numerator
    )


def jaccard_from_counts(
    overlap: Column, left_size: Column, right_size: Column, threshold: Fraction
) -> Column:
    """Compute Jaccard similarity from the intersection and set sizes. Return null if it is below ``threshold``."""
    union_size = left_size + right_size - overlap
    return when(
        overlap * threshold.denominator >= union_size * threshold.numerator,
        try_divide(overlap, union_size),
    )
