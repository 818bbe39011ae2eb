"""Column expressions for standardising addresses and postcodes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    isnotnull,
    regexp_replace,
    trim,
    upper,
    when,
)

from selfsame.functions.text import (
    PLACEHOLDERS,
    clean_text,
    collapse_spaces,
    upper_trim,
)


def concat_address_lines(*lines: Column | str) -> Column:
    """Join address lines with a space. Null lines are treated as empty, so their separators are preserved."""
    return array_join(array(*lines), " ", null_replacement="")


def standardise_address(*lines: Column | str) -> Column:
    return clean_text(upper(concat_address_lines(*lines)))


def standardise_post_code(post_code: Column | str) -> Column:
    return upper_trim(collapse_spaces(post_code))


def is_usable_post_code(post_code: Column | str) -> Column:
    """Return whether a raw postcode is neither blank nor a placeholder. Never returns null."""
    return isnotnull(post_code) & ~upper_trim(post_code).isin("", *PLACEHOLDERS)


def clean_post_code(post_code: Column | str) -> Column:
    """Clean and upper-case a raw postcode and collapse its whitespace. Return null if it has no non-zero digit."""
    normalised = trim(regexp_replace(clean_text(upper(post_code)), r"[\s\xa0]+", " "))
    return when(normalised.rlike("[1-9]"), normalised)
