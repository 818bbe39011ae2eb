"""Column expressions for cleaning free text. Nulls propagate, and trimming removes spaces only."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    trim,
    upper,
)

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# Punctuation removed from names and addresses. Commas are replaced with a space instead.
DELETED_PUNCTUATION = ".*'\"/!"

# Punctuation ignored when checking whether a string is numeric.
NUMBER_PUNCTUATION = '.,*"-_!'

# Placeholders that source systems use for missing values.
PLACEHOLDERS = ("-", ".", "NULL")


def upper_trim(text: Column | str) -> Column:
    return upper(trim(text))


def lower_trim(text: Column | str) -> Column:
    return lower(trim(text))


def collapse_spaces(text: Column | str) -> Column:
    return regexp_replace(text, " {2,}", " ")


def remove_spaces(text: Column | str) -> Column:
    return replace(text, lit(" "))


def delete_characters(text: Column | str, characters: str) -> Column:
    return regexp_replace(text, f"[{re.escape(characters)}]", "")


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def clean_text(text: Column | str) -> Column:
    """Remove stray punctuation and leading and trailing whitespace. Inner spaces are preserved."""
    without_commas = replace(text, lit(","), lit(" "))
    return btrim(
        delete_characters(without_commas, DELETED_PUNCTUATION), lit(ASCII_WHITE_SPACE)
    )


def is_present(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty. Never returns null."""
    return isnotnull(text) & (octet_length(text) > 0)


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-space character. Never returns null."""
    return isnotnull(text) & (trim(text) != "")


def is_placeholder(text: Column | str) -> Column:
    return upper_trim(text).isin(*PLACEHOLDERS)


def is_numeric(text: Column | str) -> Column:
    """Return whether the text consists of one or more ASCII digits, ignoring ``NUMBER_PUNCTUATION``."""
    return delete_characters(text, NUMBER_PUNCTUATION).rlike(r"\A[0-9]+\z")
