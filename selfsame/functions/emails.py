"""Column expressions for parsing and validating emails. Inputs are expected to be trimmed and lower-cased."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    contains,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    substring_index,
    trim,
    when,
)

from selfsame.functions.text import ASCII_WHITE_SPACE, delete_characters, is_numeric
from selfsame.model import STD_EMAIL

# Punctuation removed from both the local part and the domain.
EMAIL_PUNCTUATION = ",*'\""


def has_at_sign(email: Column | str) -> Column:
    return contains(email, lit("@"))


def is_missing_email(email: Column | str) -> Column:
    return coalesce(email, lit("")).isin("", "null")


def local_part(email: Column | str) -> Column:
    """Return the trimmed substring before the first ``@``."""
    return trim(substring_index(email, "@", 1))


def domain_part(email: Column | str) -> Column:
    """Return the trimmed substring after the first ``@`` and up to the next, or an empty string if there is no ``@``."""
    return trim(regexp_extract(email, "@([^@]*)", 1))


def clean_email_part(part: Column | str) -> Column:
    return delete_characters(part, EMAIL_PUNCTUATION)


def normalise_email(email: Column | str) -> Column:
    """Lower-case a raw or cleaned email and remove all whitespace and stray punctuation."""
    return delete_characters(lower(email), ASCII_WHITE_SPACE + EMAIL_PUNCTUATION)


def standard_email() -> Column:
    """Join the cleaned local part and domain into one address. Return an empty string if the row has no email."""
    return concat_ws("@", *STD_EMAIL)


def email_class(email: Column | str) -> Column:
    """Return the label of the first validation check that the email fails, or ``ok``."""
    return (
        when(is_missing_email(email), "missing")
        .when(~has_at_sign(email), when(is_numeric(email), "number").otherwise("no_at"))
        .when(regexp_like(email, lit("@[^@]*@")), "many_at")
        .when((local_part(email) == "") | (domain_part(email) == ""), "empty_side")
        .when(is_numeric(local_part(email)), "numeric_local")
        .otherwise("ok")
    )
