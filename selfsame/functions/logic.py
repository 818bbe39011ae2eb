"""Predicates over multiple columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from selfsame.model import LINEAGE_KEY


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column | str) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def all_present(*columns: str) -> Column:
    """Return whether all the string columns are non-null and non-empty. Never returns null."""
    return expr(
        " AND ".join(f"{column} IS NOT NULL AND {column} != ''" for column in columns)
    )


def has_lineage() -> Column:
    """Return whether the row belongs to a record, i.e. all its lineage key columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in LINEAGE_KEY))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid overflow, so that fractions can be compared exactly."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
