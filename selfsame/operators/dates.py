"""Helpers for a table's distinct dates. The list has at most one entry per calendar day, regardless of row count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, get, lit, to_date


def distinct_dates(df: DataFrame, column: str = "record_date") -> list[date]:
    """Collect the distinct non-null dates in a column, in ascending order."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def is_in_dates(dates: Sequence[date], column: str = "record_date") -> Column:
    """Build an ``IN`` predicate over ``dates`` that supports partition and row group pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{column} IN ({literals})") if dates else lit(False)


def date_index(dates: Sequence[date], date_col: Column | str = "record_date") -> Column:
    """Return the zero-based index of ``date_col`` in ``dates``."""
    return (array_position(_to_date_array(dates), to_date(date_col)) - 1).cast("int")


def date_at(dates: Sequence[date], index: Column) -> Column:
    """Return the date at ``index`` in ``dates``, or null if the index is out of bounds."""
    return get(_to_date_array(dates), index)


def _to_date_array(dates: Sequence[date]) -> Column:
    return lit(list(dates)).cast("array<date>")
