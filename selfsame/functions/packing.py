"""Pack multiple string columns into one to reduce shuffle size.

Spark adds eight bytes per string field and pads each value to a multiple of eight, which roughly doubles the size of
names and addresses in shuffles, sorts and aggregations. Packing reduces the overhead to one byte per field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED_COLUMN = "packed"

# The two lowest code points and their escape sequences within a value. A lone escape character encodes null.
_SEPARATOR, _ESCAPE = "chr(0)", "chr(1)"
_ESCAPED_SEPARATOR = "chr(1) || chr(2)"
_ESCAPED_ESCAPE = "chr(1) || chr(3)"


def pack_strings(*exprs: str) -> Column:
    """Pack SQL string expressions into one value that preserves equality and, if there are no nulls, sort order."""
    escaped_exprs = (
        f"nvl(replace(replace({expr}, {_ESCAPE}, {_ESCAPED_ESCAPE}), {_SEPARATOR}, {_ESCAPED_SEPARATOR}), {_ESCAPE})"
        for expr in exprs
    )
    return F.expr(f"concat_ws({_SEPARATOR}, {', '.join(escaped_exprs)})").alias(
        PACKED_COLUMN
    )


def get_packed_field(index: int | str) -> Column:
    """Extract the field at the zero-based ``index`` from ``PACKED_COLUMN``."""
    expr = f"nullif(substring_index(substring_index({PACKED_COLUMN}, {_SEPARATOR}, {index} + 1), {_SEPARATOR}, -1), {_ESCAPE})"
    return F.expr(
        f"replace(replace({expr}, {_ESCAPED_SEPARATOR}, {_SEPARATOR}), {_ESCAPED_ESCAPE}, {_ESCAPE})"
    )


def pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the string ``columns`` with ``PACKED_COLUMN``."""
    return df.select("*", pack_strings(*columns)).drop(*columns)


def unpack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse ``pack_columns``. The unpacked ``columns`` are appended after the existing ones."""
    return df.withColumns(
        {column: get_packed_field(index) for index, column in enumerate(columns)}
    ).drop(PACKED_COLUMN)
