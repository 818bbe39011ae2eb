"""Sets of source lines represented as bitmaps.

The lines of a file are read together and densely numbered, so up to 64 of them are packed into one word before
the shuffle. Counting and comparing lines then shuffles far fewer rows and is still exact. The word index is part
of the grouping key, so a huge file is distributed across tasks like many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    bit_get,
    bitwise_not,
    col,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
    zeroifnull,
)

from selfsame.functions.similarity import bit_at

LINES_PER_WORD = 64


def line_word_index() -> Column:
    """Return the index (``word_no``) of the bitmap word that holds the row's line."""
    return shiftright("dl_line_no", 6).alias("word_no")


def line_bit(condition: Column | None = None) -> Column:
    """Return the line's bit mask, or 0 if ``condition`` is given and not met. Aggregate with ``bit_or``."""
    bit = bit_at(col("dl_line_no"))
    return bit if condition is None else when(condition, bit).otherwise(0)


def count_lines(bitmap: Column | str) -> Column:
    """Return an aggregate expression that counts the lines set in ``bitmap``."""
    return zeroifnull(F.sum(bit_count(bitmap)))


def bitmap_to_line_ranges(df: DataFrame, bitmap_col: str) -> DataFrame:
    """Replace ``word_no`` and ``bitmap_col`` with the ``first_line`` and ``last_line`` of each run of set bits."""
    bits = col(bitmap_col)
    range_starts = _line_numbers(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))))
    range_ends = _line_numbers(
        bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1)))
    )
    ranges = arrays_zip(range_starts.alias("first_line"), range_ends.alias("last_line"))
    return df.select("*", inline(ranges)).drop("word_no", bitmap_col)


def _line_numbers(bitmap: Column) -> Column:
    offsets = F.filter(
        sequence(lit(0), lit(LINES_PER_WORD - 1)),
        lambda offset: bit_get(bitmap, offset) == 1,
    )
    return transform(offsets, lambda offset: col("word_no") * LINES_PER_WORD + offset)
