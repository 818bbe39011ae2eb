"""Row numbering and sorted-neighbourhood pairing, without sending a whole table or hot key to a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    split,
    struct,
    when,
)

from selfsame.functions.packing import PACKED_COLUMN, pack_columns, unpack_columns
from selfsame.operators.relational import drop_duplicates_within_batches
from selfsame.sources.scratch import as_table, materialise

# monotonically_increasing_id() stores the row index in these low bits, and the partition id above them.
_INDEX_BITS = 33

# Number of rows per window block in sorted_neighbour_pairs.
BLOCK_ROWS = 1_000

# How numbered rows are materialised: ``materialise`` is faster, while ``as_table`` uses far less space for strings.
Store = Callable[[DataFrame], DataFrame]


def with_unique_id(
    df: DataFrame, output_col: str, store: Store = materialise
) -> DataFrame:
    """Add an arbitrary unique non-negative id to each row and materialise the result. Requires no shuffle."""
    return store(df.withColumn(output_col, monotonically_increasing_id()))


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from ``start``, sorted ascending by ``order_by``."""
    return number_rows_in_partition_order(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
        output_col,
        start,
    )


def number_distinct_texts(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Deduplicate rows of non-null strings and number them like ``number_rows``, ordered by all columns.

    A single shuffle both deduplicates and sorts. Duplicates are reduced before it so that a frequent row cannot
    overload a task. ``df`` is read twice, so it should be materialised.
    """
    distinct_df = (
        drop_duplicates_within_batches(pack_columns(df, df.columns))
        .repartitionByRange(PACKED_COLUMN)
        .distinct()
    )
    return number_rows_in_partition_order(
        unpack_columns(distinct_df.sortWithinPartitions(PACKED_COLUMN), df.columns),
        output_col,
        start,
        as_table,
    )


def number_rows_in_partition_order(
    df: DataFrame, output_col: str, start: int = 1, store: Store = materialise
) -> DataFrame:
    """Number rows like ``number_rows``, but in their existing partition order. Requires no shuffle.

    Rows are materialised with their index within the partition. Only one count per partition is collected, to
    compute the partition offsets. Materialising keeps the row numbers stable for every reader, even after
    executor loss.
    """
    indexed_df = with_unique_id(df, output_col, store)
    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    row_index = col(output_col).bitwiseAND((1 << _INDEX_BITS) - 1)

    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    # Encode the offsets as one string so that the plan has a single literal even with many partitions.
    partition_offsets = split(lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    return indexed_df.select(
        (get(partition_offsets, partition_id) + row_index).alias(output_col),
        *df.columns,
    )


def sorted_neighbour_pairs(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    reach: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Pair the ``columns`` of each row ``a`` with those of each of the next ``reach`` rows ``b``, at distance ``gap``.

    The sorted rows are split into equal-sized blocks, each overlapping the first rows of the next. A window
    therefore never spans more than one block, however skewed the leading sort columns are.
    """
    if not 0 < reach <= block_rows:
        raise ValueError(f"reach must lie between 1 and {block_rows}")
    primary_block = expr(f"position div {block_rows}")
    blocks = when(
        col("position") % block_rows < reach, array(primary_block, primary_block - 1)
    ).otherwise(array(primary_block))
    block_window = Window.partitionBy("block_no").orderBy("position")
    return (
        number_rows(df, order_by, "position", start=0)
        .select(
            "position", struct(*columns).alias("a"), explode(blocks).alias("block_no")
        )
        .withColumn(
            "successors",
            array(*(lead("a", gap).over(block_window) for gap in range(1, reach + 1))),
        )
        .filter(col("block_no") == primary_block)
        .select("a", posexplode("successors").alias("index", "b"))
        .filter("b IS NOT NULL")
        .selectExpr("a", "b", "index + 1 AS gap")
    )
