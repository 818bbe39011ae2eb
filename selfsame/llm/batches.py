"""Apply Python functions to size-bounded Arrow batches, and compress texts to reduce shuffle size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate bytes of input held as Python objects at a time, along with their results.
_SLICE_BYTES = 1 << 20

# Estimated per-row overhead, excluding string and binary values.
_ROW_BYTES = 64


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, with one argument per column. Integer arrays are passed as NumPy arrays."""
    return map_slices(
        df,
        lambda *columns: chain.from_iterable(map(func, *columns)),
        schema,
        _SLICE_BYTES,
    )


def map_slices(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str, slice_bytes: int
) -> DataFrame:
    """Like ``map_rows``, but call ``func`` with the columns of each slice of about ``slice_bytes``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, slice_bytes):
                if results := list(func(*map(_column_values, batch_slice.columns))):
                    columns = [
                        pa.array(column, field.type)
                        for column, field in zip(zip(*results), arrow_schema)
                    ]
                    yield pa.record_batch(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)


def slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices that exceed ``slice_bytes`` by at most their last row.

    A ``frame`` column is measured by its uncompressed size.
    """
    row_sizes = np.full(batch.num_rows, _ROW_BYTES)
    for name, column in zip(batch.column_names, batch.columns):
        if name == "frame":
            row_sizes += np.array(
                [zstandard.frame_content_size(frame.as_py()) for frame in column], int
            )
        elif column.type in (pa.string(), pa.binary()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    slice_starts = np.unique(
        (np.cumsum(row_sizes) - row_sizes) // slice_bytes, return_index=True
    )[1].tolist()
    return (
        batch[start:end] for start, end in pairwise([*slice_starts, batch.num_rows])
    )


def _column_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def compress_texts(corpus: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``frame``, the Zstandard-compressed text, which roughly halves the shuffle size."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            frames = pa.array(
                (compress(text.as_py()) for text in batch["text"].cast(pa.binary())),
                pa.binary(),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "frame": frames})

    return corpus.mapInArrow(compress_batches, "doc_id bigint, frame binary")


def decompress_text(frame: bytes) -> bytes:
    """Decompress a frame produced by ``compress_texts`` into UTF-8 bytes."""
    return zstandard.decompress(frame)
