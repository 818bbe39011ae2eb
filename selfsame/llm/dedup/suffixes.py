"""Exact substring deduplication using a depth-limited MSD radix sort of all suffixes.

To find repeated substrings of ``window`` bytes, suffixes only need to be sorted by their first ``window`` bytes. They
are bucketed by their most significant digit, each bucket by the next digit, and so on. A suffix in a singleton bucket
is unique and is pruned from the sort; the buckets that remain at full depth are the repeated windows.

Shuffling one row per suffix would be too expensive, and grouping by leading bytes causes heavy skew. The leading digit
of a window is therefore its *minimiser*, the minimum hash of its shorter substrings (Roberts et al., 2004). Identical
windows share a minimiser, as do most adjacent windows, which are shuffled together as one *segment* of text:

1. Group segments by minimiser, without their content. Most groups are singletons and need no further processing.
2. Shuffle the remaining segments with their content, deduplicating and counting identical ones.
3. Split oversized groups by the minimiser of progressively longer substrings, up to the whole window.
4. Sort each group's suffixes within a task, four bytes per pass. Equality is never decided by a hash alone.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    pmod,
    xxhash64,
)

from selfsame.llm.batches import compress_texts, decompress_text, map_rows
from selfsame.llm.corpus import stored, stores_result, prepare_texts
from selfsame.llm.hashing import rolling_hashes, sliding_reduce, expand_run_lengths
from selfsame.operators.relational import count_by, lookup_join, union_all

WINDOW_BYTES = 200

# Maximum distinct segments in a group before it is split, and the approximate number of segments per sort batch.
SEGMENTS_PER_GROUP = 1_000

# Number of windows of a text to hash at a time.
_WINDOWS_PER_CHUNK = 1 << 16
_MINIMISER_BYTES = 4

_SEGMENTS_SCHEMA = (
    "digit bigint, content binary, doc_id bigint, start int, copies bigint"
)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    group_stretches: int = SEGMENTS_PER_GROUP,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document; windows never span documents.
    Returns ``doc_id``, the UTF-8 length ``n_bytes``, the maximal ``removed`` byte spans, and the ``kept`` bytes, which
    may end mid-character. Nothing is removed from texts that are null, empty or shorter than the window. The package's
    conventions for ids, extra columns and empty tables apply.
    """
    if window < 1:
        raise ValueError("the window must have at least one byte")
    corpus = prepare_texts(docs)
    docs_with_bounds = compress_texts(corpus).join(
        _unique_windows(corpus, window, group_stretches), "doc_id", "left"
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
    return map_rows(docs_with_bounds, partial(_remove_repeated_spans, window), schema)


@stores_result
def _unique_windows(corpus: DataFrame, window: int, group_stretches: int) -> DataFrame:
    """Return, per ``doc_id``, the ``bounds`` of the offset ranges in which unique windows start."""
    anchors = sorted({math.ceil(window * quarters / 4) for quarters in (1, 2, 3, 4)})
    singleton_bounds = stored(
        _collect_bounds_by_document(_unique_segments(corpus, window, anchors[0]))
    )
    unresolved = compress_texts(corpus).join(singleton_bounds, "doc_id", "left")
    candidates = map_rows(
        unresolved, partial(_unresolved_segments, window, anchors[0]), _SEGMENTS_SCHEMA
    )
    ranges = []
    for next_anchor in (*anchors[1:], None):
        segments = stored(
            candidates.groupBy("digit", "content").agg(
                F.min("doc_id").alias("doc_id"),
                F.min("start").alias("start"),
                F.sum("copies").alias("copies"),
            )
        )
        skewed_keys = stored(
            count_by(segments, ["digit"], "size").filter(col("size") > group_stretches)
        )
        batches = (
            math.ceil(segments.count() / max(group_stretches, SEGMENTS_PER_GROUP)) or 1
        )
        if next_anchor is None or skewed_keys.isEmpty():
            ranges.append(_sort_groups(segments, window, batches))
            break
        ranges.append(
            _sort_groups(
                lookup_join(segments, skewed_keys, ["digit"], "left_anti"),
                window,
                batches,
            )
        )
        skewed_segments = lookup_join(
            segments, skewed_keys, ["digit"], "left_semi"
        ).drop("digit")
        candidates = map_rows(
            skewed_segments,
            partial(_split_segment, window, next_anchor),
            _SEGMENTS_SCHEMA,
        )

    all_bounds = union_all(
        [singleton_bounds, _collect_bounds_by_document(union_all(ranges))]
    )
    return all_bounds.groupBy("doc_id").agg(
        flatten(collect_list("bounds")).alias("bounds")
    )


def _collect_bounds_by_document(ranges: DataFrame) -> DataFrame:
    """Collect range bounds per document. The ranges do not overlap, so sorting restores the start/end pairs."""
    return ranges.groupBy("doc_id").agg(
        concat(collect_list("start"), collect_list("end")).alias("bounds")
    )


def _unique_segments(corpus: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return the segments that have a unique minimiser and cannot contain duplicate windows."""

    def extract_segment_metadata(doc_id: int, text: str) -> Iterator[tuple]:
        return (
            (doc_id, *chunk) for chunk in find_segments(text.encode(), window, anchor)
        )

    schema = "doc_id bigint, digit array<bigint>, start array<int>, end array<int>, sightings array<int>"
    return (
        map_rows(corpus, extract_segment_metadata, schema)
        .select("doc_id", inline(arrays_zip("digit", "start", "end", "sightings")))
        .groupBy("digit")
        .agg(
            F.sum("sightings").alias("sightings"),
            *(F.min(name).alias(name) for name in ("doc_id", "start", "end")),
        )
        .filter("sightings = 1")
    )


def find_segments(
    data: bytes, window: int, anchor: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per chunk, the runs of windows that share a minimiser over substrings of ``anchor`` bytes.

    Each run has its minimiser, the range of its window start offsets, and the minimiser's count within the chunk.
    """
    for base in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = rolling_hashes(
            data[base : base + _WINDOWS_PER_CHUNK + window - 1], anchor
        ).view(np.int64)
        minimisers = sliding_reduce(hashes, window - anchor + 1, np.minimum)
        is_start = np.append(True, minimisers[1:] != minimisers[:-1])
        # The minimiser never changes in periodic text, so force splits to limit the segment length.
        is_start[window::window] |= (
            minimisers[window::window] == minimisers[:-window:window]
        )
        starts = np.flatnonzero(is_start)
        digits = minimisers[starts]
        sorted_hashes = np.sort(hashes[hashes <= minimisers.max()])
        counts = np.searchsorted(sorted_hashes, digits, "right") - np.searchsorted(
            sorted_hashes, digits
        )
        bounds = (np.append(starts, len(minimisers)) + base).astype(np.int32)
        yield digits, bounds[:-1], bounds[1:], counts.astype(np.int32)


def _unresolved_segments(
    window: int, anchor: int, doc_id: int, frame: bytes, bounds: np.ndarray | None
) -> Iterator[tuple]:
    data = decompress_text(frame)
    for start, end in _complement_ranges(bounds, len(data) - window + 1):
        yield from _split_segment(
            window, anchor, data[start : end + window - 1], doc_id, start, 1
        )


def _split_segment(
    window: int, anchor: int, content: bytes, doc_id: int, offset: int, copies: int
) -> Iterator[tuple]:
    for digits, starts, ends, _ in find_segments(content, window, anchor):
        for digit, start, end in zip(digits.tolist(), starts.tolist(), ends.tolist()):
            yield digit, content[
                start : end + window - 1
            ], doc_id, offset + start, copies


def _complement_ranges(bounds: np.ndarray | None, n_windows: int) -> list[list[int]]:
    gaps = (
        np.concatenate([[0], [] if bounds is None else np.sort(bounds), [n_windows]])
        .astype(int)
        .reshape(-1, 2)
    )
    return gaps[gaps[:, 0] < gaps[:, 1]].tolist()


def _sort_groups(stretches: DataFrame, window: int, batches: int) -> DataFrame:
    """Return the ranges of unique windows. These occur only in non-duplicated segments, whose location is preserved."""

    def find_unique_ranges(batch: pa.Table) -> pa.Table:
        segment_ids, offsets, repeated = find_repeated_windows(
            batch["digit"].to_numpy(), batch["content"].to_pylist(), window
        )
        unique = ~repeated & (batch["copies"].to_numpy()[segment_ids] == 1)
        continues = np.append(unique[:-1] & unique[1:] & (offsets[1:] > 0), False)
        first_idx = np.flatnonzero(unique & ~np.roll(continues, 1))
        last_idx = np.flatnonzero(unique & ~continues)
        starts = (batch["start"].to_numpy()[segment_ids] + offsets).astype(np.int32)
        doc_ids = batch["doc_id"].to_numpy()[segment_ids[first_idx]]
        return pa.table(
            {"doc_id": doc_ids, "start": starts[first_idx], "end": starts[last_idx] + 1}
        )

    batched = stretches.withColumn(
        "batch", pmod(xxhash64("digit"), lit(batches))
    ).groupBy("batch")
    return batched.applyInArrow(find_unique_ranges, "doc_id bigint, start int, end int")


def find_repeated_windows(
    digits: np.ndarray, contents: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Radix sort the segments' suffixes to a depth of ``window`` bytes, initially bucketed by leading ``digits``.

    Returns each window's segment index, its offset within that segment, and whether it has a duplicate.
    """
    sizes = np.array([len(content) for content in contents])
    segment_ids, offsets = expand_run_lengths(sizes - window + 1)
    suffixes = (np.cumsum(sizes) - sizes)[segment_ids] + offsets
    data = b"".join([*contents, bytes(_MINIMISER_BYTES)])
    digit_at = np.ndarray(sizes.sum(), ">u4", data, strides=(1,)).astype(np.int64)

    candidates = suffixes
    groups = np.unique(digits, return_inverse=True)[1][segment_ids]
    for depth in range(0, window, _MINIMISER_BYTES):
        if not len(candidates):
            break
        excess_bytes = max(0, depth + _MINIMISER_BYTES - window)
        keys = (
            groups << 8 * _MINIMISER_BYTES
            | digit_at[candidates + depth] >> 8 * excess_bytes
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        has_duplicate_key = ~(is_boundary[:-1] & is_boundary[1:])
        candidates = candidates[order[has_duplicate_key]]
        groups = np.cumsum(is_boundary[:-1][has_duplicate_key])

    repeated = np.zeros(len(data), bool)
    repeated[candidates] = True
    return segment_ids, offsets, repeated[suffixes]


def _remove_repeated_spans(
    window: int, doc_id: int, frame: bytes, bounds: np.ndarray | None
) -> Iterator[tuple]:
    data, spans = decompress_text(frame), []
    for start, end in _complement_ranges(bounds, len(data) - window + 1):
        merge_with_previous = spans and start <= spans[-1][1]
        spans.append(
            (spans.pop()[0] if merge_with_previous else start, end + window - 1)
        )
    kept_bounds = [0, *(bound for span in spans for bound in span), len(data)]
    yield doc_id, len(data), spans, b"".join(
        data[start:end] for start, end in zip(kept_bounds[::2], kept_bounds[1::2])
    )
