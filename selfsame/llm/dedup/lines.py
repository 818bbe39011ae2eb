"""Hash-based deduplication of lines, paragraphs and passages.

Texts are split into *units*, which are normalised and hashed. The first occurrence of each digest in the corpus is
kept, and later occurrences are removed from their documents. Only digests and offsets are aggregated, so a line that
appears on every page costs one row per task.

A passage pasted into the middle of a line changes that line's digest, so word n-grams (40 words by default) are also
treated as units. Their end positions depend only on nearby words and are at most 12 words apart. As a result, every
repeated passage longer than 50 words is removed regardless of line wrapping, except for at most 11 words at either end.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    sort_array,
    struct,
)

from selfsame.llm.batches import map_rows
from selfsame.llm.corpus import (
    apply_in_key_batches,
    deduplicate_by_id,
    stored,
    stores_result,
    prepare_texts,
)
from selfsame.llm.hashing import digest, scramble, sliding_reduce
from selfsame.operators.relational import lookup_join

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n\s*\n"

# Whitespace lookup table by code point. The entry after the ideographic space covers all higher code points.
_IS_WHITESPACE = np.array([chr(code).isspace() for code in range(0x3002)])

# Chinese and Japanese have no spaces, so each character from the kana to the last ideograph counts as a word.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF
_UNSPACED_SCRIPT_PATTERN = re.compile(f"[{_FIRST_UNSPACED:c}-{_LAST_UNSPACED:c}]")

_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_SPANS_SCHEMA = "array<struct<start: int, end: int, first_doc_id: bigint>>"

# Maximum distance, in words, between the ends of consecutive n-grams.
_MAX_STRIDE = 12


@dataclass(frozen=True)
class SegmentationConfig:
    """Settings for splitting texts into units.

    Units are compared after NFKC normalisation, case folding and collapsing whitespace. Every non-blank line is a
    unit, regardless of length.

    Attributes:
        ending: Regex that terminates a unit and is removed with it: ``LINE_SEPARATOR`` or ``PARAGRAPH_SEPARATOR``.
        passage_words: Number of words per n-gram unit, or None to use only whole lines.
    """

    ending: str = LINE_SEPARATOR
    passage_words: int | None = 40

    def __post_init__(self) -> None:
        if self.passage_words is not None and self.passage_words < _MAX_STRIDE:
            raise ValueError(f"a run must have at least {_MAX_STRIDE} words")

    def of(self, text: str) -> Iterator[tuple[int, int, bytes]]:
        """Yield start, end and normalised bytes for each line, then each n-gram. An n-gram never matches a line."""
        for start, end, normalised in _pieces(text, re.compile(self.ending)):
            yield start, end, normalised.encode()
        if self.passage_words is not None:
            yield from _anchored_ngrams(text, self.passage_words)


def remove_repeated_units(
    docs: DataFrame,
    units: SegmentationConfig = SegmentationConfig(),
    rank: str | None = None,
) -> DataFrame:
    """Remove duplicate units from each document and report what was removed.

    Returns ``doc_id``, the remaining ``text``, ``n_removed`` (in code points) and the ``removed`` spans from
    ``repeated_units``. Null, empty and fully duplicated texts become empty strings. The package's conventions for ids,
    extra columns and empty tables apply.
    """
    removed = coalesce("removed", array().cast(_SPANS_SCHEMA)).alias("removed")
    rows = prepare_texts(docs).join(repeated_units(docs, units, rank), "doc_id", "left")
    cleaned = rows.select(
        "doc_id",
        length("text").alias("before"),
        _remove_spans(col("text"), removed).alias("text"),
        removed,
    )
    return cleaned.selectExpr(
        "doc_id", "text", "bigint(before - length(text)) AS n_removed", "removed"
    )


def without_repeated_units(
    docs: DataFrame,
    units: SegmentationConfig = SegmentationConfig(),
    rank: str | None = None,
) -> DataFrame:
    """Deduplicate like ``remove_repeated_units``, but return the input columns with only ``text`` changed."""
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    columns = {name: col("row")[name] for name in docs.columns}
    columns["text"] = _remove_spans(columns["text"], col("removed"))
    joined = rows.join(repeated_units(docs, units, rank), "doc_id", "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


@stores_result
def repeated_units(
    docs: DataFrame,
    units: SegmentationConfig = SegmentationConfig(),
    rank: str | None = None,
) -> DataFrame:
    """Return the sorted ``removed`` spans for each ``doc_id`` with duplicate units, merging units that overlap.

    Each span has ``start`` and ``end`` code point offsets into the original text, and the ``first_doc_id`` where its
    first unit originally occurred. Occurrences are ordered by the numeric or timestamp column ``rank`` (ascending,
    nulls last), then ``doc_id``, then offset. If a phrase repeats back to back, the start of the repetition is kept.
    """

    def hash_units(
        doc_id: int, text: str | None, rank_value: float | None
    ) -> Iterator[tuple]:
        seen = set()
        for start, end, normalised in units.of(text or ""):
            unit_hash = digest(normalised)
            yield doc_id, rank_value, unit_hash, start, end, unit_hash in seen
            seen.add(unit_hash)

    rank_col = (
        coalesce(col(rank).cast("double"), lit(float("inf")))
        if rank
        else lit(None).cast("double")
    )
    corpus = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), "text", rank_col.alias("rank"))
    )
    schema = "doc_id bigint, rank double, unit binary, start int, end int, seen_above boolean"
    occurrences = stored(map_rows(corpus, hash_units, schema))

    first_doc_id = (
        F.min(struct("rank", "doc_id"))["doc_id"] if rank else F.min("doc_id")
    )

    def find_duplicates(batch: DataFrame) -> DataFrame:
        unit_counts = batch.groupBy("unit").agg(
            first_doc_id.alias("first_doc_id"), count("*").alias("times")
        )
        # Materialise the repeated digests to free the shuffle data for all digests before the join writes its own.
        # This table grows with the corpus, so the merge hint prevents a broadcast join.
        repeated = stored(unit_counts.filter("times > 1").drop("times"))
        matched = lookup_join(batch, repeated.hint("merge"), ["unit"], "inner")
        return matched.filter("seen_above OR doc_id != first_doc_id").select(
            "doc_id", "start", "end", "first_doc_id"
        )

    return _merge_overlapping_spans(
        apply_in_key_batches(occurrences, "unit", find_duplicates)
    )


def _merge_overlapping_spans(duplicates: DataFrame) -> DataFrame:
    """Merge the overlapping units of each document. All steps share one shuffle."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_no = count_if(col("start") >= col("covered")).over(doc_window)
    first_doc_id = F.min(struct("start", "end", "first_doc_id"))["first_doc_id"].alias(
        "first_doc_id"
    )
    return (
        duplicates.withColumn("covered", prev_max_end)
        .withColumn("span_no", span_no)
        .groupBy("doc_id", "span_no")
        .agg(
            struct(
                F.min("start").alias("start"), F.max("end").alias("end"), first_doc_id
            ).alias("span")
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _normalise_and_casefold(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _pieces(text: str, separator: re.Pattern) -> Iterator[tuple[int, int, str]]:
    for start, end in pairwise(
        [0, *(match.end() for match in separator.finditer(text)), len(text)]
    ):
        if normalised := " ".join(_normalise_and_casefold(text[start:end]).split()):
            yield start, end, normalised


def _anchored_ngrams(text: str, size: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield the n-grams of ``size`` words that end at an anchor, normalised to one word per line."""
    words = _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text).split()
    if len(words) < size:
        return
    normalised = _normalise_and_casefold("\n".join(words)).encode()
    breaks = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord("\n")),
            [len(normalised)],
        ]
    )
    first_idx = _find_anchors(normalised, breaks[size:])
    starts, ends = _word_spans(text)
    bounds = np.column_stack(
        [
            starts[first_idx],
            ends[first_idx + size - 1],
            breaks[first_idx] + 1,
            breaks[first_idx + size],
        ]
    )
    for start, end, normalised_start, normalised_end in bounds.tolist():
        yield start, end, normalised[normalised_start:normalised_end]


def _word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, including one trailing space if present."""
    codes = np.frombuffer(f"\n{text}\n".encode("utf-32-le"), "<u4")
    is_word_char = ~_IS_WHITESPACE.take(codes, mode="clip")
    is_spaced_script = is_word_char & (
        (codes < _FIRST_UNSPACED) | (codes > _LAST_UNSPACED)
    )
    is_boundary = ~(is_spaced_script[:-1] & is_spaced_script[1:])
    ends = np.flatnonzero(is_boundary & is_word_char[:-1])
    return np.flatnonzero(is_boundary & is_word_char[1:]), ends + (
        codes[ends + 1] == ord(" ")
    )


def _find_anchors(normalised: bytes, word_ends: np.ndarray) -> np.ndarray:
    """Return the indices of words that end a sentence or have the minimum hash in a window of ``_MAX_STRIDE`` words.

    Each hash covers the eight bytes up to the end of the word. This is winnowing (Schleimer, Wilkerson and Aiken,
    2003), with sentence endings ranked first.
    """
    trailing_bytes = np.ndarray(len(normalised) - 7, "<u8", normalised, strides=1)[
        word_ends - 8
    ]
    ranks = (
        scramble(trailing_bytes) * ~_IS_SENTENCE_END[trailing_bytes >> np.uint64(56)]
    )
    stride = min(_MAX_STRIDE, len(ranks))
    padding = np.zeros(stride - 1, np.uint64)
    window_minima = np.concatenate(
        [padding, sliding_reduce(ranks, stride, np.minimum), padding]
    )
    return np.flatnonzero(ranks == sliding_reduce(window_minima, stride, np.maximum))


def _remove_spans(text: Column, removed: Column) -> Column:
    def strip_spans(doc_text: str, spans: list[dict]) -> str:
        pieces, position = [], 0
        for span in spans:
            pieces.append(doc_text[position : span["start"]])
            position = span["end"]
        return "".join([*pieces, doc_text[position:]])

    @arrow_udf("string")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned = (
            strip_spans(doc_text.as_py() or "", doc_spans.as_py() or [])
            for doc_text, doc_spans in zip(texts, spans)
        )
        return pa.array(cleaned, pa.string())

    # Mark the UDF nondeterministic so Spark does not rerun it in a second Python process when the result is filtered.
    return strip_spans_udf.asNondeterministic()(text, removed)
