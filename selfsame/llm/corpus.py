"""Helpers for reading, sampling and filtering documents, and for materialising intermediate results."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from selfsame.functions.similarity import bit_at
from selfsame.operators.relational import count_by, union_all
from selfsame.session import temporary_settings
from selfsame.sources.scratch import as_table, scratch_scope

# Intermediate results are about as large as the corpus, so compress them with zstd and clean up their shuffle
# files as soon as they are written.
_STORAGE_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Bloom filter size in 64-bit words, which also caps the number of rows that ``split_by_bloom_filter`` broadcasts.
_FILTER_WORDS = 1 << 21

# Number of batches into which ``apply_in_key_batches`` splits a table.
NUM_KEY_BATCHES = 4

Arguments = ParamSpec("Arguments")


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared scratch directory, where they survive executor loss, and read them back."""
    with temporary_settings(rows.sparkSession, _STORAGE_CONFIG):
        return as_table(rows)


def stores_result(
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate ``step`` to materialise its result and then delete the intermediate results that it wrote."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(stored, step(*args, **kwargs))

    return wrapper


def apply_in_key_batches(
    rows: DataFrame, key: str, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split the materialised ``rows`` into batches by a hash of ``key``, apply ``step`` to each, and union the results.

    ``step`` must process each key independently. Each batch's result is materialised before the next batch starts,
    so only one batch's shuffle files are on disk at a time.
    """
    key_bucket = pmod(xxhash64(key), lit(NUM_KEY_BATCHES))
    return union_all(
        stored(step(rows.filter(key_bucket == batch_index)))
        for batch_index in range(NUM_KEY_BATCHES)
    )


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate by it, keeping the row with the greatest ``content_column``.

    Only the keys are shuffled unless there are duplicates.
    """
    keyed_df = rows.filter(isnotnull(key))
    if count_by(keyed_df, [key], "copies").filter("copies > 1").isEmpty():
        return keyed_df
    sort_key = struct(col(content_column), to_json(struct("*")))
    return (
        keyed_df.groupBy(key)
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return a unique bigint ``doc_id`` and a non-null ``text`` for each document."""
    return deduplicate_by_id(docs.select("doc_id", "text")).selectExpr(
        "bigint(doc_id) AS doc_id", "nvl(text, '') AS text"
    )


def split_by_bloom_filter(
    docs: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents, without shuffling them, into possible matches and definite non-matches for ``ids_df``.

    Uses a fixed-size, single-hash Bloom filter on ``doc_id``, so an exact join must follow. It keeps most texts out of
    that join for up to roughly a hundred million ids. Beyond that the false positive rate keeps rising, but there
    are never false negatives.
    """
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    word_index = pmod(shiftright(id_hash, 6), lit(_FILTER_WORDS)).alias("word")
    bloom_df = ids_df.groupBy(word_index).agg(bit_or(bit_at(id_hash)).alias("bits"))
    probe_df = docs.select(
        struct("*").alias("row"), word_index, bit_at(id_hash).alias("bit")
    )
    probe_df = probe_df.join(broadcast(bloom_df), "word", "left")
    is_hit = expr("(bit & zeroifnull(bits)) != 0")
    return probe_df.filter(is_hit).select("row.*"), probe_df.filter(~is_hit).select(
        "row.*"
    )


def drop_rejected(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag in ``decisions_df`` is false, preserving all columns."""
    rejected_ids_df = decisions_df.filter("NOT kept").select("doc_id")
    candidates_df, unmatched_df = split_by_bloom_filter(
        deduplicate_by_id(docs), rejected_ids_df
    )
    return unmatched_df.unionByName(
        candidates_df.join(rejected_ids_df, "doc_id", "left_anti")
    )


def sample_labelled_documents(
    corpus: DataFrame, labels_df: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Null labels are ignored, and a document with several labels gets the maximum. The label sample is bounded,
    so it is broadcast to avoid shuffling the corpus.
    """
    doc_labels_df = (
        labels_df.select("doc_id", label)
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    return corpus.join(
        broadcast(doc_labels_df.orderBy(xxhash64("doc_id")).limit(max_rows)), "doc_id"
    )
