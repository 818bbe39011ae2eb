"""Corpus pipeline: quality filtering, exact, near-duplicate and line-level deduplication, and sequence packing.

Every stage takes a session, the output of the previous stage, and the location of the input tables. All but the
last preserve their input columns. The edge-case handling documented in ``selfsame.llm`` applies to every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from selfsame.llm.corpus import deduplicate_by_id, stored, drop_rejected
from selfsame.llm.dedup.exact import find_exact_copies
from selfsame.llm.dedup.lines import without_repeated_units
from selfsame.llm.dedup.near import find_near_copies
from selfsame.llm.quality.rules import apply_host_rules
from selfsame.llm.queries import (
    DOCUMENTS,
    END_OF_DOCUMENT,
    WORD_TOKENIZER,
    with_placement,
)
from selfsame.llm.tokens.encoder import resolve_tokenizer_path
from selfsame.llm.tokens.packing import pack_documents
from selfsame.sources.scratch import scratch_scope
from selfsame.sources.warehouse import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base quality rule (including null and empty texts) or come from a rejected source."""
    return drop_rejected(docs, apply_host_rules(deduplicate_by_id(docs)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id. Null and empty texts are equal."""
    return drop_rejected(docs, find_exact_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_rejected(docs, find_near_copies(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated text after its first occurrence, recompute ``n_chars``, and drop documents left blank."""
    deduped_df = without_repeated_units(docs).filter(col("text").rlike(r"\S"))
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence. A null or empty text yields only the end-of-document token."""
    return with_placement(
        pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_lines),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialised as Parquet in the shared scratch directory. Only the packed sequences are
    retained afterwards.
    """
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, DOCUMENTS)
    with scratch_scope():
        for _, stage in cleaning_stages:
            docs = stored(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)
