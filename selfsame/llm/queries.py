"""Jobs that run each operator on a full table with production parameters and return easily comparable results.

Every job takes a Spark session and the location of the ``documents``, ``labels`` and ``pages`` tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size, when

from selfsame.llm.dedup.exact import find_exact_copies
from selfsame.llm.dedup.lines import remove_repeated_units
from selfsame.llm.dedup.near import find_near_copies
from selfsame.llm.dedup.suffixes import remove_repeated_windows
from selfsame.llm.html.density import extract_main_text
from selfsame.llm.quality.ordinal import fit_ordinal_model, grade_documents
from selfsame.llm.quality.rules import apply_host_rules
from selfsame.llm.tokens.bpe import encode_documents
from selfsame.llm.tokens.encoder import resolve_tokenizer_path
from selfsame.llm.tokens.packing import pack_documents
from selfsame.llm.toxicity.scoring import fit_toxicity, score_toxicity
from selfsame.sources.warehouse import read_table

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

TOXICITY_THRESHOLD = 0.7

# Training suitability grades: low quality, high quality but toxic, and high quality and non-toxic.
JUNK, TAINTED, GOOD = 0, 1, 2


def is_held_out() -> Column:
    """Flag the holdout set: the third of the documents whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and the clauses that contribute to it."""
    docs = read_table(spark, source, DOCUMENTS)
    model = fit_toxicity(docs, read_table(spark, source, LABELS).filter(~is_held_out()))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(), "score", predicted, "evidence", "clauses"
    )


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's expected grade and its probability of exceeding ``JUNK``, which determines ``kept``."""
    docs = read_table(spark, source, DOCUMENTS)
    quality, toxic = col("quality"), col("toxic")
    grade = when(quality == 0, JUNK).when(
        quality == 1, when(toxic == 1, TAINTED).when(toxic == 0, GOOD)
    )
    ratings = (
        read_table(spark, source, LABELS)
        .filter(~is_held_out())
        .select("doc_id", grade.alias("grade"))
    )
    return grade_documents(
        docs, fit_ordinal_model(docs, ratings), min_grade=TAINTED
    ).select("*", is_held_out())


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_table(spark, source, PAGES)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    return find_exact_copies(read_table(spark, source, DOCUMENTS))


def token_round_trips(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_folder)
    return encode_documents(
        read_table(spark, source, DOCUMENTS), tokenizer_path, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
    )


def repeated_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and a digest of the remainder."""
    return remove_repeated_windows(read_table(spark, source, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a minimum similarity of 0.8."""
    return find_near_copies(read_table(spark, source, DOCUMENTS))


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_folder)
    return with_placement(
        pack_documents(
            read_table(spark, source, DOCUMENTS), tokenizer_path, END_OF_DOCUMENT
        )
    ).drop("ids")


def with_placement(segments: DataFrame) -> DataFrame:
    """Add a checksum and sequence offset to packed segments. The offset is 0 because each sequence has one segment."""
    checksum = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("bigint").alias("offset")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def host_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text metrics, and whether it passes the base rules and comes from an accepted host."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_host_rules(read_table(spark, source, DOCUMENTS))
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected"
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines and passages that appear in an earlier document, and report their positions."""
    return remove_repeated_units(read_table(spark, source, DOCUMENTS))
