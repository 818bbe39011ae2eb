"""Tests for the handling of IDs, nulls, extra columns and empty input shared by all operators."""

import pyarrow as pa
import pytest
import zstandard

from selfsame.llm import corpus
from selfsame.llm.batches import slice_batch
from selfsame.llm.corpus import (
    deduplicate_by_id,
    split_by_bloom_filter,
    stored,
    stores_result,
    drop_rejected,
)
from selfsame.llm.dedup.exact import find_exact_copies
from selfsame.llm.dedup.lines import remove_repeated_units
from selfsame.llm.dedup.near import find_near_copies
from selfsame.llm.dedup.suffixes import remove_repeated_windows
from selfsame.llm.html.density import extract_main_text
from selfsame.llm.quality.ordinal import fit_ordinal_model, grade_documents
from selfsame.llm.quality.rules import apply_host_rules
from selfsame.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from selfsame.llm.tokens.bpe import encode_documents
from selfsame.llm.tokens.encoder import resolve_tokenizer_path
from selfsame.llm.tokens.packing import pack_documents
from selfsame.llm.toxicity.scoring import fit_toxicity, score_toxicity
from selfsame.sources.files import path_exists
from tests.llm.corpora import generate_prose
from tests.support import make_df, listed

OPERATORS = {
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    ),
    "grades": lambda docs: grade_documents(
        docs,
        fit_ordinal_model(docs, docs.selectExpr("doc_id", "doc_id % 3 AS grade")),
        1,
    ),
    "pages": lambda docs: extract_main_text(
        docs.selectExpr("*", "doc_id AS page_id", "source AS url", "text AS html")
    ),
    "exact copies": find_exact_copies,
    "encoding": lambda docs: encode_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER)
    ),
    "windows": remove_repeated_windows,
    "near copies": find_near_copies,
    "packing": lambda docs: pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), 2
    ).drop("sequence_id"),
    "host rules": apply_host_rules,
    "lines": remove_repeated_units,
}

DOCS_SCHEMA = "doc_id bigint, text string, source string"
CONFLICTING_COLUMNS = "kept score rank host bucket component content frame ids start removed size row label words copies".split()


def run_operator(name, docs):
    table = OPERATORS[name](docs).toArrow()
    return table.schema.names, sorted(map(repr, table.to_pylist()))


@pytest.mark.parametrize("name", OPERATORS)
def test_duplicate_ids_null_ids_and_extra_columns_do_not_affect_output(spark, name):
    clean_rows = [
        (1, generate_prose(1, 80), "a"),
        (2, generate_prose(1, 80), "a"),
        (3, "zz " + generate_prose(2, 30), None),
        (4, "", "b"),
        (5, "", "b"),
    ]
    extra_rows = [
        clean_rows[0],
        clean_rows[0],
        (3, generate_prose(1, 80), "a"),
        (3, None, "a"),
        (None, generate_prose(2, 30), "a"),
        (None, None, None),
    ]
    dirty_df = make_df(
        spark, [*clean_rows[:4], (5, None, "b"), *extra_rows], DOCS_SCHEMA
    ).coalesce(2)
    dirty_df = dirty_df.selectExpr(
        "*", *(f"map('a', NULL) AS {column}" for column in CONFLICTING_COLUMNS)
    )

    columns, rows = run_operator(
        name, make_df(spark, clean_rows, DOCS_SCHEMA).coalesce(2)
    )
    assert len(rows) >= len(clean_rows)
    assert run_operator(name, dirty_df) == (columns, rows)
    assert run_operator(name, make_df(spark, [], DOCS_SCHEMA)) == (columns, [])


def test_deduplicate_by_id_breaks_ties_on_remaining_columns(spark):
    rows = [(1, "same", "a"), (1, "same", "c"), (1, "same", "b")]
    for ordered_rows in (rows, rows[::-1]):
        assert listed(deduplicate_by_id(make_df(spark, ordered_rows, DOCS_SCHEMA))) == [
            (1, "same", "c")
        ]


@pytest.mark.parametrize(
    "filter_words, most_doubtful",
    [(1 << 21, 1_010), (1, 10_000)],
    ids=["sparse", "saturated"],
)
def test_drop_rejected_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, filter_words, most_doubtful
):
    monkeypatch.setattr(corpus, "_FILTER_WORDS", filter_words)
    docs = spark.range(10_000).selectExpr(
        "1 AS word", "int(id) AS doc_id", "2 AS bits", "3 AS row", "4 AS `a.b`"
    )
    verdicts_df = spark.range(10_000).selectExpr("id AS doc_id", "id % 10 != 0 AS kept")
    assert (
        1_000
        <= split_by_bloom_filter(docs, verdicts_df.filter("NOT kept"))[0].count()
        <= most_doubtful
    )
    assert listed(drop_rejected(docs, verdicts_df)) == [
        (1, doc_id, 2, 3, 4) for doc_id in range(10_000) if doc_id % 10
    ]


def test_slice_batch_isolates_long_texts_by_uncompressed_size():
    contents = [b"a" * 100_000] * 3 + [b""] * 5
    for batch in (
        pa.record_batch({"text": contents}),
        pa.record_batch({"frame": map(zstandard.compress, contents)}),
    ):
        assert [batch_slice.num_rows for batch_slice in slice_batch(batch, 50_000)] == [
            1,
            1,
            1,
            5,
        ]


def test_stores_result_keeps_output_and_deletes_intermediate_files(spark):
    intermediate_files = []

    @stores_result
    def run_step():
        intermediate_df = stored(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.selectExpr("id + 1 AS id")

    assert listed(run_step()) == [(1,), (2,), (3,)]
    assert intermediate_files and not any(
        path_exists(spark, file) for file in intermediate_files
    )
