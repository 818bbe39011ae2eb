import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from selfsame.llm.queries import WORD_TOKENIZER
from selfsame.llm.tokens.encoder import WordEncoder, resolve_tokenizer_path
from tests.llm.corpora import collect_by_id, replace_words, generate_prose
from tests.support import make_df, listed

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "This line stands under two documents."

TEXTS = {
    1: "too short",
    2: None,
    3: generate_prose(1, 100),
    4: generate_prose(1, 100),
    5: generate_prose(2, 200),
    6: replace_words(generate_prose(2, 200), 50),
    7: f"{generate_prose(3, 50)}\n{FOOTER}",
    8: f"{FOOTER}\n{generate_prose(4, 50)}",
    9: f"{generate_prose(4, 50)}\n{generate_prose(3, 50)}",
    10: generate_prose(5, 20_000),
}
EXPECTED_TEXTS = {
    4: TEXTS[4],
    5: TEXTS[5],
    7: TEXTS[7],
    8: generate_prose(4, 50),
    10: TEXTS[10],
}


@pytest.fixture
def docs(spark):
    rows = [
        (doc_id, text, None, None if doc_id % 2 else "web", len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    return make_df(
        spark,
        [*rows, rows[4], (None, generate_prose(6, 50), "en", "web", None)],
        DOCS_SCHEMA,
    )


def test_each_stage_filters_documents_and_preserves_schema(spark, docs, tmp_path):
    docs = docs.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in ("kept", "row", "removed", "rank", "`a.b`")),
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(list(collect_by_id(docs)))
    assert ids_by_stage == [
        [3, 4, 5, 6, 7, 8, 9, 10],
        [4, 5, 6, 7, 8, 9, 10],
        [4, 5, 7, 8, 9, 10],
        list(EXPECTED_TEXTS),
    ]
    expected = [(text, len(text), "mine", "mine") for text in EXPECTED_TEXTS.values()]
    assert [
        row[1:] for row in listed(docs, "doc_id", "text", "n_chars", "kept", "removed")
    ] == expected


def test_packed_sequences_match_encoded_cleaned_texts(spark, docs, tmp_path):
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    sequences = listed(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
    )
    encoder = WordEncoder(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = b"".join(
        ids + b"\2\0\0\0" for ids in encoder.encode(list(EXPECTED_TEXTS.values()))
    )
    assert b"".join(ids for _, _, ids in sequences) == expected


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    pq.write_table(
        make_df(spark, [], DOCS_SCHEMA).toArrow(), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "number, survivors", [(0, []), (1, [2, 3]), (2, [1]), (3, []), (4, [1, 2, 3])]
)
def test_each_stage_handles_null_and_blank_texts(spark, number, survivors):
    docs = make_df(
        spark,
        [(1, None), (2, ""), (2, ""), (3, " "), (None, "x")],
        "doc_id bigint, text string",
    )
    _, stage = corpus_pipeline.STAGES[number]
    assert (
        list(
            collect_by_id(
                stage(spark, docs.selectExpr("*", "string(NULL) AS source"), "")
            )
        )
        == survivors
    )
