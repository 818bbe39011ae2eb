"""The insults and threats in this module are synthetic test data."""

from collections import Counter
from random import Random
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from selfsame.llm.queries import toxicity_scores
from selfsame.llm.toxicity import grammar
from selfsame.llm.toxicity.scoring import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents,
    replace_words,
    generate_prose,
)
from tests.support import make_df

EVIDENCE = {
    "What an idiot.": 1,
    "What a total idiot.": 1.5,
    "You are an idiot.": 3,
    "YOU’RE a stupid idiot!": 3 + 4.5,
    "Thank you. An idiot would not.": 1,
    "You are not an idiot.": 3 * 0.02,
    "No, you idiot.": 3,
    "It is not far but you are an idiot": 3,
    "The witness said you are an idiot. You idiot.": 3 * 0.05 + 3,
    'The sign read "Keep out. You idiot." You idiot.': 3 * 0.05 + 3,
    'An open " quote ends with its line\nyou idiot': 3,
    "I will kill you.": 5,
    "I am going to hurt her": 5,
    "Go hang yourself": 5,
    "I will never hurt you.": 5 * 0.02,
    "The caller said I will kill you.": 5 * 0.05,
    "I will kill the process for you.": 0,
    "Smoking can kill you.": 0,
    "An idiotproof design.": 0,
}


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    scored = collect_by_id(score_toxicity(make_documents(spark, EVIDENCE)))
    assert {
        text: row["evidence"] for text, row in zip(EVIDENCE, scored.values())
    } == pytest.approx(EVIDENCE)
    assert all(
        (row["score"] >= 0.7) == (row["evidence"] >= 3) for row in scored.values()
    )


def test_composed_grammar_matches_transducers_applied_sequentially():
    symbols = Random(0).choices(
        list(grammar.WORDS_BY_SYMBOL) + [grammar.WORD], k=20_000
    )
    expected = [(symbol, 1.0) for symbol in symbols]
    transducers = (
        grammar.insult,
        grammar.threat,
        grammar.target,
        grammar.negation,
        grammar.reported_speech,
    )
    for transducer, state in zip(transducers, (False, (0, False), 0, 0, None)):
        for i, (symbol, weight) in enumerate(expected):
            state, output, factor = transducer(state, symbol)
            expected[i] = output, weight * factor

    arcs, state = grammar.build_grammar(), 0
    for symbol, expected_emission in zip(symbols, expected):
        state, output, weight = arcs[state][symbol]
        assert (output, weight) == expected_emission


def test_finds_match_at_end_of_long_text_and_does_not_flag_edge_case_texts(spark):
    long_text = generate_prose(3, 50_000) + " İ will kill you"
    long_row, *edge_case_rows = collect_by_id(
        score_toxicity(make_documents(spark, [long_text, *EDGE_CASE_TEXTS]))
    ).values()
    assert [
        long_text[clause["start"] : clause["end"]] for clause in long_row["clauses"]
    ] == [" İ will kill you"]
    assert all(0 < row["score"] < 0.1 and not row["clauses"] for row in edge_case_rows)


def test_learns_toxic_stems_without_overfitting_to_near_duplicates(spark):
    rng = Random(1)
    toxic_texts = [
        f"{generate_prose(seed, 40)} "
        + " ".join(f"zorg{rng.choice('abcdefgh')}" for _ in "123")
        for seed in range(40)
    ]
    near_duplicates = [
        replace_words(
            f"{generate_prose(99, 40)} teapot zorga zorgb you stupid idiot moron",
            position,
        )
        for position in range(6)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(generate_prose(seed, 45) for seed in range(100, 400)),
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts) + len(near_duplicates)))
        for doc_id in range(len(texts))
    ]
    model = fit_toxicity(
        make_documents(spark, texts),
        make_df(spark, [*labels, (0, None)], "doc_id bigint, toxic int"),
    )

    scores = collect_column(
        score_toxicity(
            make_documents(spark, ["Zorgy and zorgz.", "A teapot.", "Not a zorgy."]),
            model,
        ),
        "score",
    )
    assert [score >= 0.7 for score in scores] == [True, False, False]


def test_single_class_labels_produce_default_model(spark):
    labels_df = make_df(spark, [(0, 1), (1, 1)], "doc_id bigint, toxic int")
    assert (
        fit_toxicity(make_documents(spark, ["a b", "c d"]), labels_df)
        == ToxicityModel()
    )


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    labels = pq.read_table(samples / "sf0.01" / "labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(samples / "sf0.01" / "documents.parquet"),
        tmp_path / "documents.parquet",
    )

    scored = collect_by_id(toxicity_scores(spark, str(samples / "sf0.01")))
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == scored
    assert {
        row["doc_id"] for row in labels if scored[row["doc_id"]]["held_out"]
    } == held_out.keys()
    confusion_matrix = Counter(
        (toxic, scored[doc_id]["predicted"]) for doc_id, toxic in held_out.items()
    )
    assert (
        confusion_matrix[0, 1] <= 1
        and confusion_matrix[1, 1] >= 5 * confusion_matrix[1, 0]
    )
