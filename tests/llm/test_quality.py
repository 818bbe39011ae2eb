from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from selfsame.llm.fitting import minimise
from selfsame.llm.quality.ordinal import fit_ordinal_model, grade_documents
from selfsame.llm.quality.rules import (
    apply_host_rules,
    estimate_beta_prior,
    extract_domain,
)
from selfsame.llm.queries import host_rule_verdicts, quality_grades
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents,
    generate_prose,
    run_sql_on_documents,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_df,
    get_column_types,
    listed,
    get_physical_plan,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
RATINGS_SCHEMA = "doc_id bigint, grade int"


def generate_noisy_prose(seed, noise_rate):
    """Generate prose with each word replaced by symbols with probability `noise_rate`."""
    rng = Random(seed)
    return " ".join(
        "###" if rng.random() < noise_rate else word
        for word in generate_prose(seed, 150).split()
    )


def test_ordinal_model_learns_ordered_thresholds_and_predicts_held_out_grades(spark):
    noise_by_grade = {1: 0.6, 2: 0.3, 4: 0.1, 5: 0.0}
    grades = [list(noise_by_grade)[i % 4] for i in range(400)]
    docs = make_documents(
        spark,
        [
            generate_noisy_prose(seed, noise_by_grade[grade])
            for seed, grade in enumerate(grades)
        ],
    )
    model = fit_ordinal_model(
        docs,
        make_df(spark, [*enumerate(grades[:300]), (300, None)], RATINGS_SCHEMA),
        max_training_rows=250,
    )
    assert (
        model.grades.tolist() == list(noise_by_grade)
        and (np.diff(model.thresholds) > 0).all()
    )

    held_out = list(
        zip(collect_by_id(grade_documents(docs, model, min_grade=4)).values(), grades)
    )[300:]
    assert (
        np.mean([abs(row["expected_grade"] - grade) for row, grade in held_out]) < 0.3
    )
    assert (
        sum(
            row["kept"] == (grade >= 4) == (row["tail_probability"] >= 0.5)
            for row, grade in held_out
        )
        >= 95
    )


def test_probabilities_for_identical_texts_match_grade_distribution(spark):
    model = fit_ordinal_model(
        make_documents(spark, ["a b"] * 10),
        make_df(spark, enumerate([0] * 2 + [1] * 3 + [2] * 5), RATINGS_SCHEMA),
    )
    assert model.probabilities("a b") == pytest.approx([0.2, 0.3, 0.5], abs=0.01)
    tail_probs = collect_column(
        grade_documents(make_documents(spark, EDGE_CASE_TEXTS), model, min_grade=1),
        "tail_probability",
    )
    assert tail_probs[:3] == [0, 0, 0] and all(0 < prob < 1 for prob in tail_probs[3:])


def test_model_trained_on_single_grade_always_predicts_it(spark):
    docs = make_documents(spark, ["a", "b"])
    model = fit_ordinal_model(docs, make_df(spark, [(0, 3)], RATINGS_SCHEMA))
    assert collect_column(
        grade_documents(docs, model, min_grade=3), "expected_grade"
    ) == [3, 3]


def test_selection_agrees_with_held_out_labels(spark, samples):
    graded = collect_by_id(quality_grades(spark, str(samples / "sf0.01")))
    labels = pq.read_table(samples / "sf0.01" / "labels.parquet").to_pylist()
    is_correct = [
        graded[row["doc_id"]]["kept"] == row["quality"]
        for row in labels
        if graded[row["doc_id"]]["held_out"]
    ]
    assert np.mean(is_correct) >= 0.97


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x**2) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x**2), 20 * (y - x**2)]
        )

    assert minimise(rosenbrock, np.zeros(2), tolerance=1e-12) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_host_rule_verdicts_match_reference_sql(spark, corpus_folder):
    actual = host_rule_verdicts(spark, corpus_folder).toArrow()
    expected = run_sql_on_documents(corpus_folder, "host_rule_verdicts")
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(to_multiset(actual), to_multiset(expected))


def test_base_rule_counts_and_threshold_boundaries(spark):
    def make_text_with_repeat(n_words):
        return " ".join(["a b c d e", *map(str, range(n_words - 10)), "a b c d e"])

    cases = {
        "a\xa0b 😀\x0b#*\n \n \n<x>\n<x>\n<x>\r": (6, 15, 8, 1, 0, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a b": (7, 7, 0, 0, 6, True),
        "1 2 3 4 5 6 7 8 9": (9, 9, 0, 0, 0, True),
        "1 2 3 4 5 6 7 8 9 0": (10, 10, 0, 0, 0, False),
        make_text_with_repeat(49): (49, 78, 0, 0, 10, True),
        make_text_with_repeat(50): (50, 80, 0, 0, 10, False),
        None: (0, 0, 0, 0, 0, True),
    }
    verdicts_df = apply_host_rules(
        make_documents(spark, cases).selectExpr("*", "'a' AS source")
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [row[1:] for row in listed(verdicts_df, *columns)] == list(cases.values())


def test_clean_pages_are_rejected_for_spam_host_but_kept_for_small_host(spark):
    host_counts = {f"good{i}": (1, 19) for i in range(20)} | {
        "spam": (40, 10),
        "small": (2, 1),
        None: (30, 1),
    }
    pages = [
        (text, host)
        for host, (n_bad, n_good) in host_counts.items()
        for text in ["buy"] * n_bad + [generate_prose(0, 20)] * n_good
    ]
    verdicts_df = apply_host_rules(
        make_df(
            spark,
            [(doc_id, *page) for doc_id, page in enumerate(pages)],
            SOURCE_DOCS_SCHEMA,
        )
    )
    kept_by_host = to_multiset(verdicts_df.filter("kept"), "host")
    assert kept_by_host == {
        (host,): n_good for host, (_, n_good) in host_counts.items() if host != "spam"
    }


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4_000)
    host_counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    hosts_df = make_df(
        spark, [*host_counts, (10**9, 10**9)], "documents bigint, failures bigint"
    )
    assert estimate_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.15)


def test_host_rules_extract_hosts_from_urls_without_python_udfs(spark, monkeypatch):
    def spy_write(writer, path, write=DataFrameWriter.parquet):
        plans.append(get_physical_plan(writer._df))
        write(writer, path)

    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    urls = ["https://WWW.Site.example/a?b", "http://site.example:80", "not a url", None]
    docs = make_df(
        spark,
        [(doc_id, "a", url) for doc_id, url in enumerate(urls)],
        SOURCE_DOCS_SCHEMA,
    )
    assert collect_column(apply_host_rules(docs, extract_domain("source")), "host") == [
        "site.example",
        "site.example",
        None,
        None,
    ]
    assert plans and not [
        plan for plan in plans if "Python" in plan or "InArrow" in plan
    ]
