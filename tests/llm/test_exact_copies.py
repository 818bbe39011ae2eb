from selfsame.llm.dedup import exact
from selfsame.llm.dedup.exact import ContentTable, find_exact_copies
from selfsame.llm.queries import exact_duplicates
from tests.llm.corpora import (
    collect_column,
    make_documents,
    generate_prose,
    run_sql_on_documents,
)
from tests.support import assert_same_rows, to_multiset, get_column_types, listed


def test_duplicate_groups_match_reference_sql(spark, corpus_folder):
    actual = exact_duplicates(spark, corpus_folder).toArrow()
    expected = run_sql_on_documents(corpus_folder, "exact_duplicates")
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(to_multiset(actual), to_multiset(expected))


def test_case_folding_is_ascii_only_and_optional(spark):
    docs = make_documents(spark, ["Abc", "aBC", "abc ", "É", "é", None, ""])
    assert collect_column(find_exact_copies(docs), "keep_id") == [1, 1, 2, 3, 4, 6, 6]
    assert collect_column(find_exact_copies(docs, fold_case=False), "keep_id") == [
        0,
        1,
        2,
        3,
        4,
        6,
        6,
    ]


def test_hash_collisions_do_not_merge_distinct_contents(monkeypatch):
    monkeypatch.setattr(exact, "xxh3_64_intdigest", lambda content: 6)
    table = ContentTable(max_entries=3)
    assert [
        table.add(content, doc_id, 2)
        for doc_id, content in enumerate([b"a", b"b", b"c", b"b"])
    ] == [0, 1, 2, 1]
    assert (table.keep_ids, table.sizes) == ([0, 3, 2], [2, 4, 2])


def test_buckets_are_split_to_fit_despite_hot_key_and_oversized_text(
    spark, monkeypatch
):
    def resolve_spy(records, digits, bucket_bytes, original_resolve=exact._resolve):
        rows_per_pass.append(records.count())
        return original_resolve(records, digits, bucket_bytes)

    rows_per_pass = []
    monkeypatch.setattr(exact, "_resolve", resolve_spy)
    texts = (
        [generate_prose(seed % 300, 5) for seed in range(600)]
        + ["hot"] * 3_000
        + [generate_prose(0, 2_000)] * 3
    )
    result_df = find_exact_copies(
        make_documents(spark, texts).repartition(4), bucket_bytes=1_000, first_digits=1
    )

    last_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    group_sizes = {text: texts.count(text) for text in last_id_by_text}
    expected = [
        (doc_id, last_id_by_text[text], group_sizes[text])
        for doc_id, text in enumerate(texts)
    ]
    assert listed(result_df, "doc_id", "keep_id", "group_size") == expected
    assert (
        len(rows_per_pass) >= 3 and rows_per_pass[0] < 610
    ), "the copies of the hot text were not merged before the shuffle"
