import textwrap
import unicodedata
from itertools import pairwise

import pytest

from selfsame.llm.dedup.lines import (
    PARAGRAPH_SEPARATOR,
    SegmentationConfig,
    remove_repeated_units,
    without_repeated_units,
)
from selfsame.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents,
    generate_prose,
)
from tests.support import make_df

NOTICE = "All rights are reserved by the owner"


def test_keeps_first_occurrence_and_reports_offsets_in_original_text(spark):
    variant = "ALL  rights are reserved by the ｏｗｎｅｒ\r"
    texts = [
        f"Yes.\n{NOTICE}\nmiddle\n{NOTICE}\nend",
        f"😀\n{variant}\nYes.",
        NOTICE,
        None,
    ]
    rows = collect_by_id(remove_repeated_units(make_documents(spark, texts)))
    assert [row["text"] for row in rows.values()] == [
        f"Yes.\n{NOTICE}\nmiddle\nend",
        "😀\n",
        "",
        "",
    ]
    assert rows[1]["removed"] == [
        {"start": 2, "end": 3 + len(variant), "first_doc_id": 0},
        {"start": 3 + len(variant), "end": 7 + len(variant), "first_doc_id": 0},
    ]
    assert [row["n_removed"] for row in rows.values()] == [
        len(NOTICE) + 1,
        len(variant) + 5,
        len(NOTICE),
        0,
    ]


@pytest.mark.parametrize("remove", [remove_repeated_units, without_repeated_units])
def test_keeps_short_footer_in_first_document_only(spark, remove):
    bodies = [f"{generate_prose(seed, 30)}\n\n" for seed in range(60)]
    deduplicated = collect_column(
        remove(make_documents(spark, [f"{body}Back to top" for body in bodies])), "text"
    )
    assert deduplicated == [f"{bodies[0]}Back to top", *bodies[1:]]


def test_deduplicates_single_character_lines_and_keeps_blank_lines(spark):
    texts = ["a\n\n \n*\nb", "c\n\n \n*\nd\nc"]
    assert collect_column(
        remove_repeated_units(make_documents(spark, texts)), "text"
    ) == [texts[0], "c\n\n \nd\n"]


def test_rank_takes_precedence_over_id_with_nulls_last(spark):
    rows = [(1, NOTICE, None), (2, NOTICE, 7), (3, NOTICE, 5), (4, NOTICE, 5)]
    docs = make_df(spark, rows, "doc_id bigint, text string, crawl int")
    assert collect_column(remove_repeated_units(docs, rank="crawl"), "text") == [
        "",
        "",
        NOTICE,
        "",
    ]


def test_matches_whole_paragraphs_regardless_of_line_wrapping(spark):
    texts = [
        f"{NOTICE}\nof this site\n\nfirst",
        f"{NOTICE} of\nthis site\n \n{NOTICE}\nof that site",
    ]
    result_df = remove_repeated_units(
        make_documents(spark, texts),
        SegmentationConfig(PARAGRAPH_SEPARATOR, passage_words=None),
    )
    assert collect_column(result_df, "text") == [texts[0], f"{NOTICE}\nof that site"]


def test_removes_duplicate_passage_within_line(spark):
    passage = generate_prose(1, 60)
    prefix = generate_prose(1, 10)
    texts = [
        f"It begins {passage} It ends.",
        f"Here too {passage}\nNext line",
        f"Only a sentence. {prefix} More.",
    ]
    deduplicated = collect_column(
        remove_repeated_units(make_documents(spark, texts)), "text"
    )
    assert deduplicated == [texts[0], "Here too \nNext line", texts[2]]
    assert (
        collect_column(
            remove_repeated_units(
                make_documents(spark, texts), SegmentationConfig(passage_words=None)
            ),
            "text",
        )
        == texts
    )


@pytest.mark.parametrize(
    "full_stop", [".", ""], ids=["in sentences", "without punctuation"]
)
def test_removes_duplicate_passages_over_fifty_words_regardless_of_line_wrapping(
    spark, full_stop
):
    passages = [
        generate_prose(seed, 58 + seed % 5).replace(".", full_stop).split()[7:]
        for seed in range(100)
    ]
    originals = [
        f"{generate_prose(100 + seed, seed)} {' '.join(words)} and so on"
        for seed, words in enumerate(passages)
    ]
    duplicates = [
        f"<{seed} {textwrap.fill(' '.join(words).upper())} {seed}>"
        for seed, words in enumerate(passages)
    ]
    deduplicated = collect_column(
        remove_repeated_units(make_documents(spark, originals + duplicates)), "text"
    )
    assert deduplicated[:100] == originals
    for seed, (words, text) in enumerate(zip(passages, deduplicated[100:])):
        prefix, *remaining, suffix = text.lower().split()
        assert (prefix, suffix) == (f"<{seed}", f"{seed}>")
        assert len(remaining) <= len(words) - 40
        assert any(
            remaining == words[:head] + words[len(words) - tail :]
            for head in range(12)
            for tail in range(12)
        )


def test_removes_long_duplicate_sentence_through_its_end(spark):
    words = generate_prose(1, 60).replace(".", "").split()
    texts = [
        f"{prefix} {' '.join(words)}. {suffix}"
        for prefix, suffix in (("One", "Two."), ("Three", "Four."))
    ]
    first, second = collect_column(
        remove_repeated_units(make_documents(spark, texts)), "text"
    )
    assert first == texts[0]
    assert second in [" ".join(["Three", *words[:head], "Four."]) for head in range(12)]


def test_keeps_short_quotation_and_removes_duplicate_cjk_passage(spark):
    quotation = generate_prose(1, 39)
    cjk_passage = "".join(map(chr, range(0x4E00, 0x4E00 + 80))) + "。"
    texts = [
        f"a {quotation} b",
        f"c {quotation} d",
        f"あ{cjk_passage}い",
        f"う{cjk_passage}え",
    ]
    *unchanged, deduplicated = collect_column(
        remove_repeated_units(make_documents(spark, texts)), "text"
    )
    assert unchanged == texts[:3]
    assert deduplicated in [f"う{cjk_passage[:head]}え" for head in range(12)]


def test_each_unit_matches_its_normalized_span():
    for text in filter(None, EDGE_CASE_TEXTS):
        for start, end, normalized in SegmentationConfig().of(text):
            expected = unicodedata.normalize("NFKC", text[start:end]).casefold()
            assert "".join(normalized.decode().split()) == "".join(expected.split())


def test_removed_spans_are_disjoint_and_sum_to_n_removed(spark, corpus_folder):
    for row in collect_by_id(deduplicated_lines(spark, corpus_folder)).values():
        assert all(
            span["end"] <= next_span["start"]
            for span, next_span in pairwise(row["removed"])
        )
        assert (
            sum(span["end"] - span["start"] for span in row["removed"])
            == row["n_removed"]
        )


def test_corpus_deduplication_matches_sequential_reference(
    spark, corpus_folder, corpus_texts
):
    first_occurrences, expected = {}, []
    for doc_id, text in sorted(corpus_texts.items()):
        removed_offsets = set()
        for start, end, normalized in sorted(SegmentationConfig().of(text)):
            occurrence = doc_id, end - len(text[start:end].lstrip())
            if first_occurrences.setdefault(normalized, occurrence) != occurrence:
                removed_offsets.update(range(start, end))
        expected.append(
            "".join(
                char
                for offset, char in enumerate(text)
                if offset not in removed_offsets
            )
        )
    assert collect_column(deduplicated_lines(spark, corpus_folder), "text") == expected
    assert (
        0.02 < 1 - sum(map(len, expected)) / sum(map(len, corpus_texts.values())) < 0.2
    )


def test_long_line_is_not_treated_as_its_own_duplicate(spark):
    sentence = generate_prose(1, 40).replace(".", "")
    texts = [f"Before.\n\n   {sentence}.  \n\nAfter."]
    assert (
        collect_column(remove_repeated_units(make_documents(spark, texts)), "text")
        == texts
    )
