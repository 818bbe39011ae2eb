import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from selfsame.llm.dedup import suffixes
from selfsame.llm.dedup.suffixes import find_repeated_windows, remove_repeated_windows
from selfsame.llm.queries import repeated_windows
from tests.llm.corpora import collect_by_id, make_documents, generate_prose
from tests.support import listed


def deduplicate_by_brute_force(texts, window):
    """Yield the removed spans and the remaining bytes for each text."""
    contents = [text.encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in contents
        for start in range(len(data) - window + 1)
    )
    for data in contents:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def run_window_removal(spark, texts, **kwargs):
    rows = collect_by_id(
        remove_repeated_windows(make_documents(spark, texts), **kwargs)
    ).values()
    return [
        ([(span["start"], span["end"]) for span in row["removed"]], row["kept"])
        for row in rows
    ]


def test_corpus_window_removal_matches_brute_force(spark, corpus_folder, corpus_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            corpus_texts.items(), deduplicate_by_brute_force(corpus_texts.values(), 200)
        )
    ]
    assert listed(repeated_windows(spark, corpus_folder)) == sorted(expected)


def test_window_boundary_cases(spark):
    texts = [
        "1abcd2",
        "3abcd4",
        "5efg6",
        "7efg8",
        "hhhh",
        "iiiii",
        "jk",
        "lm",
        "jklm",
        "abcdiiii",
        "xyzé",
        "xyzè",
    ]
    assert run_window_removal(spark, texts, window=4) == [
        ([(1, 5)], b"12"),
        ([(1, 5)], b"34"),
        *(([], text.encode()) for text in texts[2:5]),
        ([(0, 5)], b""),
        *(([], text.encode()) for text in texts[6:9]),
        ([(0, 8)], b""),
        ([(0, 4)], b"\xa9"),
        ([(0, 4)], b"\xa8"),
    ]


@pytest.mark.parametrize("window", [1, 13])
def test_two_letter_alphabet_with_oversized_groups_matches_brute_force(spark, window):
    rng = Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(60)] + [
        "abc"
    ]
    assert run_window_removal(spark, texts, window=window, group_stretches=3) == list(
        deduplicate_by_brute_force(texts, window)
    )


def test_line_shared_by_all_texts_does_not_skew_groups(spark, monkeypatch):
    def spy_sort_groups(segments_df, *args, sort_groups=suffixes._sort_groups):
        group_sizes.extend(
            size for _, size in segments_df.groupBy("digit").count().collect()
        )
        return sort_groups(segments_df, *args)

    group_sizes = []
    monkeypatch.setattr(suffixes, "_sort_groups", spy_sort_groups)
    texts = [
        f"{generate_prose(seed, 40)} {generate_prose(0, 40)} {generate_prose(seed + 999, 40)}"
        for seed in range(1, 200)
    ]
    assert run_window_removal(spark, texts, group_stretches=20) == list(
        deduplicate_by_brute_force(texts, 200)
    )
    assert max(group_sizes) <= 20


def test_sort_compares_bytes_when_leading_digits_collide():
    segment_indices, offsets, is_repeated = find_repeated_windows(
        np.zeros(3), [b"abcdefX", b"-abcdef", b"abcdeg"], 6
    )
    assert list(zip(segment_indices[is_repeated], offsets[is_repeated])) == [
        (0, 0),
        (1, 1),
    ]
