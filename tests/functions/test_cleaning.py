"""Tests for column functions on hand-picked and random strings. All test data is synthetic."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, sort_array

from selfsame.functions.addresses import concat_address_lines, standardise_address
from selfsame.functions.phonetic import match_rating, match_rating_code, minimum_rating
from selfsame.functions.similarity import trigrams
from selfsame.functions.text import clean_text, is_numeric
from selfsame.functions.times import period_start, utc_date
from tests.brute_force import trigram_set
from tests.support import make_df, listed, collect_as_dict
from tests.tables import utc_time


def apply_to_texts(spark, function, texts):
    df = make_df(spark, [(text,) for text in set(texts)], "text string")
    return dict(df.select("text", function("text")).collect())


def plainly_cleaned(text):
    return text.translate(str.maketrans(",", " ", ".*'\"/!")).strip(" \t\n\v\f\r")


def plainly_coded(text):
    letters = [letter for letter in text if letter not in " \t\n\v\f\r"]
    collapsed = "".join(
        "".join(run) if letter in "AEIOU" else letter
        for letter, run in groupby(letters)
    )
    code = collapsed[:1] + "".join(
        letter for letter in collapsed[1:] if letter not in "AEIOU"
    )
    return code if len(code) <= 6 else code[:3] + code[-3:]


def plainly_numeric(text):
    remaining_chars = set(text) - set('.,*"-_!')
    return bool(remaining_chars) and remaining_chars <= set("0123456789")


@pytest.mark.parametrize(
    ("function", "plain", "alphabet"),
    [
        (clean_text, plainly_cleaned, "AB .,*'\"/!\t\n\v\r\xa0;😀"),
        (match_rating_code, plainly_coded, "AEBBCÉ1 \t\n 😀"),
        (is_numeric, plainly_numeric, '0123456789.,*"-_!²\n'),
        (
            lambda text: sort_array(trigrams(text)),
            lambda text: sorted(trigram_set(text)),
            "AB \n😀",
        ),
    ],
)
def test_matches_reference_implementation_on_random_strings(
    spark, function, plain, alphabet
):
    rng = Random(0)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(16))) for _ in range(3000)]
    assert apply_to_texts(spark, function, [*texts, None]) == {
        text: plain(text) for text in texts
    } | {None: None}


def test_null_or_empty_address_line_keeps_separator(spark):
    lines_df = make_df(
        spark,
        [("5 Main St", None, "Upton,", "")],
        "a string, b string, c string, d string",
    )
    result_df = lines_df.select(
        concat_address_lines(*"abcd").alias("original"),
        standardise_address(*"abcd").alias("standard"),
    )
    assert listed(result_df) == [("5 Main St  Upton, ", "5 MAIN ST  UPTON")]


def test_match_ratings(spark):
    pairs_df = make_df(
        spark,
        [("BYRN", "BRN"), ("SMTH", "SMYTH"), ("CTHRN", "KTHRYN"), ("L", "LNGS")],
        "a string, b string",
    )
    a, b = col("a"), col("b")
    ratings_df = pairs_df.select(
        a, match_rating(a, b).alias("rating"), minimum_rating(a, b).alias("minimum")
    )
    assert listed(ratings_df) == [
        ("BYRN", 5, 4),
        ("CTHRN", 4, 3),
        ("L", None, 4),
        ("SMTH", 5, 3),
    ]


def test_dates_and_hours_use_utc(spark):
    before_midnight = utc_time(1, 31, 23, 59)
    midnight = utc_time(2, 1)
    times_df = make_df(spark, [(before_midnight,), (midnight,)], "time timestamp")
    times_df = times_df.withColumns(
        {"day": utc_date("time"), "hour": period_start("time", hours=1)}
    )
    assert collect_as_dict(times_df, "time", "day") == {
        before_midnight: before_midnight.date(),
        midnight: midnight.date(),
    }
    assert collect_as_dict(times_df, "time", "hour") == {
        before_midnight: utc_time(1, 31, 23),
        midnight: midnight,
    }
