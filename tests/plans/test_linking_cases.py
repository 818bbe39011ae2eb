"""Test edge cases of the matching and linking jobs against hand-computed results."""

from datetime import date

from selfsame.plans.learning.names import first_name_variants, swapped_name_detection
from selfsame.plans.linking.addresses import recovered_post_codes
from selfsame.plans.linking.customers import (
    attach_email_only_customers,
    customer_phones,
    link_to_published_customers,
    source_overlap,
)
from selfsame.plans.linking.households import households
from selfsame.plans.linking.near_duplicates import (
    similar_address_pairs,
    similar_name_pairs,
)
from selfsame.plans.linking.spellings import email_domain_typos, match_rating_comparison
from selfsame.plans.matching import groups
from selfsame.plans.matching.customers import identity_key_collisions, unique_customers
from selfsame.plans.matching.stages import name_exact_match, stage_row_counts
from tests.support import listed
from tests.tables import (
    make_account,
    utc_time,
    make_contact,
    make_customer,
    make_location,
    make_people,
)


def named(*names):
    """Build account and location rows for each (first name, last name) pair, all at the same address."""
    accounts = [make_account(line, *name) for line, name in enumerate(names)]
    return {
        "raw_account": accounts,
        "raw_location": [make_location(line) for line in range(len(names))],
    }


def test_groups_count_null_record_keys_and_match_null_middle_names_only_phonetically(
    spark, landing
):
    source = landing.land(
        raw_location=[
            make_location(1),
            make_location(2, "1 HIGH ST."),
            make_location(None),
            make_location(3, "1  High St"),
        ],
        raw_account=[
            make_account(1),
            make_account(1, title="MS."),
            make_account(2, middle_names=None),
            make_account(3, "Anne"),
        ],
        raw_contact=[
            make_contact(1, "a@x"),
            make_contact(1, " A@x"),
            make_contact(1, "'a@x"),
            make_contact(None, "a@x"),
            make_contact(2, "a@"),
        ],
    )
    expected_addresses = [
        ("AB1 2CD", "1  HIGH ST", 1, 1),
        ("AB1 2CD", "1 HIGH ST", 3, 2),
    ]
    assert listed(groups.address_group_sizes(spark, source)) == expected_addresses
    assert listed(groups.phonetic_group_sizes(spark, source)) == [("MSNL", 4, 3, 1)]
    assert listed(groups.email_group_sizes(spark, source)) == [
        ("a", "", 1, 1, 1),
        ("a", "x", 3, 1, 2),
    ]
    grouping_jobs = (
        groups.location_groups,
        groups.name_groups,
        groups.phonetic_name_groups,
        groups.email_groups,
    )
    sizes = [
        [size for (size,) in listed(job(spark, source), "group_size")]
        for job in grouping_jobs
    ]
    assert sizes == [[1, 3, 3, 3], [1, 2, 2], [4, 4, 4, 4], [1, 3, 3, 3]]
    assert listed(name_exact_match(spark, source), "title", "upr_title") == [
        ("MS.", "MS"),
        ("Ms", "MS"),
        ("Ms", "MS"),
    ]
    stage_counts_df = stage_row_counts(spark, source).filter(
        "stage IN ('raw_contact', 'reconciled_records')"
    )
    assert listed(stage_counts_df) == [
        ("raw_contact", "WEB", 5, 2),
        ("reconciled_records", "WEB", 7, 3),
    ]


def test_identity_key_collisions_are_reported_without_merging_customers(spark, landing):
    source = landing.land(
        **named(("C", "A;B"), ("C", "A;B"), ("B;C", "A"), ("D", "A;B"))
    )
    expected = [(1, "A", "B;C"), (2, "A;B", "C"), (3, "A;B", "D")]
    assert (
        listed(unique_customers(spark, source), "customer_id", "std_lname", "std_fname")
        == expected
    )
    collisions_df = identity_key_collisions(spark, source)
    assert listed(collisions_df, "std_lname", "own_rows", "foreign_rows") == [
        ("A", 1, 2),
        ("A;B", 2, 1),
    ]


def test_post_code_recovery_ignores_invalid_codes_and_combines_format_variants(
    spark, landing
):
    post_codes_by_street = {
        "JUNK": ["N/A", "0", "N/A"],
        "OUTVOTED": ["N/A", "N/A", "\tab1 2cd\r"],
        "SPACED": ["AB1 2CD", "AB12CD", "AB12CD"],
        "TWOTHIRDS": ["AB1 2CD", "AB12CD", "ZZ9 9ZZ"],
        "UNDECIDED": ["AB1 2CD", "ZZ9 9ZZ"],
    }
    rows = [
        (street, code)
        for street, post_codes in post_codes_by_street.items()
        for code in (None, *post_codes)
    ]
    source = landing.land(
        raw_location=[make_location(line, *row) for line, row in enumerate(rows)]
    )
    expected = [
        ("OUTVOTED", "AB1 2CD", 1),
        ("SPACED", "AB12CD", 3),
        ("TWOTHIRDS", "AB1 2CD", 2),
    ]
    assert (
        listed(
            recovered_post_codes(spark, source),
            "address_key",
            "suggested_post_code",
            "support",
        )
        == expected
    )


def test_linking_uses_first_matching_rule_and_ignores_empty_values(spark, landing):
    other_address = {"std_addr_lines": "9 LOW RD"}
    published = [
        *(
            make_customer(customer_id, "A", "a@mail.example")
            for customer_id in (11, 10)
        ),
        make_customer(1, "A", "other@x"),
        make_customer(20, "B", "other@x"),
        make_customer(30, "C", "c@mail.example", **other_address),
        make_customer(40, None, "d@mail.example"),
        *(
            make_customer(customer_id, None, "e@mail.example")
            for customer_id in (50, 51)
        ),
        make_customer(60, "F", "", **other_address),
        make_customer(61, "F", "", record_date=date(2023, 1, 1)),
    ]
    landing.land(**make_people(*"abcde"), published_customers=published)
    links_df = link_to_published_customers(spark, landing.land(**named(("F", "Lee"))))
    expected = [
        (1, 10, 2),
        (2, 20, 1),
        (3, 30, 1),
        (4, 40, 1),
        (None, None, 0),
        (None, None, 0),
    ]
    assert [row[7:] for row in listed(links_df)] == expected


def test_email_only_customer_is_attached_when_exactly_one_name_matches(spark, landing):
    users = [("A", "one"), ("A", "one"), ("A", "two"), ("B", "two")]
    users += [(None, email) for email in ("one", "two", "no", "")]
    source = landing.land(
        published_customers=[
            make_customer(customer_id, *user) for customer_id, user in enumerate(users)
        ]
    )
    expected = [
        ("one", 1, "attached", 0),
        ("two", 2, "ambiguous", None),
        ("no", 0, "unmatched", None),
    ]
    assert [
        row[2:] for row in listed(attach_email_only_customers(spark, source))
    ] == expected


def test_selects_latest_valid_phone_and_breaks_ties_by_min_value(spark, landing):
    phones = [
        (1, "01111 111111"),
        (2, "03333 333333"),
        (2, "+999 2222 222222"),
        (3, "00000000000"),
        (3, "0123"),
    ]
    source = landing.land(
        raw_contact=[
            make_contact(1, mobile_no=phone, dl_file_timestamp=utc_time(1, day))
            for day, phone in phones
        ]
    )
    assert listed(customer_phones(spark, source), "mobile_no", "daytime_phone") == [
        ("02222222222", "")
    ]


def test_source_overlap_includes_pairs_with_no_shared_customers(spark, landing):
    source_emails = [
        ("A", "1@x"),
        ("A", "2@x"),
        ("B", "2@x"),
        ("C", "3@x"),
        (None, "1@x"),
    ]
    source = landing.land(
        raw_contact=[
            make_contact(1, email, dl_file_prefix=system)
            for system, email in source_emails
        ]
    )
    expected = [
        ("A", "B", 2, 1, 1, 0.5),
        ("A", "C", 2, 1, 0, 0.0),
        ("B", "C", 1, 1, 0, 0.0),
    ]
    assert listed(source_overlap(spark, source)) == expected


def test_household_addressee_is_most_frequent_member(spark, landing):
    names = [
        ("Bo", "Lee"),
        ("Bo", "Lee"),
        ("Al", "Lee"),
        ("Di", "Kim"),
        ("Cy", "Kim"),
        ("Ed", "."),
    ]
    expected = [("KIM", 2, 2, "CY", 2), ("LEE", 2, 3, "BO", 2)]
    assert [
        row[2:] for row in listed(households(spark, landing.land(**named(*names))))
    ] == expected


def test_similar_names_allow_two_edits_and_count_transposition_as_two(spark, landing):
    source = landing.land(
        **named(("Ann", "Lee"), ("Nan", "Lee"), ("Nan", "Lea"), ("Nan", "Lea"))
    )
    expected = [("ANN LEE", "NAN LEE", 2, 1, 1), ("NAN LEA", "NAN LEE", 1, 2, 1)]
    assert [row[1:] for row in listed(similar_name_pairs(spark, source))] == expected


def test_similar_addresses_require_jaccard_threshold_and_equal_numbers(spark, landing):
    streets = ["1 A B C", "1 A B D", "1 A E F", "2 A B C", "A B C", "C B A"]
    pairs_df = similar_address_pairs(
        spark,
        landing.land(raw_location=[make_location(1, street) for street in streets]),
    )
    assert listed(pairs_df) == [("AB1 2CD", "1 A B C", "1 A B D", 0.6)]


def test_match_rating_compares_against_most_frequent_surname_per_email(spark, landing):
    rows = [
        make_customer(customer_id, std_lname=name)
        for customer_id, name in enumerate(
            ["SMITH", "SMITH", "SMYTH", "BROWN", "LI", ""]
        )
    ]
    ratings_df = match_rating_comparison(spark, landing.land(published_customers=rows))
    expected = [
        ("BRWN", "SMTH", 2, False),
        ("L", "SMTH", None, False),
        ("SMYTH", "SMTH", 5, True),
    ]
    assert [row[3:] for row in listed(ratings_df)] == expected


def test_domain_typo_requires_similar_domain_twenty_times_as_frequent(spark, landing):
    domains = ["mail.x"] * 20 + ["mial.x", "mal.x", "mal.x", "mili.x"]
    source = landing.land(
        raw_contact=[
            make_contact(line, f"a@{domain}") for line, domain in enumerate(domains)
        ]
    )
    assert listed(email_domain_typos(spark, source)) == [("mial.x", 1, "mail.x", 20)]


def test_swapped_name_detection_requires_odds_of_at_least_ten(spark, landing):
    unswapped_names = (
        [("Ann", last) for last in "ABCD"]
        + [(first, "Lee") for first in "EFGHIJK"]
        + [("Bo", "L")]
    )
    source = landing.land(
        **named(*unswapped_names, ("Lee", "Ann"), (" lee", "ANN"), ("L", "Bo"))
    )
    assert listed(swapped_name_detection(spark, source)) == [("LEE", "ANN", 10.0, 2)]


def test_name_variants_require_three_users_and_ignore_shared_logins(spark, landing):
    names_per_user = (
        [["Bill", "William"]] * 3
        + [["William"], ["Bill", "William", "Zoe"]]
        + [["Liz", "Beth"]] * 2
    )
    rows = [
        make_account(1, name, user_id=user_id)
        for user_id, names in enumerate(names_per_user)
        for name in names
    ]
    expected = [("BILL", "WILLIAM", 3, 1.0, True), ("LIZ", "BETH", 2, 1.0, False)]
    assert (
        listed(first_name_variants(spark, landing.land(raw_account=rows))) == expected
    )
