"""Edge cases for the data quality jobs, with hand-computed expected results."""

from datetime import date

import pytest

from selfsame.plans.matching.stages import reconciled_records
from selfsame.plans.quality.accuracy import customer_accuracy
from selfsame.plans.quality.deliveries import (
    file_load_reconciliation,
    missing_line_ranges,
    resent_record_conflicts,
)
from selfsame.plans.quality.exclusions import (
    EXCLUDED_CONTACTS,
    exclusion_candidates,
    exclusion_list_hits,
)
from selfsame.plans.quality.fields import (
    column_profile,
    email_quality_by_source,
    feed_quality_drift,
)
from selfsame.plans.quality.published import INTEGRITY_CHECKS, published_integrity_audit
from selfsame.plans.quality.records import (
    quarantine_rejected_rows,
    record_coverage,
    record_fanout,
)
from selfsame.plans.quality.resends import supersede_resent_records
from selfsame.sources.schemas import RAW_TABLES
from selfsame.sources.warehouse import read_table
from tests.support import listed, collect_as_dict
from tests.tables import (
    FILE_TIME,
    make_account,
    utc_time,
    make_contact,
    make_customer,
    make_detail,
    make_location,
    make_people,
    make_review,
)


def test_column_profile_distinguishes_null_blank_and_placeholder(spark, landing):
    emails = [None, "", "  ", "\t", " null", "-", "é😀", "é😀"]
    profile_df = column_profile(
        spark, landing.land(raw_contact=[make_contact(1, email) for email in emails])
    )
    assert listed(profile_df) == [
        ("raw_contact", "email_id", "WEB", 8, 1, 2, 2, 2, 6, 5)
    ]


def test_email_classification_uses_first_matching_class(spark, landing):
    emails = [None, " NULL", "12-3", "12 3", "@@", "1@ ", "1.2@x", "a1@x"]
    quality_df = email_quality_by_source(
        spark, landing.land(raw_contact=[make_contact(1, email) for email in emails])
    )
    other_shares = dict.fromkeys(
        ("number", "no_at", "many_at", "empty_side", "numeric_local", "ok"), 0.125
    )
    assert collect_as_dict(quality_df, "email_class", "share") == {
        "missing": 0.25,
        **other_shares,
    }


def test_drift_alert_requires_min_rows_rate_above_threshold_and_recent_baseline(
    spark, landing
):
    def make_daily_rows(source, day, row_count, invalid_count):
        post_codes = ["-"] * invalid_count + ["AB1"] * (row_count - invalid_count)
        return [
            make_location(
                1,
                post_code=code,
                dl_file_prefix=source,
                dl_file_timestamp=utc_time(1, day),
            )
            for code in post_codes
        ]

    cases = {
        "over": (15, 20, 7),
        "exactly": (15, 20, 6),
        "few": (15, 19, 19),
        "stale": (16, 20, 20),
    }
    rows = [
        row
        for source, args in cases.items()
        for row in make_daily_rows(source, 1, 10, 1) + make_daily_rows(source, *args)
    ]
    drift_df = feed_quality_drift(spark, landing.land(raw_location=rows)).filter(
        "day(file_date) > 1"
    )
    expected = [
        ("exactly", 0.1, False),
        ("few", 0.1, False),
        ("over", 0.1, True),
        ("stale", None, False),
    ]
    assert listed(drift_df, "dl_file_prefix", "baseline_rate", "alert") == expected


def test_file_reconciliation_uses_earliest_log_entry(spark, landing):
    def make_log_entry(filename, declared_lines, minute=0):
        timestamps = {
            "dl_file_timestamp": FILE_TIME,
            "landed_at": utc_time(1, 11, 0, minute),
        }
        return {"dl_filename": filename, "declared_lines": declared_lines, **timestamps}

    loaded_files = ("complete", "short", "over", "undeclared", "unlogged")
    log = [
        make_log_entry("complete", 2),
        make_log_entry("complete", 9, 1),
        make_log_entry("short", 2),
        make_log_entry("short", 3),
        make_log_entry("over", 1, 1),
    ]
    source = landing.land(
        raw_contact=[
            make_contact(line, dl_filename=name)
            for name in loaded_files
            for line in (1, 1, 2, None)
        ],
        landed_files=[
            *log,
            make_log_entry("undeclared", None),
            make_log_entry("not_loaded", None),
        ],
    )
    report = file_load_reconciliation(spark, source).toArrow()
    assert all(
        name == status for name, status in listed(report, "dl_filename", "status")
    )
    on_time = dict.fromkeys(("complete", "short", "undeclared", "not_loaded"), False)
    assert collect_as_dict(report, "status", "is_late") == {
        "over": True,
        "unlogged": None,
        **on_time,
    }


def test_missing_line_ranges_are_bounded_by_one_and_max_line(spark, landing):
    source = landing.land(
        raw_contact=[make_contact(line) for line in (-4, 0, 3, 64, 200)],
        raw_account=[make_account(65)],
    )
    ranges_df = missing_line_ranges(spark, source)
    assert listed(ranges_df, "first_missing", "last_missing", "missing_lines") == [
        (1, 2, 2),
        (4, 63, 60),
        (66, 199, 134),
    ]


def test_resent_record_conflicts_only_when_distinct_rows_differ(spark, landing):
    original_rows = [
        make_contact(1, "a"),
        make_contact(1, "b"),
        make_contact(2, None),
        make_contact(3, "a"),
        make_contact(3, "b"),
    ]
    resent_rows = [
        make_contact(1, "b"),
        make_contact(1, "a"),
        make_contact(1, "a"),
        make_contact(2, ""),
        make_contact(3, "a"),
    ]
    source = landing.land(
        raw_contact=original_rows
        + [row | {"dl_filename": "again.csv"} for row in resent_rows]
    )
    assert listed(
        resent_record_conflicts(spark, source), "dl_line_no", "version_count"
    ) == [(2, 2), (3, 2)]


def test_resent_correction_supersedes_original_without_duplicating_customer(
    spark, landing, target
):
    landing.land(**make_people("anne", "bo"))
    source = landing.land(
        raw_account=[make_account(1, "Ann", dl_filename="again.csv")] * 2
        + [make_account(None, dl_filename="again.csv")],
        raw_contact=[
            make_contact(2, "bo@mail.example", dl_filename=name)
            for name in ("zz.csv", None)
        ],
        landed_files=[{"dl_filename": "again.csv", "landed_at": utc_time(1, 12)}],
    )
    report_df = supersede_resent_records(spark, source, target.name).filter(
        "superseded_by IS NOT NULL"
    )
    expected = [
        ("raw_account", 1, "web.csv", "again.csv"),
        ("raw_contact", 2, "web.csv", "zz.csv"),
    ]
    assert (
        listed(report_df, "table_name", "dl_line_no", "dl_filename", "superseded_by")
        == expected
    )
    assert listed(
        target.read("superseded_raw_account"), "first_name", "superseded_by"
    ) == [("anne", "again.csv")]
    assert listed(target.read("raw_account"), "dl_line_no") == [
        (None,),
        (1,),
        (1,),
        (2,),
    ]
    assert [
        reconciled_records(spark, location).count()
        for location in (source, target.name)
    ] == [3, 2]
    with pytest.raises(ValueError, match="overwrite the input"):
        supersede_resent_records(spark, source, f"{source}/")


def test_quarantine_stores_full_rows_with_first_rejection_reason(
    spark, landing, target
):
    source = landing.land(
        raw_location=[
            make_location(None, post_code=" "),
            make_location(1, post_code="null"),
            make_location(2, user_id=7),
        ],
        raw_account=[
            make_account(None, " "),
            make_account(1),
            make_account(2, middle_names=None),
        ],
        raw_contact=[
            make_contact(None, None),
            make_contact(1, " None", mobile_no="0123"),
            make_contact(2, "ann"),
        ],
        email_exclusions=[{"email_address": "none"}],
    )
    rejected_rows = {
        table: listed(read_table(spark, source, table)) for table in RAW_TABLES
    }
    quarantine_rejected_rows(
        spark, landing.land(**make_people("ann", first_line=3)), target.name
    )
    reasons = [
        ("blank_post_code", "junk_post_code", "no_name"),
        ("blank_name", "no_address", "null_middle_name"),
        ("null_email", "excluded_email", "no_domain"),
    ]
    for table, table_reasons in zip(RAW_TABLES, reasons):
        assert listed(target.read(f"quarantine_{table}")) == [
            (*row, reason) for row, reason in zip(rejected_rows[table], table_reasons)
        ]


def test_coverage_counts_invalid_rows_as_present_but_not_linked_to_customer(
    spark, landing
):
    landing.land(**make_people("ann", " "))
    source = landing.land(raw_contact=[make_contact(3, "none"), make_contact(None)])
    expected = [
        ("WEB", False, False, True, 1, 0, 0, 1),
        ("WEB", True, True, True, 2, 1, 1, 0),
    ]
    assert listed(record_coverage(spark, source)) == expected


def test_spelling_variants_fan_out_details_but_not_customers(spark, landing):
    landing.land(**make_people("ann", "bo"))
    source = landing.land(
        raw_account=[make_account(1, "ANN")],
        raw_contact=[make_contact(1, "a@x"), make_contact(3), make_contact(3, "@")],
    )
    assert [row[2:] for row in listed(record_fanout(spark, source))] == [
        (1, 2, 2, 4, 2),
        (3, 0, 2, 2, 2),
    ]


def test_excluded_contacts_are_written_and_quoted_emails_are_not_excluded(
    spark, landing, target
):
    source = landing.land(
        raw_contact=[
            make_contact(1, " A@x"),
            make_contact(1, "a@x"),
            make_contact(None, "a@x"),
            make_contact(2, "'a@x'"),
            make_contact(3),
        ],
        email_exclusions=[
            {"email_address": email} for email in ("a@x", "A@X ", "unused@x", None)
        ],
    )
    assert listed(exclusion_list_hits(spark, source, target.name)) == [
        ("a@x", 2, 2, 1),
        ("unused@x", 1, 0, 0),
    ]
    assert listed(target.read(EXCLUDED_CONTACTS), "dl_line_no", "email_id") == [
        (None, "a@x"),
        (1, " A@x"),
        (1, "a@x"),
    ]


def test_exclusion_candidate_requires_more_than_five_valid_surnames(spark, landing):
    records = list(
        enumerate(
            [("six@x", name) for name in "ABCDEF"]
            + [("five@x", name) for name in "ABCDE."]
        )
    )
    source = landing.land(
        raw_location=[make_location(line) for line, _ in records],
        raw_account=[make_account(line, last=name) for line, (_, name) in records],
        raw_contact=[make_contact(line, email) for line, (email, _) in records]
        + [make_contact(99, "six@x")],
    )
    assert listed(exclusion_candidates(spark, source)) == [("six@x", 6, 1, 7)]


def test_integrity_audit_counts_violations_per_check(spark, landing):
    valid_partition = {"record_date": date(2024, 2, 1)}
    source = landing.land(
        published_customers=[
            make_customer(1),
            make_customer(2),
            make_customer(5, "BO"),
            make_customer(7, **valid_partition),
        ],
        published_details=[
            make_detail(1),
            make_detail(3),
            make_detail(3),
            make_detail(4),
            make_detail(7, **valid_partition),
        ],
    )
    audit_df = published_integrity_audit(spark, source)
    assert listed(audit_df, *INTEGRITY_CHECKS, "is_sound") == [
        (0, 0, 0, 0, True),
        (3, 2, 1, 1, False),
    ]


def test_phonetic_matching_finds_variant_missed_by_exact_matching(spark, landing):
    source = landing.land(
        raw_location=[make_location(line) for line in range(4)],
        raw_account=[
            make_account(line, name)
            for line, name in enumerate(["Ann", "ANN", "Anne", "Anna"])
        ],
        reviewed_pairs=[
            make_review(1, 0, 1, True),
            make_review(2, 0, 2, True),
            make_review(3, 0, 3, False),
            make_review(4, 1, 2, None),
        ],
    )
    expected = [
        ("exact", 1, 0, 1, 1.0, 0.5),
        ("phonetic", 2, 1, 0, round(2 / 3, 9), 1.0),
    ]
    assert listed(customer_accuracy(spark, source)) == expected
