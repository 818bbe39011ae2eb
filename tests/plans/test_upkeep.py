"""Tests for jobs that modify stored tables: register merge, customer store update, purge and backfill."""

import os
from datetime import date
from pathlib import Path

import pytest

from selfsame.model import IDENTITY_COLUMNS, LINEAGE_KEY
from selfsame.operators.reconcile import reconcile_feeds
from selfsame.plans.publishing import rehearsals
from selfsame.plans.publishing.backfill import backfill_month_ends
from selfsame.plans.publishing.incremental import CustomerStore
from selfsame.plans.publishing.purge import purge_listed_emails
from selfsame.plans.publishing.register import merge_into_register
from selfsame.plans.publishing.rehearsals import incremental_file_update
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import (
    EMAIL_EXCLUSIONS,
    PUBLISHED_CUSTOMERS,
    PUBLISHED_DETAILS,
)
from selfsame.sources.versioned import VersionedTable
from selfsame.sources.warehouse import FolderWarehouse, read_table
from tests.support import assert_matches_sql, listed, collect_as_dict
from tests.tables import (
    LandingZone,
    make_account,
    utc_time,
    make_contact,
    make_customer,
    make_detail,
    make_location,
    make_people,
)


def test_register_ids_are_stable_across_retirement_and_reactivation(
    spark, landing, target
):
    source = landing.land(
        published_customers=[
            make_customer(5),
            make_customer(9, "OLD", record_date=date(2023, 1, 1)),
        ],
        **make_people("ann", "bo"),
    )

    def run_merge(names, day):
        reconciled_df = reconcile_feeds(read_feeds(spark, source))
        published_df = read_table(spark, source, PUBLISHED_CUSTOMERS)
        register_df = merge_into_register(
            target,
            reconciled_df.filter(reconciled_df.std_fname.isin(names)),
            published_df,
            utc_time(5, day),
        )
        return listed(
            register_df,
            "customer_id",
            "std_fname",
            "outcome",
            "active_ind",
            "modified_dttm",
        )

    expected_initial = [
        (5, "ANN", "retired", "N", utc_time(5, 1)),
        (10, "BO", "new", "Y", utc_time(5, 1)),
    ]
    assert run_merge(["BO"], day=1) == expected_initial
    assert run_merge(["BO"], day=1) == expected_initial
    assert run_merge(["ANN", "BO"], day=2) == [
        (5, "ANN", "kept", "Y", utc_time(5, 2)),
        (10, "BO", "kept", "Y", utc_time(5, 1)),
    ]
    with pytest.raises(ValueError, match="later"):
        run_merge(["ANN"], day=1)


def test_incremental_update_matches_rebuild_and_gives_new_customers_highest_ids(
    spark, source
):
    customers_df = incremental_file_update(spark, source)
    assert_matches_sql(
        customers_df, source, "identity_rows", *IDENTITY_COLUMNS, "detail_rows"
    )
    rows_before = collect_as_dict(customers_df, "customer_id", "rows_before")
    new_ids = [
        customer_id for customer_id, row_count in rows_before.items() if not row_count
    ]
    assert 0 < len(new_ids) < len(rows_before)
    assert new_ids == list(range(min(new_ids), max(rows_before) + 1))


def test_late_arriving_row_reassigns_record_exactly_once_after_crash(
    spark, landing, target, monkeypatch
):
    def fail_on_ledger_write(
        table, *args, original_write=VersionedTable.write, **kwargs
    ):
        if table.name == "ledger":
            raise ConnectionError
        return original_write(table, *args, **kwargs)

    def collect_customers():
        return listed(store.customers(), "customer_id", "std_fname", "detail_rows")

    store = CustomerStore(target)
    store.add_new_files(
        read_feeds(
            spark,
            landing.land(
                raw_contact=[make_contact(1)], raw_location=[make_location(1)]
            ),
        )
    )
    assert collect_customers() == [(1, None, 1)]

    landing.land(
        raw_account=[make_account(1, dl_filename="late.csv")],
        raw_contact=[make_contact(1, dl_filename=None)],
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "write", fail_on_ledger_write)
        store.add_new_files(read_feeds(spark, landing.path))
    assert collect_customers() == [(1, None, 1)]

    for _ in range(2):
        store.add_new_files(read_feeds(spark, landing.path))
        assert (store.version(), collect_customers()) == (1, [(2, "ANN", 1)])
    assert_matches_sql(
        store.details(),
        landing.path,
        "reconciled_rows",
        *LINEAGE_KEY,
        *IDENTITY_COLUMNS,
    )
    assert listed(
        store.processed_files().selectExpr(
            "feed", "dl_filename", "substring_index(data_file, '/', -1)"
        )
    ) == [
        ("raw_account", "late.csv", "3.parquet"),
        ("raw_contact", None, "3.parquet"),
        ("raw_contact", "web.csv", "2.parquet"),
        ("raw_location", "web.csv", "2.parquet"),
    ]


def test_rows_before_includes_only_files_landed_before_cutoff(spark, landing):
    landing.land(**make_people("ann", "ann", "bo"))
    source = landing.land(
        **make_people("ann", "cy", first_line=4, dl_filename="on_the_dot.csv"),
        landed_files=[
            {"dl_filename": "web.csv", "landed_at": utc_time(2, 29, 23, 59)},
            {"dl_filename": "on_the_dot.csv", "landed_at": utc_time(3, 1)},
        ],
    )
    customers_df = incremental_file_update(spark, source)
    assert listed(customers_df, "std_fname", "rows_before", "detail_rows") == [
        ("ANN", 2, 3),
        ("BO", 1, 1),
        ("CY", 0, 1),
    ]


def test_late_row_with_known_filename_is_ingested_without_rereading_processed_files(
    spark, target, tmp_path
):
    landing = LandingZone(tmp_path / "landing é 100%")
    store = CustomerStore(target)
    store.add_new_files(read_feeds(spark, landing.land(**make_people("ann"))))
    for file in Path(landing.path).glob("raw_*/2.parquet"):
        mtime_ns = file.stat().st_mtime_ns
        file.write_bytes(b"deliberately corrupted for the test")
        os.utime(file, ns=(mtime_ns, mtime_ns))
    store.add_new_files(
        read_feeds(spark, landing.land(**make_people("bo", first_line=2)))
    )
    assert listed(store.customers(), "customer_id", "std_fname") == [
        (1, "ANN"),
        (2, "BO"),
    ]


def test_interrupted_purge_completes_on_retry_and_can_empty_a_partition(
    spark, landing, target, monkeypatch
):
    def fail_on_customers_write(
        warehouse, table, df, original_replace=FolderWarehouse.replace_dates
    ):
        if table == PUBLISHED_CUSTOMERS:
            raise ConnectionError
        original_replace(warehouse, table, df)

    excluded_email = "shop@mail.example"
    old_partition = {"record_date": date(2023, 1, 1)}
    source = landing.land(
        published_customers=[
            make_customer(1),
            make_customer(2, "BO", excluded_email),
            make_customer(3, None, excluded_email, **old_partition),
        ],
        published_details=[
            make_detail(1, orig_email_id="kept"),
            make_detail(2, orig_email_id=excluded_email),
            make_detail(3, **old_partition),
        ],
        email_exclusions=[
            {"email_address": " SHOP@mail.example"},
            {"email_address": ""},
        ],
    )
    for table in (PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS):
        target.replace_dates(table, read_table(spark, source, table))
    exclusions_df = read_table(spark, source, EMAIL_EXCLUSIONS)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FolderWarehouse, "replace_dates", fail_on_customers_write)
        purge_listed_emails(target, exclusions_df)
    for expected_hits in (2, 0):
        assert purge_listed_emails(target, exclusions_df).count() == expected_hits
        assert collect_as_dict(
            target.read(PUBLISHED_CUSTOMERS), "customer_id", "std_email_id"
        ) == {1: "ann@mail.example", 2: ""}
        assert collect_as_dict(
            target.read(PUBLISHED_DETAILS), "customer_id", "orig_email_id"
        ) == {1: "kept", 2: None}


def test_backfill_is_point_in_time_and_overwrites_only_requested_dates(
    spark, landing, target
):
    def run_backfill(*months):
        snapshots_df = backfill_month_ends(
            spark,
            landing.path,
            target.name,
            [date(2024, month, 20) for month in months],
        )
        return listed(
            snapshots_df.selectExpr(
                "month(record_date)", "customer_id", "std_fname", "std_email_id"
            )
        )

    landing.land(
        raw_location=[make_location(1)],
        raw_account=[make_account(1)],
        raw_contact=[
            make_contact(1, "a@x", dl_filename="late.csv"),
            make_contact(1, "b@x", dl_filename="late.csv"),
        ],
        landed_files=[
            {"dl_filename": "late.csv", "landed_at": utc_time(2, 20, 23, 59)}
        ],
    )
    february_rows = [(2, 1, "ANN", "a@x"), (2, 2, "ANN", "b@x")]
    assert run_backfill(1, 2) == [(1, 1, "ANN", ""), *february_rows]
    landing.land(landed_files=[{"dl_filename": "web.csv", "landed_at": utc_time(3, 1)}])
    assert run_backfill(1) == february_rows


REHEARSAL_CASES = [
    (
        rehearsals.daily_customer_run,
        ("customer_id", "dl_line_no"),
        [(1, 2), (1, 3), (2, 1)],
    ),
    (rehearsals.resume_stopped_run, ("customer_id", "detail_rows"), [(1, 2), (2, 1)]),
    (
        rehearsals.publish_customers,
        ("job_run_id", "customer_id"),
        [(1, 5), (1, 6), (9002, 1), (9002, 2)],
    ),
    (
        rehearsals.publish_match_details,
        ("job_run_id", "customer_id"),
        [(1, 6), (9002, 1), (9002, 1), (9002, 2)],
    ),
    (
        rehearsals.stable_id_upsert,
        ("customer_id", "outcome"),
        [(5, "kept"), (6, "retired"), (7, "new")],
    ),
    (
        rehearsals.purge_excluded_emails,
        ("customer_id", "was_hit", "detail_rows"),
        [(5, False, 0)],
    ),
]


@pytest.mark.parametrize("rehearsal, columns, expected", REHEARSAL_CASES)
def test_dry_run_returns_result_without_modifying_input(
    spark, landing, rehearsal, columns, expected
):
    source = landing.land(
        **make_people("bo", "ann", "ann"),
        published_customers=[
            make_customer(5),
            make_customer(6, None, "shop@mail.example"),
        ],
        published_details=[make_detail(6)],
        email_exclusions=[{"email_address": "shop@mail.example"}],
    )
    files_before = set(Path(source).rglob("*"))
    assert listed(rehearsal(spark, source), *columns) == expected
    assert set(Path(source).rglob("*")) == files_before
