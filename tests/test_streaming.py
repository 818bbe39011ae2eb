"""Test that each streaming job matches its batch result, however rows are split across files, micro-batches and restarts."""

from pathlib import Path
from random import Random

import pytest

from selfsame.jobs import STREAMING_JOBS
from selfsame.model import IDENTITY_COLUMNS, LINEAGE_KEY, STD_EMAIL
from selfsame.plans.publishing.incremental import CustomerStore
from selfsame.sources.schemas import EMAIL_EXCLUSIONS, RAW_TABLES
from selfsame.sources.versioned import VersionedTable
from selfsame.streaming.matching import (
    stream_current_address,
    stream_customer_register,
    stream_name_address_match,
)
from selfsame.streaming.monitoring import (
    stream_feed_quality,
    stream_shared_email_bursts,
)
from selfsame.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, listed, collect_as_dict, get_physical_plan
from tests.tables import make_account, utc_time, make_contact, make_location

# For streaming jobs without their own reference SQL: the equivalent batch query and the columns to compare.
BATCH_RESULTS = {
    "stream_email_match": ("email_match", *LINEAGE_KEY, "email_id", *STD_EMAIL),
    "stream_customer_register": ("identity_rows", *IDENTITY_COLUMNS, "detail_rows"),
}


def delete_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_commit = max(
        Path(target.name).glob("checkpoints/*/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_with_late_rows_duplicates_and_replay(
    spark, landing, target, name
):
    tables = generate_edge_case_tables(seed=2)
    shuffled = {
        table: Random(table).sample(tables[table], len(tables[table]))
        for table in RAW_TABLES
    }
    landing.land(
        email_exclusions=tables[EMAIL_EXCLUSIONS],
        **{table: rows[:100] for table, rows in shuffled.items()},
    )
    STREAMING_JOBS[name](spark, landing.path, target.name)
    delete_last_commit(target)

    landing.land(**{table: rows[80:] for table, rows in shuffled.items()})
    result_df = STREAMING_JOBS[name](spark, landing.path, target.name)
    assert_matches_sql(result_df, landing.path, *BATCH_RESULTS.get(name, [name]))


def test_deleted_customer_id_is_not_reused(spark, landing, target):
    def ingest_and_get_ids(**tables):
        return collect_as_dict(
            stream_customer_register(spark, landing.land(**tables), target.name),
            "std_fname",
            "customer_id",
        )

    assert ingest_and_get_ids(raw_contact=[make_contact(1)]) == {None: 1}
    assert ingest_and_get_ids(
        raw_account=[make_account(1)], raw_location=[make_location(1)]
    ) == {"ANN": 2}
    assert ingest_and_get_ids(raw_contact=[make_contact(2)]) == {"ANN": 2, None: 3}


def test_late_event_merges_two_bursts(spark, landing, target):
    def ingest_and_get_bursts(*hours_per_file):
        for hours in hours_per_file:
            landing.land(
                raw_contact=[
                    make_contact(1, dl_file_timestamp=utc_time(1, 1, hour))
                    for hour in hours
                ]
            )
        bursts_df = stream_shared_email_bursts(
            spark, landing.path, target.name, Pace(files_per_batch=1)
        )
        return [
            (start.hour, end.hour, record_count)
            for _, start, end, record_count in listed(bursts_df)
        ]

    assert ingest_and_get_bursts([14, 15, 16], [0, 1, 2]) == [(0, 2, 3), (14, 16, 3)]
    assert ingest_and_get_bursts([8, 23]) == [(0, 16, 7)]


def test_replayed_batch_does_not_write_new_register_version(spark, landing, target):
    stream_customer_register(
        spark, landing.land(raw_contact=[make_contact(1)]), target.name
    )
    delete_last_commit(target)
    stream_customer_register(spark, landing.path, target.name)
    assert CustomerStore(target).version() == 0
    assert len(list(Path(target.name, "pieces").iterdir())) == 1


def test_batch_reads_only_bucket_of_changed_email(spark, landing, target, monkeypatch):
    def spy_read(table, *args, original_read=VersionedTable.read):
        scans.extend(
            line
            for line in get_physical_plan(original_read(table, *args)).splitlines()
            if "FileScan" in line
        )
        return original_read(table, *args)

    landing.land(raw_contact=[make_contact(1, f"{i}@mail.example") for i in range(50)])
    stream_shared_email_bursts(spark, landing.path, target.name)
    scans = []
    monkeypatch.setattr(VersionedTable, "read", spy_read)
    stream_shared_email_bursts(
        spark,
        landing.land(raw_contact=[make_contact(2, "7@mail.example")]),
        target.name,
    )
    slot_scans = [scan for scan in scans if "slot#" in scan]
    assert slot_scans and all("EqualTo(bucket," in scan for scan in slot_scans)


def test_late_address_matches_name_but_does_not_become_current(spark, landing, target):
    january, february = (
        {"user_id": 1, "dl_file_timestamp": utc_time(month, 1)} for month in (1, 2)
    )
    landing.land(
        raw_account=[make_account(1, **january)],
        raw_location=[make_location(1, address, **february) for address in "CB"],
    )
    source = landing.land(raw_location=[make_location(1, "A", **january)])
    trigger_config = Pace(files_per_batch=2)
    assert listed(stream_current_address(spark, source, None, trigger_config)) == [
        (1, "AB1 2CD", "B", utc_time(1, 1), utc_time(2, 1))
    ]
    assert listed(
        stream_name_address_match(spark, source, None, trigger_config), "std_addr_lines"
    ) == [("A",)]


def test_feed_quality_counts_email_in_first_matching_category(spark, landing):
    source = landing.land(
        raw_contact=[
            make_contact(1, email) for email in ("NULL", "none", "ann", "a@x", "a@x")
        ],
        email_exclusions=[
            {"email_address": entry} for entry in ("null", "none", "None")
        ],
    )
    assert listed(stream_feed_quality(spark, source)) == [
        ("WEB", utc_time(1, 10), 5, 1, 1, 1, 2)
    ]
