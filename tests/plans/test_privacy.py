"""Test erasure requests and the pseudonymised export. All secrets in this module are dummy test values."""

import hmac
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from selfsame.cli import main
from selfsame.model import Run
from selfsame.plans.publishing.daily import DailyRun
from selfsame.plans.publishing.erasure import IGNORED_REQUESTS
from selfsame.plans.publishing.export import (
    CUSTOMER_EXPORT,
    pseudonymised_customer_export,
)
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS
from selfsame.sources.warehouse import FolderWarehouse, read_table
from tests.support import listed
from tests.tables import (
    make_account,
    utc_time,
    make_contact,
    make_customer,
    make_detail,
    make_location,
    make_people,
    read_rows,
)

RUN = Run(job_id=1, run_id=2, time=utc_time(5, 15))


def make_erasure_requests(*identifiers):
    fields = (
        "user_id" if isinstance(identifier, int) else "email_address"
        for identifier in identifiers
    )
    return [
        {"request_id": request_id, field: identifier}
        for request_id, (field, identifier) in enumerate(zip(fields, identifiers))
    ]


def publish(source, target):
    for table in (PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS):
        target.replace_dates(table, read_table(target.spark, source, table))


def erase(source, target):
    main(["erase", "--source", source, "--published", target.name])


def read_stored_text(target):
    """Return the contents of all Parquet data files under the target as one lowercase string."""
    return str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(target.name).rglob("part-*.parquet")
        ]
    ).lower()


def test_erasure_removes_all_subject_data_despite_failure_and_resumed_run(
    spark, landing, target, monkeypatch
):
    def fail_on_customers_write(
        warehouse, table, df, original_replace_dates=FolderWarehouse.replace_dates
    ):
        if table == PUBLISHED_CUSTOMERS:
            raise ConnectionError
        original_replace_dates(warehouse, table, df)

    earlier_partition = {"record_date": date(2023, 1, 1)}
    landing.land(**make_people("zelda", "bo"), published_customers=[make_customer(1)])
    source = landing.land(
        raw_account=[make_account(3, "Quentin", user_id=7)],
        raw_location=[make_location(3)],
        raw_contact=[make_contact(4, "'zelda@mail.example")],
        published_customers=[
            make_customer(2, "QUENTIN", ""),
            make_customer(1, None, "zelda@mail.example", **earlier_partition),
        ],
        published_details=[
            make_detail(1),
            make_detail(2),
            make_detail(1, **earlier_partition),
            make_detail(9, orig_email_id='"zelda@mail.example"'),
        ],
        erasure_requests=make_erasure_requests(" Zelda@Mail.example\r", 7, None),
    )
    publish(source, target)
    DailyRun(read_feeds(spark, source), target, target, RUN).execute(stop_after="stage")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FolderWarehouse, "replace_dates", fail_on_customers_write)
        erase(source, target)
    erase(source, target)
    DailyRun(read_feeds(spark, source), target, target, RUN).execute()

    assert listed(target.read(PUBLISHED_CUSTOMERS), "job_run_id", "std_fname") == [
        (1, "ANN"),
        (2, "BO"),
    ]
    assert listed(target.read(PUBLISHED_DETAILS), "job_run_id", "customer_id") == [
        (1, 1),
        (2, 1),
    ]
    assert "zelda" not in read_stored_text(
        target
    ) and "quentin" not in read_stored_text(target)


def test_erasure_ignores_shared_identifiers_even_after_their_user_count_drops(
    landing, target
):
    shared_email_customers = [
        make_customer(customer_id, email="agent@x", std_lname=name)
        for customer_id, name in enumerate(["LEE", *"BCDEF"])
    ]
    source = landing.land(
        raw_account=[
            make_account(0, user_id=7),
            *(make_account(line, last=str(line), user_id=0) for line in range(1, 7)),
        ],
        raw_location=[make_location(line) for line in range(7)],
        raw_contact=[make_contact(0, "agent@x")],
        published_customers=[
            *shared_email_customers,
            make_customer(6, "BO", "shop@x"),
            make_customer(7, email="", std_lname="1"),
        ],
        email_exclusions=[{"email_address": "'SHOP@x"}],
        erasure_requests=make_erasure_requests("agent@x", "shop@x", "@x", "n/a", 0, 7),
    )
    publish(source, target)
    for _ in range(2):
        erase(source, target)
        assert listed(target.read(PUBLISHED_CUSTOMERS), "customer_id") == [
            (customer_id,) for customer_id in range(1, 8)
        ]
        reasons = [
            reason
            for _, reason in listed(
                target.read(IGNORED_REQUESTS), "request_id", "reason"
            )
        ]
        assert reasons == ["shared", "excluded", "malformed", "malformed", "shared"]


def test_export_matches_reference_post_code_generalisation(spark, source):
    unassigned_rows = read_rows(Path(source))[PUBLISHED_CUSTOMERS]
    expected = []

    def add_expected_rows(rows, area, level):
        for row in rows:
            email = row["std_email_id"]
            token = (
                hmac.new(b"example-secret", email.encode(), "sha256").hexdigest()
                if email
                else None
            )
            expected.append(
                (row["record_date"], row["customer_id"], token, area, level)
            )

    for level, prefix_end in enumerate([None, -2, -3]):
        rows_by_area = defaultdict(list)
        for row in unassigned_rows:
            post_code = b"".join((row["std_post_code"] or "").encode().split()).decode()
            rows_by_area[row["record_date"], post_code[:prefix_end]].append(row)
        unassigned_rows = []
        for (_, area), rows in rows_by_area.items():
            names = {
                name
                for row in rows
                if None not in (name := (row["std_lname"], row["std_fname"]))
            }
            if area and len(names) >= 3:
                add_expected_rows(rows, area, level)
            else:
                unassigned_rows += rows
    add_expected_rows(unassigned_rows, None, None)
    assert listed(pseudonymised_customer_export(spark, source, min_names=3)) == sorted(
        expected
    )


def test_export_excludes_assigned_customers_from_wider_areas_and_does_not_store_secret(
    landing, target, tmp_path
):
    post_codes = [
        "AB1 2CD",
        "AB12CD",
        "AB1 2CE",
        "AB1 3AA",
        "AB1 3BB",
        "AB1 4AA",
        "ZZ9 9ZZ",
        "AB1",
    ]
    rows = [
        make_customer(customer_id, str(customer_id), "a@x", std_post_code=code)
        for customer_id, code in enumerate(post_codes)
    ]
    (tmp_path / "secret").write_text("made-up-secret\n")
    options = ["--secret-file", str(tmp_path / "secret"), "--min-names", "2"]
    main(
        [
            "export",
            "--published",
            landing.land(published_customers=rows),
            "--target",
            target.name,
            *options,
        ]
    )

    expected_areas = [
        ("AB12CD", 0),
        ("AB12CD", 0),
        ("AB1", 2),
        ("AB13", 1),
        ("AB13", 1),
        ("AB1", 2),
        (None, None),
        (None, None),
    ]
    token = hmac.new(b"made-up-secret", b"a@x", "sha256").hexdigest()
    assert [row[2:] for row in listed(target.read(CUSTOMER_EXPORT))] == [
        (token, *area) for area in expected_areas
    ]
    assert "made-up-secret" not in read_stored_text(target)
