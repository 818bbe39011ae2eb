"""Test reruns, interruptions and restarts of the daily run."""

from dataclasses import replace
from pathlib import Path

import pytest

from selfsame.model import PUBLISHED_KEY, Repairs, Run
from selfsame.plans.matching.customers import STAGED_DETAILS
from selfsame.plans.publishing.daily import DailyRun
from selfsame.plans.publishing.purge import purge_listed_emails
from selfsame.plans.publishing.tables import write_details
from selfsame.plans.quality.published import published_integrity_audit
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS
from selfsame.sources.warehouse import open_warehouse, read_table
from tests.support import listed
from tests.tables import (
    LandingZone,
    make_account,
    utc_time,
    make_customer,
    make_location,
    make_people,
)

MONDAY_RUN = Run(job_id=1, run_id=10, time=utc_time(5, 13, 23, 30))
TUESDAY_RUN = Run(job_id=1, run_id=11, time=utc_time(5, 14, 2))
TUESDAY_RERUN = Run(job_id=1, run_id=12, time=utc_time(5, 14, 6))


def make_daily_run(source, target, run_context):
    return DailyRun(read_feeds(target.spark, source), target, target, run_context)


def published(target):
    """Return the day, run ID, original first name and customer first name of each published detail row."""
    joined_df = target.read(PUBLISHED_DETAILS).join(
        target.read(PUBLISHED_CUSTOMERS), [*PUBLISHED_KEY, "job_run_id"], "full"
    )
    return listed(
        joined_df.selectExpr(
            "day(record_date)", "job_run_id", "orig_fname", "std_fname"
        )
    )


def test_run_overwrites_only_its_date_partition_and_empty_run_is_noop(
    landing, target, tmp_path
):
    make_daily_run(landing.land(**make_people("bo")), target, MONDAY_RUN).execute()
    make_daily_run(landing.path, target, TUESDAY_RUN).execute()
    make_daily_run(
        landing.land(**make_people("ann", first_line=2)), target, TUESDAY_RERUN
    ).execute()
    expected = [(13, 10, "bo", "BO"), (14, 12, "ann", "ANN"), (14, 12, "bo", "BO")]
    assert published(target) == expected
    make_daily_run(LandingZone(tmp_path / "empty").path, target, TUESDAY_RUN).execute()
    assert published(target) == expected


@pytest.mark.parametrize("last_step", ["stage", "publish_details"])
def test_restart_publishes_staged_data_and_ignores_new_input(
    landing, target, last_step
):
    make_daily_run(landing.land(**make_people("bo")), target, MONDAY_RUN).execute(
        stop_after=last_step
    )
    assert not target.exists(PUBLISHED_CUSTOMERS)
    make_daily_run(
        landing.land(**make_people("ann", first_line=2)), target, MONDAY_RUN
    ).execute()
    assert published(target) == [(13, 10, "bo", "BO")]


def test_restart_rebuilds_staging_tables_overwritten_by_another_failed_run(
    landing, target, monkeypatch
):
    def stage_and_crash(run, original_stage=DailyRun.stage):
        original_stage(run)
        raise ConnectionError

    make_daily_run(landing.land(**make_people("bo")), target, MONDAY_RUN).execute(
        stop_after="publish_details"
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DailyRun, "stage", stage_and_crash)
        make_daily_run(
            landing.land(**make_people("ann", first_line=2)), target, TUESDAY_RUN
        ).execute()
    make_daily_run(landing.path, target, MONDAY_RUN).execute()
    assert published(target) == [(13, 10, "ann", "ANN"), (13, 10, "bo", "BO")]


@pytest.mark.parametrize(
    "next_run, sound_days",
    [(replace(MONDAY_RUN, time=utc_time(5, 14, 0, 10)), [13]), (TUESDAY_RUN, [13, 14])],
    ids=["same", "other"],
)
def test_next_run_after_midnight_completes_partially_published_date(
    landing, target, next_run, sound_days
):
    make_daily_run(landing.land(**make_people("bo")), target, MONDAY_RUN).execute(
        stop_after="publish_details"
    )
    make_daily_run(
        landing.land(**make_people("ann", first_line=2)), target, next_run
    ).execute()
    audit_df = published_integrity_audit(target.spark, target.name).selectExpr(
        "day(record_date)", "is_sound"
    )
    assert listed(audit_df) == [(day, True) for day in sound_days]


def test_restart_reuses_logged_repair_options(landing, target, monkeypatch):
    def crash(run):
        raise ConnectionError

    source = landing.land(
        raw_location=[make_location(1)],
        raw_account=[make_account(1, middle_names=None)],
    )
    make_daily_run(source, target, MONDAY_RUN).execute(stop_after="stage")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DailyRun, "stage", crash)
        replace(
            make_daily_run(source, target, TUESDAY_RUN),
            repairs=Repairs(keep_null_middle=True),
        ).execute()
    make_daily_run(source, target, TUESDAY_RUN).execute()
    assert published(target) == [(14, 11, "Ann", "ANN")]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_unpartitioned_table_is_rejected_before_any_write(
    spark, landing, target, in_catalog
):
    if in_catalog:
        spark.sql("CREATE DATABASE unpartitioned")
    warehouse = open_warehouse(spark, "catalog:unpartitioned") if in_catalog else target
    source = landing.land(**make_people("bo"), published_customers=[make_customer(1)])
    rows_before = listed(
        warehouse.overwrite(
            PUBLISHED_CUSTOMERS, read_table(spark, source, PUBLISHED_CUSTOMERS)
        )
    )
    with pytest.raises(ValueError, match="partitioned by record_date"):
        make_daily_run(source, warehouse, MONDAY_RUN).execute()
    with pytest.raises(ValueError, match="partitioned by record_date"):
        purge_listed_emails(
            warehouse, spark.sql("SELECT 'ann@mail.example' AS email_address")
        )
    assert listed(warehouse.read(PUBLISHED_CUSTOMERS)) == rows_before
    assert not warehouse.exists(PUBLISHED_DETAILS) and not warehouse.exists(
        STAGED_DETAILS
    )


def test_write_details_limits_files_per_date_partition(source, target):
    make_daily_run(source, target, MONDAY_RUN).execute(stop_after="stage")
    write_details(
        target, target.read(STAGED_DETAILS).repartition(10), MONDAY_RUN, max_files=3
    )
    assert (
        len(
            list(
                Path(target.path(PUBLISHED_DETAILS)).glob(
                    "record_date=2024-05-13/*.parquet"
                )
            )
        )
        == 3
    )


def test_run_context_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        Run(1, 1, utc_time(5, 13).replace(tzinfo=None))
