from datetime import date

import pytest

from selfsame.cli import main
from selfsame.jobs import JOBS
from selfsame.model import LINEAGE_KEY
from selfsame.plans.publishing.backfill import SNAPSHOTS
from selfsame.plans.publishing.incremental import CustomerStore
from selfsame.plans.publishing.register import open_register
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, SCHEMAS
from tests.support import listed
from tests.tables import (
    make_account,
    utc_time,
    make_customer,
    make_detail,
    make_location,
    make_people,
)


def test_daily_run_and_purge_in_catalog_tables(spark, landing):
    spark.sql("CREATE DATABASE staging")
    spark.sql("CREATE DATABASE business")
    landing.land(**make_people("ann"))
    landing.land(
        raw_location=[make_location(2)],
        raw_account=[make_account(2, "Bo", middle_names=None)],
    )
    location_args = ["--source", landing.path, "--published", "catalog:business"]
    options = [
        "--staging",
        "catalog:staging",
        "--run-time",
        "2024-05-15T23:00",
        "--repair",
        "keep_null_middle",
    ]

    main(["daily", "7", "70", *location_args, *options])
    columns = (
        "std_fname",
        "std_email_id",
        "job_id",
        "job_run_id",
        "insert_dttm",
        "record_date",
    )
    audit_values = (7, 70, utc_time(5, 15, 23), date(2024, 5, 15))
    customers_df = spark.table("business.published_customers")
    assert listed(customers_df, *columns) == [
        ("ANN", "ann@mail.example", *audit_values),
        ("BO", "", *audit_values),
    ]

    landing.land(email_exclusions=[{"email_address": "ann@mail.example"}])
    main(["purge", *location_args])
    assert listed(
        spark.table("business.published_details"), "customer_id", "orig_email_id"
    ) == [(1, None), (2, None)]


def test_daily_run_supports_existing_tables_with_custom_names_and_types(spark, landing):
    spark.sql("CREATE DATABASE lake")
    spark.sql("CREATE DATABASE planning")
    feeds = read_feeds(spark, landing.land(**make_people("ann")))
    string_key_feeds = feeds.map_raw(
        lambda df: df.withColumns({key: df[key].cast("string") for key in LINEAGE_KEY})
    )
    for name, df in zip(
        ("address", "account", "contact"), string_key_feeds.raw_tables().values()
    ):
        df.write.saveAsTable(f"lake.{name}")
    feeds.exclusions.write.saveAsTable("planning.ignored")
    schema = SCHEMAS[PUBLISHED_CUSTOMERS].replace(
        "record_date date", "record_date string"
    )
    spark.sql(
        f"CREATE TABLE lake.customer ({schema}) USING parquet PARTITIONED BY (record_date)"
    )

    table_mapping = "raw_location=address,raw_account=account,raw_contact=contact,email_exclusions=planning.ignored"
    output_args = [
        "--staging",
        "catalog:lake",
        "--published",
        "catalog:lake,published_customers=customer",
    ]
    main(
        [
            "daily",
            "7",
            "70",
            "--source",
            f"catalog:lake,{table_mapping}",
            *output_args,
            "--run-time",
            "2024-05-16T01:00+02:00",
        ]
    )
    assert listed(
        spark.table("lake.customer"), "customer_id", "std_fname", "record_date"
    ) == [(1, "ANN", "2024-05-15")]


def test_stateful_commands_write_to_target(landing, target):
    source = landing.land(**make_people("ann"), published_customers=[make_customer(5)])
    location_args = ["--source", source, "--target", target.name]
    main(["register", *location_args, "--published", source])
    assert listed(open_register(target).read(), "customer_id", "outcome") == [
        (5, "kept")
    ]
    main(["update", *location_args])
    assert listed(CustomerStore(target).customers(), "customer_id", "std_fname") == [
        (1, "ANN")
    ]
    main(["backfill", "2024-01-09", "2024-01-10", *location_args])
    assert listed(target.read(SNAPSHOTS), "record_date") == [(date(2024, 1, 10),)]
    main(["stream", "stream_email_match", *location_args])
    assert listed(target.read("matched_emails"), "std_email_str") == [("ann",)]


def test_runs_job_by_name_with_parameters(landing, target):
    source = landing.land(
        published_details=[make_detail(customer_id) for customer_id in range(10)]
    )
    command = ["run", "review_sample", "--source", source, "--target", target.name]
    main([*command, "--set", "per_stratum=2"])
    assert listed(target.read("review_sample_result"), "draw_no", "weight") == [
        (1, 5.0),
        (2, 5.0),
    ]
    with pytest.raises(SystemExit, match="per_stratum"):
        main([*command, "--set", "size=2"])


def test_stages_can_be_queried_in_sql(spark, landing, capsys):
    main(
        [
            "sql",
            "SELECT uniq_string_key FROM reconciled_records",
            "--source",
            landing.land(**make_people("ann")),
        ]
    )
    assert "MS;LEE;ANN;;1 HIGH ST;AB1 2CD;ann@mail.example" in capsys.readouterr().out


def test_missing_table_error_includes_table_name(target):
    with pytest.raises(SystemExit, match="raw_location"):
        main(["update", "--source", target.name, "--target", target.name])


def test_all_jobs_are_listed(capsys):
    main(["list"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
