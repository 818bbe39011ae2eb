"""Customer identity matching on Spark.

A LOCATION is a folder in which table t is t.parquet, or catalog:NAME for a database of the session's catalog.
Tables that have other names there follow it, as in catalog:business,raw_contact=contact.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone
from fractions import Fraction
from pathlib import Path

from pyspark.errors import AnalysisException

from selfsame.jobs import JOBS_BY_CATEGORY, JOBS, STREAMING_JOBS, Job
from selfsame.model import Repairs, Run
from selfsame.operators.reconcile import reconcile_feeds
from selfsame.plans.matching.stages import register_stage_views
from selfsame.plans.publishing.backfill import backfill_month_ends
from selfsame.plans.publishing.daily import STEPS, DailyRun
from selfsame.plans.publishing.erasure import erase_customers
from selfsame.plans.publishing.export import pseudonymised_customer_export
from selfsame.plans.publishing.incremental import CustomerStore
from selfsame.plans.publishing.purge import purge_listed_emails
from selfsame.plans.publishing.register import merge_into_register
from selfsame.plans.publishing.tables import MAX_DETAIL_FILES
from selfsame.session import build_session
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import (
    EMAIL_EXCLUSIONS,
    ERASURE_REQUESTS,
    PUBLISHED_CUSTOMERS,
)
from selfsame.sources.scratch import scratch_scope
from selfsame.sources.warehouse import open_folder, open_warehouse, read_table
from selfsame.streaming.runner import Pace

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("selfsame").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.command(args)
    except AnalysisException as error:
        raise SystemExit(f"selfsame: {error}") from None


def _daily(args: Namespace) -> None:
    """Resolve the feeds into customers, and stage and publish them. The same command resumes a stopped run."""
    spark = build_session()
    DailyRun(
        feeds=read_feeds(spark, args.source),
        staging=open_warehouse(spark, args.staging),
        published=open_warehouse(spark, args.published),
        run=Run(args.job_id, args.run_id, args.run_time),
        repairs=Repairs(**dict.fromkeys(args.repair, True)),
        max_detail_files=args.max_detail_files,
    ).execute(args.stop_after)


def _register(args: Namespace) -> None:
    """Merge today's identities into a register in which customers keep their ids."""
    spark = build_session()
    reconciled_df = reconcile_feeds(read_feeds(spark, args.source))
    published_df = read_table(spark, args.published, PUBLISHED_CUSTOMERS)
    merge_into_register(
        open_folder(spark, args.target), reconciled_df, published_df, args.run_time
    )


def _update(args: Namespace) -> None:
    """Update a customer store from the files that it has not seen yet."""
    spark = build_session()
    CustomerStore(open_folder(spark, args.target)).add_new_files(
        read_feeds(spark, args.source)
    )


def _purge(args: Namespace) -> None:
    """Remove the emails on the exclusion list from all published dates."""
    spark = build_session()
    purged_df = purge_listed_emails(
        open_warehouse(spark, args.published),
        read_table(spark, args.source, EMAIL_EXCLUSIONS),
    )
    log.info("purged the emails of %d customers", purged_df.count())


def _erase(args: Namespace) -> None:
    """Remove the people who asked to be forgotten from all published dates, and keep them out of later runs."""
    spark = build_session()
    requests_df = read_table(spark, args.source, ERASURE_REQUESTS)
    ignored_df = erase_customers(
        open_warehouse(spark, args.published),
        read_feeds(spark, args.source),
        requests_df,
    )
    log.info("ignored %d emails and logins that identify nobody", ignored_df.count())


def _export(args: Namespace) -> None:
    """Export the published customers with tokens for their emails and areas for their postcodes."""
    secret = args.secret_file.read_text(encoding="utf-8").strip()
    pseudonymised_customer_export(
        build_session(), args.published, args.target, secret, args.min_names
    )


def _backfill(args: Namespace) -> None:
    """Rebuild the customers of past dates from the files that had landed by then."""
    backfill_month_ends(build_session(), args.source, args.target, args.dates)


def _stream(args: Namespace) -> None:
    """Run a streaming job until it has caught up or, with an interval, until it is stopped."""
    STREAMING_JOBS[args.name](
        build_session(),
        args.source,
        args.target,
        Pace(args.files_per_batch, args.interval),
    )


def _run(args: Namespace) -> None:
    """Run a job by name, and write its result to the table NAME_result."""
    job = JOBS[args.name]
    parameters = dict(_parse_job_parameter(job, setting) for setting in args.set)
    if "target" in inspect.signature(job).parameters:
        parameters["target"] = args.target
    spark = build_session()
    open_warehouse(spark, args.target).overwrite(
        f"{args.name}_result", job(spark, args.source, **parameters)
    )


def _sql(args: Namespace) -> None:
    """Show the result of a query over the raw tables and the stages of matching."""
    spark = build_session()
    register_stage_views(spark, args.source)
    spark.sql(args.query).show(args.rows, truncate=False)


def _list(_args: Namespace) -> None:
    """List the jobs that can be run by name."""
    lines = []
    for category, jobs in JOBS_BY_CATEGORY.items():
        lines += [
            f"{category}\n",
            *(f"  {job.__name__:<30}{job.__doc__.splitlines()[0]}\n" for job in jobs),
        ]
    print("".join(lines), end="")


def _parse_job_parameter(job: Job, setting: str) -> tuple[str, int | Fraction]:
    """Parse a ``name=value`` override for one of the job's numeric parameters."""
    param_types = {
        name: type(parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
    }
    numeric_types = {
        name: param_type
        for name, param_type in param_types.items()
        if param_type in (int, Fraction)
    }
    name, _, value = setting.partition("=")
    try:
        return name, numeric_types[name](value)
    except (KeyError, ValueError):
        raise SystemExit(
            f"cannot set {setting}; the numbers of {job.__name__} are {sorted(numeric_types)}"
        ) from None


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="selfsame", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *locations: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for location in locations:
            subparser.add_argument(f"--{location}", required=True, metavar="LOCATION")
        return subparser

    daily_parser = add_command("daily", _daily, "source", "staging", "published")
    daily_parser.add_argument("job_id", type=int)
    daily_parser.add_argument("run_id", type=int)
    daily_parser.add_argument(
        "--repair",
        action="append",
        default=[],
        choices=[repair.name for repair in fields(Repairs)],
    )
    daily_parser.add_argument("--max-detail-files", type=int, default=MAX_DETAIL_FILES)
    daily_parser.add_argument("--stop-after", choices=STEPS, default=STEPS[-1])

    register_parser = add_command(
        "register", _register, "source", "published", "target"
    )
    for command_parser in (daily_parser, register_parser):
        command_parser.add_argument(
            "--run-time",
            type=_instant,
            default=datetime.now(timezone.utc),
            help="by default now",
        )

    add_command("update", _update, "source", "target")
    add_command("purge", _purge, "source", "published")
    add_command("erase", _erase, "source", "published")
    add_command("backfill", _backfill, "source", "target").add_argument(
        "dates", nargs="+", type=date.fromisoformat
    )

    export_parser = add_command("export", _export, "published", "target")
    export_parser.add_argument("--secret-file", type=Path, required=True)
    export_parser.add_argument("--min-names", type=int, default=10)

    stream_parser = add_command("stream", _stream, "source", "target")
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument("--interval", help='such as "5 minutes"')
    stream_parser.add_argument("--files-per-batch", type=int)

    run_parser = add_command("run", _run, "source", "target")
    run_parser.add_argument("name", choices=JOBS, metavar="NAME")
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=NUMBER"
    )

    sql_parser = add_command("sql", _sql, "source")
    sql_parser.add_argument("query")
    sql_parser.add_argument("--rows", type=int, default=20)

    add_command("list", _list)
    return parser
