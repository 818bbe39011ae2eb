"""The daily run: resolve the feeds into customers, stage the results and publish them to the run's date partition."""

import json
import logging
import time
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Row
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from selfsame.model import NO_REPAIRS, Repairs, Run
from selfsame.operators.dates import is_in_dates
from selfsame.operators.reconcile import reconcile_feeds
from selfsame.plans.matching.customers import (
    STAGED_CUSTOMERS,
    STAGED_DETAILS,
    stage_resolution,
)
from selfsame.plans.publishing.erasure import ErasureList
from selfsame.plans.publishing.tables import (
    MAX_DETAIL_FILES,
    PUBLISHED_TABLES,
    write_customers,
    write_details,
)
from selfsame.sources.feeds import Feeds
from selfsame.sources.schemas import PUBLISHED_DETAILS
from selfsame.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("stage", "publish_details", "publish_customers")

RUN_LOG = "run_log"
RUN_LOG_SCHEMA = """
    entry_no bigint, job_id bigint, run_id bigint, run_time string, repairs string, erasures bigint, steps_done bigint,
    logged_at timestamp"""


@dataclass(frozen=True)
class DailyRun:
    """A daily run that can be resumed after an interruption at any point.

    A run log stored with the staging tables records which run owns them and its progress. A restart publishes the
    staged data instead of resolving again, so both published tables get the same ids even if more files have
    landed in between. A restart is identified by job and run id and reuses the logged run time and repair options,
    so it can happen on a later day. A new run first completes any partially published run. Rerunning a finished run
    recomputes it and overwrites only its own date partition. Erased customers are neither staged nor published.
    Concurrent runs must not share a staging area.
    """

    feeds: Feeds
    staging: Warehouse
    published: Warehouse
    run: Run
    repairs: Repairs = NO_REPAIRS
    max_detail_files: int = MAX_DETAIL_FILES

    def execute(self, stop_after: str = STEPS[-1]) -> None:
        """Run the pending steps, up to and including ``stop_after``."""
        self.published.require_dated(*PUBLISHED_TABLES)
        last_entry = self._latest_log_entry()
        erasure_count = ErasureList(self.published).size()
        entry_no = last_entry.entry_no if last_entry else 0
        if last_entry and last_entry.steps_done < len(STEPS):
            logged_run = Run(
                last_entry.job_id,
                last_entry.run_id,
                datetime.fromisoformat(last_entry.run_time),
            )
            interrupted = replace(
                self, run=logged_run, repairs=Repairs(**json.loads(last_entry.repairs))
            )
            # Restage after an erasure, because data staged before it would reintroduce the erased customers.
            steps_done = (
                last_entry.steps_done if last_entry.erasures == erasure_count else 0
            )
            if (logged_run.job_id, logged_run.run_id) == (
                self.run.job_id,
                self.run.run_id,
            ):
                log.info("resuming %s at %s", interrupted._label, STEPS[steps_done])
                interrupted._do_steps(steps_done, stop_after, entry_no, erasure_count)
                return
            if interrupted._has_published_details():
                log.warning(
                    "completing the half published %s first", interrupted._label
                )
                entry_no = interrupted._do_steps(
                    steps_done, STEPS[-1], entry_no, erasure_count
                )
            else:
                # Log the takeover before overwriting anything, so the other run cannot resume from mixed staging data.
                log.warning(
                    "%s takes over the staging tables of the unpublished %s",
                    self._label,
                    interrupted._label,
                )
                entry_no += 1
                self._write_log_entry(entry_no, 0, erasure_count)
        self._do_steps(0, stop_after, entry_no, erasure_count)

    def stage(self) -> None:
        reconciled = reconcile_feeds(self.feeds, self.repairs)
        erasure_list = ErasureList(self.published)
        drop_erased_emails = partial(erasure_list.screen_emails, email="orig_email_id")
        stage_resolution(
            erasure_list.screen_identities(reconciled),
            self.staging,
            screen=drop_erased_emails,
        )

    def publish_details(self) -> None:
        write_details(
            self.published,
            self.staging.read(STAGED_DETAILS),
            self.run,
            self.max_detail_files,
        )

    def publish_customers(self) -> None:
        write_customers(self.published, self.staging.read(STAGED_CUSTOMERS), self.run)

    @property
    def _label(self) -> str:
        return f"job {self.run.job_id} run {self.run.run_id} of {self.run.record_date}"

    def _latest_log_entry(self) -> Row | None:
        if not self.staging.exists(RUN_LOG):
            return None
        return (
            self.staging.read(RUN_LOG, RUN_LOG_SCHEMA).orderBy(desc("entry_no")).first()
        )

    def _do_steps(
        self, steps_done: int, stop_after: str, entry_no: int, erasure_count: int
    ) -> int:
        """Run and log each pending step, numbering entries after ``entry_no``, and return the last entry number."""
        for step in STEPS[steps_done : STEPS.index(stop_after) + 1]:
            start_time = time.monotonic()
            getattr(self, step)()
            entry_no = entry_no + 1
            steps_done = steps_done + 1
            self._write_log_entry(entry_no, steps_done, erasure_count)
            log.info(
                "%s: %s took %.1f s", self._label, step, time.monotonic() - start_time
            )
        return entry_no

    def _has_published_details(self) -> bool:
        """Check the table directly for this run's details, as a run may stop between publishing and logging."""
        if not self.published.exists(PUBLISHED_DETAILS):
            return False
        is_this_run = (col("job_id") == self.run.job_id) & (
            col("job_run_id") == self.run.run_id
        )
        return (
            not self.published.read(PUBLISHED_DETAILS)
            .filter(is_in_dates([self.run.record_date]) & is_this_run)
            .isEmpty()
        )

    def _write_log_entry(
        self, entry_no: int, steps_done: int, erasure_count: int
    ) -> None:
        values = {
            "entry_no": entry_no,
            "job_id": self.run.job_id,
            "run_id": self.run.run_id,
            "run_time": self.run.time.isoformat(),
            "repairs": json.dumps(asdict(self.repairs)),
            "erasures": erasure_count,
            "steps_done": steps_done,
            "logged_at": datetime.now(timezone.utc),
        }
        entry = self.staging.spark.sql(
            f"SELECT {', '.join(f':{name} AS {name}' for name in values)}", args=values
        )
        self.staging.append(RUN_LOG, entry.to(StructType.fromDDL(RUN_LOG_SCHEMA)))
