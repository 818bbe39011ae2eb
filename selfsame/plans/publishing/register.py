"""A customer register that keeps ids stable across runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from selfsame.functions.digests import identity_digest
from selfsame.functions.logic import is_true
from selfsame.model import IDENTITY_COLUMNS
from selfsame.operators.ordering import number_rows
from selfsame.operators.relational import lookup_join, union_all
from selfsame.operators.screening import prefiltered_lookup_join
from selfsame.sources.schemas import string_columns_ddl
from selfsame.sources.scratch import materialise, scratch_scope
from selfsame.sources.versioned import VersionedTable
from selfsame.sources.warehouse import FolderWarehouse

REGISTER_SCHEMA = f"""
    customer_id bigint, known_id bigint, {string_columns_ddl(*IDENTITY_COLUMNS)}, outcome string, active_ind string,
    insert_dttm timestamp, modified_dttm timestamp"""


def open_register(warehouse: FolderWarehouse) -> VersionedTable:
    return VersionedTable(
        warehouse, "customer_register", REGISTER_SCHEMA, ["customer_id"]
    )


def merge_into_register(
    warehouse: FolderWarehouse,
    reconciled: DataFrame,
    published: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Upsert the day's identities into the register in ``warehouse``, and return the register.

    A new register is seeded from the latest ``published`` customers. Customers present in this run are marked
    ``kept`` and the others ``retired``; no rows are deleted. Unknown identities are marked ``new`` and get ids above
    the highest ever used. The merge writes a single register version, derived from the run time, so it is atomic
    and idempotent.
    """
    register = open_register(warehouse)
    version = int(run_time.timestamp())
    latest_version = register.latest_version()
    if version < latest_version:
        raise ValueError(f"the register already holds a run later than {run_time}")
    if version > latest_version:
        last_date, last_id = published.agg(
            F.max("record_date"), F.max("customer_id")
        ).first()
        if latest_version < 0:
            register.write(
                0, _to_register_rows(published.filter(col("record_date") == last_date))
            )
        else:
            last_id = (
                register.read()
                .agg(greatest(F.max("customer_id"), lit(last_id)))
                .first()[0]
            )
        with scratch_scope():
            incoming = materialise(reconciled.select(*IDENTITY_COLUMNS).distinct())
            existing = register.read()
            changes = [
                _find_changed_outcomes(existing, incoming, run_time),
                _build_new_customers(existing, incoming, last_id or 0, run_time),
            ]
            register.write(version, union_all(changes))
    return register.read()


def _to_register_rows(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {"known_id": col("customer_id"), "outcome": lit("kept"), "active_ind": lit("Y")}
    )


def _find_changed_outcomes(
    existing: DataFrame, incoming: DataFrame, run_time: datetime
) -> DataFrame:
    """Return updated rows for the existing customers whose outcome has changed."""
    is_seen = is_true("seen")
    outcome = when(is_seen, "kept").otherwise("retired")
    active_ind = when(is_seen, "Y").otherwise("N")
    modified_dttm = when(
        col("active_ind") == active_ind, col("modified_dttm")
    ).otherwise(lit(run_time))
    incoming_digests = incoming.select(identity_digest(), lit(True).alias("seen"))
    return (
        lookup_join(
            existing.select("*", identity_digest()),
            incoming_digests,
            ["identity_digest"],
        )
        .filter(col("outcome") != outcome)
        .withColumns(
            {
                "known_id": col("customer_id"),
                "outcome": outcome,
                "active_ind": active_ind,
                "modified_dttm": modified_dttm,
            }
        )
    )


def _build_new_customers(
    existing: DataFrame, incoming: DataFrame, last_id: int, run_time: datetime
) -> DataFrame:
    incoming_with_digest = incoming.select("*", identity_digest())
    existing_digests = existing.select(identity_digest()).distinct()
    new_identities = prefiltered_lookup_join(
        incoming_with_digest, existing_digests, ["identity_digest"], "left_anti"
    ).drop("identity_digest")
    return number_rows(
        new_identities, IDENTITY_COLUMNS, "customer_id", last_id + 1
    ).withColumns(
        {
            "outcome": lit("new"),
            "active_ind": lit("Y"),
            "insert_dttm": lit(run_time),
            "modified_dttm": lit(run_time),
        }
    )
