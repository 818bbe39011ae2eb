"""Tests for the disk usage and cleanup of shuffle files."""

from pathlib import Path
from random import Random
from string import ascii_lowercase
from time import monotonic, sleep

import pytest
from selfsame.sources.scratch import as_table, materialise
from tests.tables import (
    make_account,
    make_contact,
    make_customer,
    make_detail,
    make_location,
    make_review,
)

RECORDS, STREET_LETTERS, LINES = 600, 100, 6


@pytest.fixture
def long_addresses(landing):
    # Synthetic data. Addresses are random letters so that shuffle compression cannot shrink them.
    def make_random_string(length):
        return "".join(rng.choices(ascii_lowercase, k=length))

    def make_long_address(line):
        return make_location(line) | {
            f"addr_line{i + 1}": make_random_string(STREET_LETTERS)
            for i in range(LINES)
        }

    rng = Random(0)
    return landing.land(
        raw_location=[make_long_address(line) for line in range(RECORDS)],
        raw_account=[
            make_account(
                line, make_random_string(5), make_random_string(5), user_id=line
            )
            for line in range(RECORDS)
        ],
        raw_contact=[
            make_contact(line, f"{line}@mail.example") for line in range(RECORDS)
        ],
        published_customers=[make_customer(1)],
        published_details=[make_detail(1)],
        reviewed_pairs=[make_review(1, 1, 2, True, held_out=True)],
        erasure_requests=[
            {"request_id": 1, "email_address": "3@mail.example", "user_id": 4}
        ],
    )


@pytest.mark.parametrize("store", [materialise, as_table])
def test_shuffle_files_are_deleted_after_materialisation(spark, store):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    df = spark.range(1000).repartition(3, "id")
    stored_df = store(df)
    deadline = monotonic() + 5
    while list_shuffle_files() - files_before and monotonic() < deadline:
        sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert len(stored_df.collect()) == 1000
