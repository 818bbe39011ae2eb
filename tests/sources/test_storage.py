from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from selfsame.sources.scratch import (
    as_table,
    materialise,
    scratch_scope,
    get_shared_root,
)
from selfsame.sources.versioned import VersionedTable
from selfsame.sources.warehouse import open_folder, open_warehouse
from tests.support import make_df, listed

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
DATED_SCHEMA = "value int, record_date date"
KEYED_SCHEMA = "key string, value int"


@pytest.fixture(params=["folder", "catalog"])
def warehouse(request, spark, tmp_path):
    if request.param == "folder":
        return open_warehouse(spark, str(tmp_path))
    spark.sql(f"CREATE DATABASE {tmp_path.name}")
    return open_warehouse(spark, f"catalog:{tmp_path.name}")


def test_overwrite_and_append(spark, warehouse):
    assert not warehouse.exists("numbers")
    warehouse.overwrite("numbers", spark.range(5))
    warehouse.overwrite("numbers", spark.range(1))
    warehouse.append("numbers", spark.range(2))
    assert listed(warehouse.read("numbers")) == [(0,), (0,), (1,)]


def test_date_partitions_are_overwritten_and_cleared_independently(spark, warehouse):
    warehouse.replace_dates(
        "days", make_df(spark, [(1, MONDAY), (2, TUESDAY)], DATED_SCHEMA)
    )
    warehouse.replace_dates("days", make_df(spark, [(3, TUESDAY)], DATED_SCHEMA))
    warehouse.replace_dates("days", make_df(spark, [], DATED_SCHEMA))
    assert listed(warehouse.read("days")) == [(1, MONDAY), (3, TUESDAY)]
    warehouse.clear_date("days", MONDAY)
    assert listed(warehouse.read("days")) == [(3, TUESDAY)]


@pytest.mark.parametrize("location", ["", "catalog:default"])
def test_open_folder_requires_path(spark, location):
    with pytest.raises(ValueError, match="path of a folder"):
        open_folder(spark, location)


@pytest.mark.parametrize("merge_every", [2, 30])
def test_versioned_table_applies_upserts_and_deletes(spark, target, merge_every):
    table = VersionedTable(target, "values", KEYED_SCHEMA, ["key"], merge_every)
    assert listed(table.read()) == []
    table.write(
        0, make_df(spark, [("a", 1), ("a", 2), ("b", 1), (None, 1)], KEYED_SCHEMA)
    )
    table.write(
        1,
        make_df(spark, [("a", 3)], KEYED_SCHEMA),
        removed=make_df(spark, [("b",)], "key string"),
    )
    assert listed(table.write(2, make_df(spark, [(None, 4)], KEYED_SCHEMA))) == [
        (None, 4)
    ]
    table.write(3, make_df(spark, [("b", 5)], KEYED_SCHEMA))
    assert listed(table.read()) == [(None, 4), ("a", 3), ("b", 5)]
    assert listed(table.read(1)) == [(None, 1), ("a", 3)]


def test_compaction_limits_folders_read_and_preserves_deletes(spark, target):
    table = VersionedTable(target, "ids", "id bigint", ["id"], merge_every=2)
    for version in range(6):
        table.write(
            version,
            spark.range(version, version + 1),
            removed=spark.range(1) if version == 4 else None,
        )
    assert listed(table.read()) == [(i,) for i in range(1, 6)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_writer_without_history_deletes_only_its_own_obsolete_folders(spark, target):
    VersionedTable(target, "ids", "id bigint", ["id"]).write(0, spark.range(1))
    table = VersionedTable(
        target, "ids", "id bigint", ["id"], merge_every=2, keep_history=False
    )
    for version in (1, 2, 3, 3, 4, 5, 6, 7, 7, 8):
        table.write(version, spark.range(version, version + 1))
    assert listed(table.read()) == [(i,) for i in range(9)]
    assert sorted(int(folder.name[:12]) for folder in Path(table.path).iterdir()) == [
        0,
        7,
        8,
    ]


def test_versioned_write_is_atomic_and_idempotent(spark, target):
    table = VersionedTable(target, "log", "id bigint")
    table.write(0, spark.range(1))
    with pytest.raises(PySparkException, match="lost"):
        table.write(
            1, spark.range(1, 9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert (table.latest_version(), listed(table.read())) == (0, [(0,)])
    table.write(1, spark.range(1, 3))
    table.write(1, spark.range(1, 3))
    assert listed(table.read()) == [(0,), (1,), (2,)]


def test_scratch_scope_deletes_only_its_own_files(spark):
    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*"))

    outer_df = materialise(spark.range(3))
    files_before = list_checkpoint_files()
    with scratch_scope():
        assert as_table(materialise(outer_df)).count() == 3
        assert list_checkpoint_files() > files_before
    assert list_checkpoint_files() == files_before
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
