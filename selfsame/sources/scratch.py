"""Scratch storage for intermediate results on the cluster's shared file system.

Results that are reused, or that must not change on recomputation, are written under
``spark.checkpoint.dir``. Unlike cached data, they survive executor loss. Upstream shuffle files are
cleaned up as soon as a result is written.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from selfsame.session import temporary_settings
from selfsame.sources.files import get_checkpoint_path, remove_own_folder

PARQUET_CODEC = "zstd"

# By default, Spark keeps a materialised result's shuffle files until their plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Directories written in the innermost active scratch_scope, or None outside any scope.
_scratch_paths: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "written", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="selfsame-"))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/selfsame-{label}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint and return a DataFrame with truncated RDD lineage."""
    get_shared_root(rows.sparkSession)
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        # The setting only applies to DataFrames created while it is active, hence the select.
        checkpointed_df = rows.select("*").checkpoint()
    if (tracked_paths := _scratch_paths.get()) is not None:
        tracked_paths.append((rows.sparkSession, get_checkpoint_path(checkpointed_df)))
    return checkpointed_df


def as_table(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` by writing them to Parquet and reading them back.

    This is slower to write than ``materialise``, but enables column pruning and gives Spark the actual size instead
    of an estimate, so small tables are broadcast and estimates do not compound across loop iterations.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.option("compression", PARQUET_CODEC).parquet(path)
    if (tracked_paths := _scratch_paths.get()) is not None:
        tracked_paths.append((spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results written by a ``with`` block or decorated function when it exits.

    DataFrames created in the scope cannot be used afterwards, so write any output before it exits.
    """
    tracked_paths: list[tuple[SparkSession, str]] = []
    token = _scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for spark, path in tracked_paths:
            remove_own_folder(spark, path)
