"""Upserts and deletes on plain Parquet.

Each update writes one new folder containing only the changed keys, so its cost does not depend on the size of
the table. An update becomes visible once Spark commits it: an interrupted write leaves the table unchanged, and
a replay overwrites the same folder.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from selfsame.operators.relational import lookup_join_where, union_all
from selfsame.operators.screening import filter_candidates, flag_candidates
from selfsame.sources.files import list_committed_folders, remove_own_folder
from selfsame.sources.scratch import PARQUET_CODEC, materialise, scratch_scope
from selfsame.sources.warehouse import FolderWarehouse

_METADATA_COLUMNS = ("_version", "_removed")


class _Part(NamedTuple):
    """The folder for one version. It includes, and therefore supersedes, all earlier parts of a lower level."""

    version: int
    level: int

    def __str__(self) -> str:
        return f"{self.version:012d}-{self.level}"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table in which each key resolves to the rows of the latest version containing that key.

    Attributes:
        key: The key columns, compared with null-safe equality. If empty, the table is append-only.
        merge_every: The number of parts at one level that are compacted into one part at the next level. Tiered
            compaction keeps read and write amplification low, however many versions the table accumulates.
        cluster: The column each data file is sorted by, so that filters on it can skip most of the data. Rows are
            shuffled by it only during compaction. If the table has a key, this must be one of the key columns.
        keep_history: Whether earlier versions stay readable. If false, this instance deletes the folders it wrote
            once no reader or replay needs them, so a running stream retains only a few.
    """

    folder: FolderWarehouse
    name: str
    schema: str
    key: Sequence[str] = ()
    merge_every: int = 30
    cluster: str | None = None
    keep_history: bool = True
    _own_parts: set[_Part] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.merge_every < 2:
            raise ValueError("it takes at least two parts to merge")

    @property
    def path(self) -> str:
        return f"{self.folder.name}/{self.name}"

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((part.version for part in self._parts_as_of(None)), default=-1)

    def read(
        self,
        version: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``key_filter`` filters rows by their key columns. It is applied first, so versions are resolved only for
        the matching keys.
        """
        parts = self._parts_as_of(version)
        # Rows in the latest part cannot have been superseded, so they bypass the join.
        rows = key_filter(self._load(parts[-1:]))
        if len(parts) > 1:
            older_df = self._without_outdated(
                key_filter(self._load(parts[:-1])), key_filter(self._load(parts[1:]))
            )
            rows = union_all([older_df, rows])
        return rows.filter("NOT _removed").drop(*_METADATA_COLUMNS)

    def write(
        self, version: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing all earlier rows with the same keys, and delete the keys in ``removed``.

        Columns not in the schema are dropped. Returns ``rows`` read back from storage to avoid recomputation.
        """
        previous_parts = self._parts_as_of(version - 1)
        metadata = {"_version": lit(version).cast("bigint"), "_removed": lit(False)}
        output_df = rows.select(*StructType.fromDDL(self.schema).names).withColumns(
            metadata
        )
        if previous_parts and removed is not None:
            output_df = union_all(
                [
                    output_df,
                    removed.select(*self.key).withColumns(
                        {**metadata, "_removed": lit(True)}
                    ),
                ]
            )

        level = 0
        while (
            sum(part.level == level for part in previous_parts) + 1 == self.merge_every
        ):
            level += 1
        new_part = _Part(version, level)
        with scratch_scope():
            if parts_to_compact := [
                part for part in previous_parts if part.level < level
            ]:
                output_df = union_all(
                    [self._load(parts_to_compact), materialise(output_df)]
                )
                output_df = self._without_outdated(output_df, output_df)
            if self.cluster:
                partitioned_df = (
                    output_df.hint("rebalance", self.cluster)
                    if parts_to_compact
                    else output_df
                )
                output_df = partitioned_df.sortWithinPartitions(self.cluster)
            writer = output_df.write.mode("overwrite").option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(f"{self.path}/{new_part}", compression=PARQUET_CODEC)
        self._own_parts.add(new_part)
        if not self.keep_history:
            for obsolete_part in self._own_parts - {*previous_parts, new_part}:
                remove_own_folder(self.folder.spark, f"{self.path}/{obsolete_part}")
                self._own_parts.remove(obsolete_part)
        return (
            self._load([new_part])
            .filter(f"_version = {version} AND NOT _removed")
            .drop(*_METADATA_COLUMNS)
        )

    def _parts_as_of(self, version: int | None) -> list[_Part]:
        """List the parts that make up the table at ``version``, oldest first."""
        parts: list[_Part] = []
        for name in list_committed_folders(self.folder.spark, self.path):
            part = _Part(*map(int, name.split("-")))
            if version is None or part.version <= version:
                parts = [
                    *(previous for previous in parts if previous.level >= part.level),
                    part,
                ]
        return parts

    def _load(self, parts: list[_Part]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            f"{self.schema}, _version bigint, _removed boolean"
        )
        rows = reader.parquet(*(f"{self.path}/{part}" for part in parts))
        return rows if parts else rows.limit(0)

    def _without_outdated(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        latest_versions = (
            filter_candidates(changes_df, rows, self.key)
            .groupBy(*self.key)
            .agg(F.max("_version").alias("_latest"))
        )
        joined_df = lookup_join_where(
            flag_candidates(rows, changes_df, self.key, "_changed"),
            col("_changed"),
            latest_versions,
            self.key,
        )
        return joined_df.filter("_latest IS NULL OR _version = _latest").drop(
            "_latest", "_changed"
        )
