"""Table storage backed by a folder of Parquet tables or by a database in the session catalog.

A *location* is either a path, under which table ``t`` is the file or folder ``t.parquet``, or ``catalog:NAME``.
Aliases for tables with a different catalog name, or in another database, follow the database name:
``catalog:business,raw_contact=contact,email_exclusions=planning.ignored_emails``.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from selfsame.session import temporary_settings
from selfsame.sources.files import has_unpartitioned_files, path_exists
from selfsame.sources.schemas import SCHEMAS
from selfsame.sources.scratch import PARQUET_CODEC, new_scratch_path

CATALOG_PREFIX = "catalog:"

# Enable dynamic partition overwrite for Spark and Hive tables, so only partitions that receive rows are replaced.
DYNAMIC_PARTITION_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}


class Warehouse(ABC):
    """A set of named tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read the table. Pass ``schema`` for a table whose schema is not predefined in ``SCHEMAS``."""

    @abstractmethod
    def replace_dates(self, table: str, df: DataFrame) -> None:
        """Overwrite the ``record_date`` partitions present in ``df``, leaving all others unchanged."""

    @abstractmethod
    def clear_date(self, table: str, record_date: date) -> None:
        """Truncate the partition for ``record_date``."""

    @abstractmethod
    def _is_flat(self, table: str) -> bool:
        """Return whether the table exists but is not partitioned by ``record_date``."""

    @abstractmethod
    def _save(self, table: str, writer: DataFrameWriter) -> None:
        """Save to the table using a preconfigured writer."""

    def require_dated(self, *tables: str) -> None:
        """Reject tables not partitioned by ``record_date``, where replacing one date would hide or delete others."""
        for table in tables:
            if self._is_flat(table):
                raise ValueError(
                    f"{table} in {self.name} must be partitioned by record_date; nothing was written"
                )

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self._save(table, df.write.mode("overwrite"))
        return self.read(table, df.schema.toDDL())

    def append(self, table: str, df: DataFrame) -> None:
        self._save(table, df.write.mode("append"))


class FolderWarehouse(Warehouse):
    """Parquet tables under one path."""

    def path(self, table: str) -> str:
        return f"{self.name}/{table}.parquet"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(
            self.path(table), format="parquet", schema=schema or SCHEMAS.get(table)
        )

    def replace_dates(self, table: str, df: DataFrame) -> None:
        self.require_dated(table)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        self._save(table, writer.partitionBy("record_date"))

    def clear_date(self, table: str, record_date: date) -> None:
        partition_path = f"{self.path(table)}/record_date={record_date.isoformat()}"
        if path_exists(self.spark, partition_path):
            _empty_like(self.spark.read.parquet(partition_path)).write.mode(
                "overwrite"
            ).parquet(partition_path)

    def _is_flat(self, table: str) -> bool:
        return has_unpartitioned_files(self.spark, self.path(table))

    def _save(self, table: str, writer: DataFrameWriter) -> None:
        writer.parquet(self.path(table), compression=PARQUET_CODEC)


class CatalogWarehouse(Warehouse):
    """Tables in one catalog database. ``aliases`` maps logical table names to catalog names where they differ."""

    def __init__(self, spark: SparkSession, name: str, aliases: Mapping[str, str]):
        super().__init__(spark, name)
        self.aliases = aliases

    def qualified(self, table: str) -> str:
        alias = self.aliases.get(table, table)
        return alias if "." in alias else f"{self.name}.{alias}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def replace_dates(self, table: str, df: DataFrame) -> None:
        self.require_dated(table)
        if not self.exists(table):
            self._save(table, df.limit(0).write.partitionBy("record_date"))
        with temporary_settings(self.spark, DYNAMIC_PARTITION_SETTINGS):
            df.select(*self.read(table).columns).write.insertInto(
                self.qualified(table), overwrite=True
            )

    def clear_date(self, table: str, record_date: date) -> None:
        self.spark.sql(
            f"INSERT OVERWRITE {self.qualified(table)} PARTITION (record_date = '{record_date.isoformat()}') "
            "SELECT * FROM {nothing}",
            nothing=_empty_like(self.read(table).drop("record_date")),
        )

    def _is_flat(self, table: str) -> bool:
        if not self.exists(table):
            return False
        columns = self.spark.catalog.listColumns(self.qualified(table))
        return not any(
            column.isPartition and column.name.lower() == "record_date"
            for column in columns
        )

    def _save(self, table: str, writer: DataFrameWriter) -> None:
        writer.format("parquet").saveAsTable(self.qualified(table))


def _empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the schema of ``df`` and no dependency on its source files."""
    return df.sparkSession.createDataFrame([], df.schema).limit(0)


def open_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    """Open the warehouse at ``location``, or a new, empty one in the shared scratch folder if it is ``None``."""
    if location and location.startswith(CATALOG_PREFIX):
        database, *aliases = location.removeprefix(CATALOG_PREFIX).split(",")
        return CatalogWarehouse(
            spark, database, dict(alias.split("=") for alias in aliases)
        )
    return open_folder(spark, location)


def open_folder(spark: SparkSession, location: str | None) -> FolderWarehouse:
    """Like ``open_warehouse``, but for jobs that need a path to also store models, checkpoints or versions."""
    if location is None:
        return FolderWarehouse(spark, new_scratch_path(spark, "output"))
    if not location or location.startswith(CATALOG_PREFIX):
        raise ValueError(f"expected the path of a folder, not {location!r}")
    return FolderWarehouse(spark, location.rstrip("/"))


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return open_warehouse(spark, source).read(table)
