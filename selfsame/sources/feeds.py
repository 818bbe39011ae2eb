"""The four input tables for matching."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from selfsame.model import LINEAGE_KEY
from selfsame.sources.schemas import (
    EMAIL_EXCLUSIONS,
    RAW_ACCOUNT,
    RAW_CONTACT,
    RAW_LOCATION,
    RAW_TABLES,
)
from selfsame.sources.scratch import as_table
from selfsame.sources.warehouse import open_warehouse


@dataclass(frozen=True)
class Feeds:
    """The raw address, name and contact tables, and the email exclusion list."""

    locations: DataFrame
    accounts: DataFrame
    contacts: DataFrame
    exclusions: DataFrame

    def raw_tables(self) -> dict[str, DataFrame]:
        return {
            RAW_LOCATION: self.locations,
            RAW_ACCOUNT: self.accounts,
            RAW_CONTACT: self.contacts,
        }

    def map_raw(self, transform: Callable[[DataFrame], DataFrame]) -> "Feeds":
        """Return a copy with ``transform`` applied to each of the three raw tables."""
        return replace(
            self,
            locations=transform(self.locations),
            accounts=transform(self.accounts),
            contacts=transform(self.contacts),
        )

    def of_records(self, records: DataFrame) -> "Feeds":
        """Filter the raw tables to the lineage keys in ``records``.

        The keys are materialised first so that Spark can broadcast a small key set.
        """
        keys = as_table(records.select(*LINEAGE_KEY).dropna().distinct())
        return self.map_raw(lambda df: df.join(keys, LINEAGE_KEY, "left_semi"))


def read_feeds(spark: SparkSession, source: str) -> Feeds:
    warehouse = open_warehouse(spark, source)
    return Feeds(*(warehouse.read(table) for table in (*RAW_TABLES, EMAIL_EXCLUSIONS)))
