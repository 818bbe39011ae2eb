import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from selfsame.session import build_session
from selfsame.sources.warehouse import FolderWarehouse
from tests.awkward import generate_edge_case_tables
from tests.support import assert_scalable
from tests.tables import LandingZone, read_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run many short queries, which finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Dates and hours must be computed in UTC even when the session time zone is UTC+05:45.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("selfsame tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample tables plus edge-case rows, and return their location."""
    landing_zone = LandingZone(tmp_path_factory.mktemp("source"))
    landing_zone.land(**read_rows(samples / "sf0.001"))
    return landing_zone.land(**generate_edge_case_tables(seed=1))


@pytest.fixture
def landing(tmp_path: Path) -> LandingZone:
    """Return a landing zone with empty input tables."""
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> FolderWarehouse:
    return FolderWarehouse(spark, str(tmp_path / "target"))


@pytest.fixture
def scalable_plans(monkeypatch: pytest.MonkeyPatch) -> None:
    """Assert that every DataFrame checkpointed or written during the test has a scalable query plan."""

    def checked_checkpoint(df, original_checkpoint=DataFrame.checkpoint):
        assert_scalable(df)
        return original_checkpoint(df)

    def checked_write(writer, path, original_write=DataFrameWriter.parquet, **options):
        assert_scalable(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrame, "checkpoint", checked_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
