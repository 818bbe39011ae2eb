"""Helpers for comparing results."""

import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from selfsame.sources.schemas import SCHEMAS
from selfsame.sql import build_statement

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window .*\n.*\n.*SinglePartition"
)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. Using Arrow avoids needing a Python worker for each action."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, with timestamps in UTC and floats rounded to nine decimal places."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = (table[column].to_pylist() for column in columns or table.column_names)
    return Counter(
        tuple(round(cell, 9) if isinstance(cell, float) else cell for cell in row)
        for row in zip(*values)
    )


def listed(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        to_multiset(data, *columns).elements(),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )


def collect_as_dict(
    data: DataFrame | pa.Table, key_column: str, value_column: str
) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = listed(data, key_column, value_column)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, it includes changes made by adaptive query execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    surplus = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not surplus and not missing, f"surplus: {surplus}\nmissing: {missing}"


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the source folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_reference_sql(source: str, statement_name: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against the tables in the source folder."""
    return connect_duckdb(source).sql(build_statement(statement_name)).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, source: str, statement_name: str, *columns: str
) -> None:
    """Assert that the given columns match the reference SQL. If none are given, compare full rows and column types."""
    actual = df.toArrow()
    expected = run_reference_sql(source, statement_name)
    assert expected.num_rows, "the input does not exercise the job"
    assert columns or get_column_types(actual) == get_column_types(expected)
    assert_same_rows(to_multiset(actual, *columns), to_multiset(expected, *columns))
