"""Test helpers for building small tables and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise import plain_sql
from aislewise.clock import SNAPSHOT_TIME
from aislewise.schemas import LANDING_SCHEMAS, TABLE_SCHEMAS
from aislewise.sources.warehouse import Table

SQL = plain_sql.load_statements()

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def sample_tables_path(scale_factor: str) -> str:
    """Return the directory containing the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def ago(**duration: float) -> datetime:
    """Return the snapshot time minus the given duration."""
    return SNAPSHOT_TIME - timedelta(**duration)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Build a ``DataFrame`` with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_source_file(source_dir: Path, table_name: str, *rows: Mapping) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / temp_path.name[1:])


def write_landing_csv(landing: Path, dataset: str, *lines: str) -> Path:
    """Write a header and ``lines`` to a new CSV file in the dataset's landing directory."""
    csv_path = landing / dataset / f"{uuid.uuid4().hex}.csv"
    csv_path.parent.mkdir(exist_ok=True)
    csv_path.write_text(
        "\n".join([",".join(LANDING_SCHEMAS[dataset].names), *lines, ""]),
        encoding="utf-8",
    )
    return csv_path


def write_catalog(source_dir: Path) -> None:
    """Write two products and the token embeddings for their one-word descriptions."""
    jeans = {
        "product_id": "jeans",
        "name": "Jeans",
        "category": "Denim",
        "price": 50.0,
        "description": "denim",
    }
    shirt = {
        "product_id": "shirt",
        "name": "Shirt",
        "category": "Tops",
        "price": 20.0,
        "description": "tops",
    }
    write_source_file(source_dir, "products", jeans, shirt)
    write_source_file(
        source_dir,
        "token_vectors",
        {"token": "denim", "embedding": [1, 0]},
        {"token": "tops", "embedding": [0, 1]},
    )


def event(event_id: str = "e", **columns) -> dict:
    """Build a signed-in customer's page view at the snapshot time, with ``columns`` as overrides."""
    defaults = {
        "session_id": "s",
        "customer_id": "c",
        "event_type": "page_view",
        "category": "Denim",
    }
    return {
        "event_id": event_id,
        "event_time": SNAPSHOT_TIME,
        "landed_at": SNAPSHOT_TIME,
        **defaults,
        **columns,
    }


def sale(transaction_id: str, **columns) -> dict:
    """Build the default customer's jeans purchase at the snapshot time, with ``columns`` as overrides."""
    defaults = {
        "customer_id": "c",
        "product_id": "jeans",
        "total_amount": 10.0,
        "purchase_date": SNAPSHOT_TIME,
    }
    return {"transaction_id": transaction_id, **defaults, **columns}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC regardless of the local time zone."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(source_dir, f"{table_name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def query(source_dir: str, statement: str) -> pd.DataFrame:
    """Run a SQL statement against the source tables in DuckDB and return the result."""
    with connect_duckdb(source_dir) as connection:
        return pa.table(connection.sql(statement)).to_pandas()


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, statement: str
) -> None:
    """Assert that ``df`` has the same columns and rows as the SQL result, ignoring order."""
    actual = df.toArrow()
    expected = pa.table(connection.sql(statement))
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert_same_rows(
        _sorted_rows(actual), _sorted_rows(expected.select(actual.column_names))
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows are equal, comparing floats to nine significant digits."""
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stopping_before(write: str, table_name: str) -> Iterator[None]:
    """Patch the ``Table`` method named by ``write`` to raise ``SimulatedCrash`` for the given table."""
    original_method = getattr(Table, write)

    def crash_or_write(table: Table, *args, **kwargs):
        if table.name == table_name:
            raise SimulatedCrash
        return original_method(table, *args, **kwargs)

    with mock.patch.object(Table, write, crash_or_write):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    plans = []
    listener_bus.waitUntilEmpty()
    last_execution_id = (
        status_store.executionsList().last().executionId()
        if status_store.executionsCount()
        else -1
    )
    yield plans
    listener_bus.waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > last_execution_id
    ):
        plans.append(execution.physicalPlanDescription())


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    sort_column_indices = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )

    def sort_key(row: tuple) -> list:
        values = (row[index] for index in sort_column_indices)
        return [
            (
                value is not None,
                repr(value) if isinstance(value, list | dict) else value,
            )
            for value in values
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)
