"""Small synthetic corpora and helpers for the tests."""

import random
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.llm.jobs import TABLE_SCHEMAS
from tests.support import assert_matches_sql, sample_tables_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "a",
    "é",
    "\x00",
    "一二三 四 五　六 😀",
    "x" * 70_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "document",
    "line",
    "digest",
    "hash",
    "words",
    "found",
    "shard",
    "node",
    "length",
    "odd.name",
]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words, nearly all of them distinct."""
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(4, 9)))
        for _ in range(num_words)
    )


def make_corpus_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling omitted trailing values with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Create a corpus DataFrame with extra columns that expose column name collisions."""
    arrow_table = make_corpus_table(name, rows)
    for column_name in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            column_name, pa.repeat("extra", len(arrow_table))
        )
    return spark.createDataFrame(arrow_table)


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_corpus_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, source: str, query: str
) -> None:
    """Assert that the job's output matches the result of the DuckDB query over the same tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        assert_matches_sql(job(spark, source), connection, query)


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Return (id, text) rows for ``texts`` and ``EDGE_CASE_TEXTS``, plus an exact and a null-id copy of the first row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]


def read_sample_rows(
    scale_factor: str, name: str = "documents", *columns: str
) -> list[tuple]:
    """Read columns of a sample table as tuples, defaulting to the documents' ``doc_id`` and ``text``."""
    arrow_table = pq.read_table(
        f"{sample_tables_path(scale_factor)}/{name}.parquet",
        columns=list(columns or ("doc_id", "text")),
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows into a multiset for order-independent comparison."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        to_hashable(row) for row in (df.select(*columns) if columns else df).collect()
    )
