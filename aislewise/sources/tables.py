"""Read job input tables using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.schemas import TABLE_SCHEMAS
from aislewise.session import apply_default_settings
from aislewise.sources.files import SharedPath
from aislewise.sources.warehouse import Warehouse

# A directory with one ``<name>.parquet`` file or subdirectory per table, or a warehouse containing the tables.
Source = str | Warehouse


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read an input table from ``source``."""
    if isinstance(source, Warehouse):
        return source.read(table_name)
    return (
        apply_default_settings(spark)
        .read.schema(TABLE_SCHEMAS[table_name])
        .parquet(f"{source}/{table_name}.parquet")
    )


def read_tables(
    spark: SparkSession, source: Source, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_table(spark, source, table_name) for table_name in table_names]


def read_table_if_exists(source: Source, table_name: str) -> DataFrame | None:
    """Read another job's output table, or return ``None`` if ``source`` is not a warehouse containing it."""
    return (
        source.read(table_name)
        if isinstance(source, Warehouse) and source.has(table_name)
        else None
    )


def resolve_stream_path(spark: SparkSession, source: Source, table_name: str) -> str:
    """Return the streaming source path for a table stored as a single file or a directory of incoming files."""
    if isinstance(source, Warehouse):
        raise TypeError(
            "a stream reads the folder in which files arrive, not a warehouse"
        )
    if not SharedPath(spark, f"{source}/{table_name}.parquet").exists():
        raise FileNotFoundError(f"{source}/{table_name}.parquet")
    # The streaming file source accepts a single file only through a glob pattern.
    return f"{source}/{{{table_name}.parquet}}"
