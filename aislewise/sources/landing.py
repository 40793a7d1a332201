"""Read and write landing CSV files. Each file has a header followed by one record per line."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from aislewise.algorithms.joins import lookup
from aislewise.functions.csv_fields import format_value, parse_value
from aislewise.schemas import STRING
from aislewise.sources.files import SharedPath
from aislewise.sources.scratch import materialize

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quoted fields may span lines, so files are not splittable. This limit is about 30 MB of events per file.
RECORDS_PER_FILE = 250_000


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, line_sep: str = "\n"
) -> DataFrame:
    """Read all lines under ``path``, in batch or streaming mode, with their source file and block start offset."""
    return reader.text(path, lineSep=line_sep).select(
        F.col("_metadata.file_name"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def data_lines(
    lines_df: DataFrame, parse: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Parse and materialize a batch from ``read_lines``, add ``line_no``, and drop headers and empty lines.

    The text source has no row index, and a window would shuffle all the text. Monotonically increasing IDs are
    consecutive within a block, so line numbers can be derived from each block's maximum ID and row count.
    """
    indexed_df = lines_df.withColumns(
        {"place": F.monotonically_increasing_id(), "is_empty": F.col("line_text") == ""}
    )
    parsed_df = materialize(parse(indexed_df))
    block_keys = ["file", "block_start"]
    block_stats_df = parsed_df.groupBy(block_keys).agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block_start")
    )
    offsets_df = materialize(
        block_stats_df.select(
            *block_keys, (cumulative_lines - F.col("last")).alias("shift")
        )
    )
    numbered_df = lookup(
        parsed_df.filter(~F.col("is_empty")), offsets_df, block_keys
    ).withColumn("line_no", F.expr("place + shift"))
    return numbered_df.filter(F.col("line_no") > 1).drop(
        *block_keys, "place", "shift", "is_empty"
    )


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write a DataFrame in the landing CSV format, replacing any previous export at ``path``.

    The previous export stays readable until the new one is complete, then moves to a sibling ``_superseded``
    directory. Files are limited to ``RECORDS_PER_FILE`` records unless ``single_file`` is set. That option
    writes all rows in one task, so use it only for small tables.
    """
    formatted_df = df.select(
        *(format_value(F.col(f.name), f.dataType).alias(f.name) for f in df.schema)
    )
    if single_file:
        formatted_df = formatted_df.repartition(1)
    target_dir = SharedPath(df.sparkSession, path).absolute()
    staging_dir = target_dir.parent.draft()
    formatted_df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=0 if single_file else RECORDS_PER_FILE
    ).csv(str(staging_dir))
    if target_dir.exists():
        target_dir.rename(
            target_dir.parent / f"_superseded/{target_dir.name}-{uuid.uuid4().hex}"
        )
    staging_dir.rename(target_dir)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read well-formed CSV files as string columns, allowing multiline quoted fields."""
    schema = StructType([StructField(name, STRING) for name in columns])
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output into typed columns. Use ``read_lines`` for externally produced files."""
    raw_df = read_csv_text(spark, path, schema.names)
    return raw_df.select(
        *(parse_value(F.col(f.name), f.dataType).alias(f.name) for f in schema)
    )
