"""Helpers for reading streams and writing them to warehouse tables."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from aislewise.clock import now
from aislewise.functions.times import DAY_SECONDS, period_number, add_seconds
from aislewise.schemas import TABLE_SCHEMAS
from aislewise.session import apply_default_settings
from aislewise.sources.scratch import scratch_scope
from aislewise.sources.tables import resolve_stream_path
from aislewise.sources.warehouse import Table


@dataclass(frozen=True)
class Pace:
    """A stream's trigger interval and maximum number of files per trigger.

    If ``every`` is unset, the stream processes the available files and exits. Otherwise it runs until stopped.
    """

    every: timedelta | None = None
    max_files: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark ignores new files whose modification time is over a week older than the latest file's.
        reader = apply_default_settings(spark).readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def clock(self, as_of: datetime) -> Callable[[], datetime]:
        """Return the trigger clock, which is fixed at ``as_of`` for a single run and otherwise advances from it."""
        offset = now() - as_of
        return lambda: now() - offset if self.every else as_of


AVAILABLE_NOW = Pace()


def stream_table(
    spark: SparkSession, source: str, name: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read an input table's Parquet files as a stream."""
    return (
        pace.reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(resolve_stream_path(spark, source, name))
    )


def append_stream(
    table: Table, stream: DataFrame, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append a stateless stream to ``table``, resuming from its checkpoint, and return the table."""
    _run_query(table.sink(stream), table, pace)
    return table.read()


def run_stream(
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int | None], None],
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run the stream that feeds ``table``, resuming from its checkpoint, and publish and return the table.

    ``process_batch`` receives each micro-batch of new or changed rows and its ID. After a restart, the last batch
    may be replayed with the same ID, which warehouse tables ignore. If no file has ever arrived, ``process_batch``
    receives an empty batch with no ID, so that readers see an empty table rather than a missing one.
    """
    view_has_files = False

    def process_and_publish(batch_df: DataFrame, batch_id: int | None) -> None:
        nonlocal view_has_files
        with scratch_scope(table.spark):
            process_batch(batch_df, batch_id)
        if not view_has_files:
            table.warehouse.publish(table.name)
            view_has_files = bool(table.read().inputFiles())

    _run_query(
        stream.writeStream.outputMode("update").foreachBatch(process_and_publish),
        table,
        pace,
    )
    if not table.exists():
        process_and_publish(
            table.spark.createDataFrame([], stream.schema).limit(0), None
        )
    return table.read()


def _run_query(writer: DataStreamWriter, table: Table, pace: Pace) -> None:
    trigger = (
        {"processingTime": f"{pace.every.total_seconds()} seconds"}
        if pace.every
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", str(table.progress_folder / "checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_or_pin_schema(
    table: Table, schema_factory: Callable[[], StructType]
) -> StructType:
    """Return the stream's schema, persisting it on the first run so that restarts read files consistently."""
    schema_path = table.progress_folder / "schema.json"
    if not schema_path.exists():
        staging_path = schema_path.parent.draft()
        staging_path.write_text(schema_factory().json())
        staging_path.rename(schema_path)
    return StructType.fromJson(json.loads(schema_path.read_text()))


def week_of(timestamp: Column | str) -> Column:
    """Compute the ``week`` partition key, which lets streaming merges read only the affected partitions."""
    return period_number(timestamp, 7 * DAY_SECONDS).cast("int")


def collect_weeks_in_range(
    batch_df: DataFrame, time_col: str, seconds_before: int = 0, seconds_after: int = 0
) -> list[int]:
    """Collect the weeks overlapping each row's time range. An outlier adds only its own weeks, not those in between."""
    start_week, end_week = (
        week_of(add_seconds(time_col, seconds))
        for seconds in (-seconds_before, seconds_after)
    )
    return collect_distinct_weeks(batch_df, F.sequence(start_week, end_week))


def collect_distinct_weeks(batch_df: DataFrame, weeks: Column | str) -> list[int]:
    """Collect the distinct values from an array column of weeks."""
    return [week for (week,) in batch_df.select(F.explode(weeks)).distinct().collect()]


def read_weeks(table: Table, weeks: Iterable[int]) -> DataFrame:
    """Read the given week partitions, pruning all others."""
    return table.read().filter(F.col("week").isin(list(weeks)))
