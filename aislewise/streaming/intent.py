"""Streaming pipeline from incoming event files to each customer's current interests.

* Bronze holds every raw event.
* Silver holds every event enriched with its product and its score at ingestion time.
* The interests table holds each customer's top categories, and is rebuilt from recent silver rows on each update.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from threading import Event
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.clock import SNAPSHOT_TIME, now
from aislewise.functions.scoring import DEFAULT_SCORING, ScoringConfig
from aislewise.operators import intent, parsing
from aislewise.plans.interests import (
    SILVER_TABLE,
    interests_from_silver,
    store_interests,
)
from aislewise.schemas import LANDING_SCHEMAS, TABLE_SCHEMAS
from aislewise.sources.landing import data_lines, read_lines
from aislewise.sources.scratch import scratch_scope
from aislewise.sources.tables import Source, read_table, resolve_stream_path
from aislewise.sources.warehouse import WarehouseTarget, Warehouse, open_warehouse
from aislewise.streaming.triggers import (
    AVAILABLE_NOW,
    Pace,
    append_stream,
    get_or_pin_schema,
    run_stream,
)

BRONZE_TABLE = "clickstream_bronze"

_EVENTS_DATASET = "clickstream_events"


@dataclass(frozen=True)
class EventFileSource:
    """A folder of incoming event files, in landing CSV or Parquet format.

    ``schema`` defaults to the clickstream schema. With ``infer_types``, CSV column types are inferred
    from the files present when the stream first starts.
    """

    folder: str
    format: Literal["csv", "parquet"] = "csv"
    schema: StructType | None = None
    infer_types: bool = False
    line_end: str = "\n"

    def append_to_bronze(
        self, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
    ) -> DataFrame:
        """Append new files to the bronze table and return it. Malformed lines are preserved in ``rescued_line``.

        Parsed CSV is published, and clustered by customer for downstream readers. Parquet only feeds silver,
        which has its own layout, so it is written in arrival order without a shuffle.
        """
        bronze = warehouse.table(
            BRONZE_TABLE, cluster_by=["customer_id"] if self.format == "csv" else []
        )
        schema = get_or_pin_schema(bronze, lambda: self._first_schema(warehouse.spark))
        reader = pace.reader(warehouse.spark)
        if self.format == "parquet":
            return append_stream(
                bronze, reader.schema(schema).parquet(self.folder), pace
            )

        # Header detection requires line numbers, which are only available on a batch DataFrame.
        def process_batch(lines: DataFrame, batch_id: int | None) -> None:
            parsed = data_lines(
                lines, partial(parsing.parse_keeping_faults, schema=schema)
            )
            bronze.append(parsing.rescue_records(parsed), batch_id)

        return run_stream(
            bronze, read_lines(reader, self.folder, self.line_end), process_batch, pace
        )

    def _first_schema(self, spark: SparkSession) -> StructType:
        if self.format == "parquet":
            return self.schema or TABLE_SCHEMAS[_EVENTS_DATASET]
        declared_schema = self.schema or LANDING_SCHEMAS[_EVENTS_DATASET]
        if not self.infer_types:
            return declared_schema
        lines = data_lines(
            read_lines(spark.read, self.folder, self.line_end)
        ).withColumn("dataset", F.lit(_EVENTS_DATASET))
        return parsing.build_inferred_schema(
            parsing.infer_column_types(lines, {_EVENTS_DATASET: declared_schema}),
            _EVENTS_DATASET,
        )


def stream_bronze_ingest(
    spark: SparkSession,
    landing: str,
    *,
    warehouse: WarehouseTarget = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append a landing folder's new clickstream CSV files to the bronze table, preserving malformed lines."""
    return EventFileSource(f"{landing}/{_EVENTS_DATASET}").append_to_bronze(
        open_warehouse(spark, warehouse), pace
    )


def stream_silver_scoring(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    landing: EventFileSource | str | None = None,
) -> DataFrame:
    """Ingest new event files through bronze into silver, enriching each event with its product and score."""
    pipeline = IntentPipeline(
        open_warehouse(spark, warehouse),
        source,
        _resolve_event_source(spark, source, landing),
    )
    return pipeline.score_new_events(as_of).select(*intent.SILVER_COLUMNS)


def refresh_current_interests(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    landing: EventFileSource | str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest new event files through bronze and silver, and rebuild each customer's top three categories.

    Files are read from ``landing`` if given, otherwise from ``source``. If ``pace.every`` is set, the update
    repeats until the process is stopped, with the clock advancing from ``as_of``.
    """
    pipeline = IntentPipeline(
        open_warehouse(spark, warehouse),
        source,
        _resolve_event_source(spark, source, landing),
        pace.max_files,
    )
    return (
        pipeline.keep_updating(pace.every, pace.clock(as_of))
        if pace.every
        else pipeline.update(as_of)
    )


@dataclass(frozen=True)
class IntentPipeline:
    """Maintains the bronze, silver and interests tables. A new instance resumes from the warehouse's checkpoints."""

    warehouse: Warehouse
    catalog_source: Source
    files: EventFileSource
    max_files: int | None = None
    scoring: ScoringConfig = DEFAULT_SCORING

    def update(self, as_of: datetime) -> DataFrame:
        """Update all three tables. Interests are rebuilt even without new files, because events age out."""
        self.score_new_events(as_of)
        return store_interests(
            self.warehouse, interests_from_silver(self.warehouse, as_of)
        )

    def keep_updating(
        self,
        interval: timedelta,
        clock: Callable[[], datetime] = now,
        stop_event: Event | None = None,
    ) -> DataFrame:
        """Update until ``stop_event`` is set, waiting ``interval`` between runs, and return the latest interests."""
        stop_event = stop_event or Event()
        while True:
            interests = self.update(clock())
            if stop_event.wait(interval.total_seconds()):
                return interests

    def score_new_events(self, as_of: datetime) -> DataFrame:
        """Append new files to bronze and new bronze rows to silver. Rows are scored at ``as_of`` and never rescored."""
        warehouse = self.warehouse
        self.files.append_to_bronze(warehouse, Pace(max_files=self.max_files))
        products = read_table(warehouse.spark, self.catalog_source, "products")
        silver = warehouse.table(
            SILVER_TABLE,
            partition_by=["event_week"],
            cluster_by=["customer_id", "category"],
        )
        with scratch_scope(warehouse.spark):
            scored_events = intent.build_silver_events(
                warehouse.table(BRONZE_TABLE).stream(), products, as_of, self.scoring
            )
            silver_df = append_stream(silver, intent.with_event_week(scored_events))
        warehouse.publish(SILVER_TABLE)
        return silver_df


def _resolve_event_source(
    spark: SparkSession, source: Source, landing: EventFileSource | str | None
) -> EventFileSource:
    if landing is None:
        return EventFileSource(
            resolve_stream_path(spark, source, _EVENTS_DATASET), "parquet"
        )
    return (
        landing
        if isinstance(landing, EventFileSource)
        else EventFileSource(f"{landing}/{_EVENTS_DATASET}")
    )
