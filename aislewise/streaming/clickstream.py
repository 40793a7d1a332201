"""Streaming jobs over clickstream events. Each micro-batch uses the current product catalog and customer profiles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.clock import SNAPSHOT_TIME
from aislewise.functions.times import DAY_SECONDS, seconds_between
from aislewise.operators import activity, cohorts, journeys
from aislewise.operators.events import deduplicate_events, recent_events
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import read_table
from aislewise.sources.warehouse import WarehouseTarget, open_warehouse
from aislewise.streaming.triggers import (
    AVAILABLE_NOW,
    Pace,
    read_weeks,
    run_stream,
    stream_table,
    week_of,
    collect_weeks_in_range,
)

# Sentinel partition for visits longer than a day. They can overlap any week, so every micro-batch reads it.
_LONG_VISITS = 2**31 - 1


def stream_dedupe_events(
    spark: SparkSession,
    source: str,
    *,
    warehouse: WarehouseTarget = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a deduplicated events table, keeping each event's earliest delivery regardless of file read order."""
    warehouse = open_warehouse(spark, warehouse)
    events_table = warehouse.table("distinct_events", key=["event_id"])
    deduplicated_df = deduplicate_events(
        stream_table(spark, source, "clickstream_events", pace)
    )
    return run_stream(events_table, deduplicated_df, events_table.upsert, pace)


def stream_category_trends(
    spark: SparkSession,
    source: str,
    *,
    warehouse: WarehouseTarget = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a table of interest per category over one-hour windows that slide every 15 minutes."""
    warehouse = open_warehouse(spark, warehouse)
    trends_table = warehouse.table(
        "category_trends",
        key=["week", "window_start", "category"],
        partition_by=["week"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        windows_df = activity.sliding_category_interest(
            batch_df, read_table(spark, source, "products")
        )
        windows_df = windows_df.withColumn("week", week_of("window_start"))
        if trends_table.exists():
            increments_df = materialize(windows_df).withColumn("is_new", F.lit(True))
            sum_exprs = (
                F.sum(name).alias(name) for name in ("event_count", "interest")
            )
            grouped = union_all(
                [
                    increments_df,
                    read_weeks(
                        trends_table,
                        collect_weeks_in_range(increments_df, "window_start"),
                    ),
                ]
            ).groupBy(*trends_table.key)
            windows_df = (
                grouped.agg(*sum_exprs, F.bool_or("is_new").alias("is_new"))
                .filter("is_new")
                .drop("is_new")
            )
        trends_table.upsert(windows_df, batch_id)

    return run_stream(
        trends_table,
        stream_table(spark, source, "clickstream_events", pace),
        process_batch,
        pace,
    ).drop("week")


def stream_churn_alerts(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Write one alert per lapsed high-value customer as soon as they become active again."""
    alerts_table = open_warehouse(spark, warehouse).table(
        "churn_alerts", key=["customer_id"]
    )
    clock = pace.clock(as_of)

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        batch_time = clock()
        lapsed_customers_df = cohorts.get_lapsed_high_value_customers(
            read_table(spark, source, "customer_profiles"), batch_time
        )
        events_by_customer = recent_events(batch_df, batch_time, days=7).groupBy(
            "customer_id"
        )
        new_alerts_df = lapsed_customers_df.select(
            "customer_id", "ltv_score", "last_purchase_date"
        ).join(
            events_by_customer.agg(F.min("landed_at").alias("first_landed_at")),
            "customer_id",
        )
        if alerts_table.exists():
            existing_alerts_df = alerts_table.read().select(
                "customer_id", F.col("first_landed_at").alias("raised")
            )
            is_new_or_earlier = F.col("raised").isNull() | (
                F.col("first_landed_at") < F.col("raised")
            )
            new_alerts_df = (
                new_alerts_df.join(existing_alerts_df, "customer_id", "left")
                .filter(is_new_or_earlier)
                .drop("raised")
            )
        alerts_table.upsert(new_alerts_df, batch_id)

    events_df = stream_table(spark, source, "clickstream_events", pace).select(
        "customer_id", "event_time", "landed_at"
    )
    return run_stream(alerts_table, events_df, process_batch, pace)


def stream_customer_visits(
    spark: SparkSession,
    source: str,
    *,
    warehouse: WarehouseTarget = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Sessionize events into customer visits with a 30-minute inactivity gap. A late event may merge two visits.

    Spark's session windows would require a watermark and would process all of a customer's events in one task.
    """
    key_columns = ["week", "customer_id", "started_at"]
    idle_seconds = journeys.IDLE_TIME.seconds
    warehouse = open_warehouse(spark, warehouse)
    visits_table = warehouse.table(
        "customer_visits",
        key=key_columns,
        partition_by=["week"],
        cluster_by=["customer_id"],
    )
    is_long_visit = seconds_between("started_at", "last_seen") > DAY_SECONDS

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        partial_visits_df = materialize(journeys.build_partial_visits(batch_df))
        existing_df = None
        if visits_table.exists():
            weeks = [
                *collect_weeks_in_range(
                    partial_visits_df,
                    "started_at",
                    DAY_SECONDS + idle_seconds,
                    2 * idle_seconds,
                ),
                _LONG_VISITS,
            ]
            existing_df = materialize(
                read_weeks(visits_table, weeks).join(
                    partial_visits_df, "customer_id", "semi"
                )
            )
            partial_visits_df = partial_visits_df.unionByName(existing_df.drop("week"))
        week_partition = F.when(is_long_visit, _LONG_VISITS).otherwise(
            week_of("started_at")
        )
        merged_df = journeys.merge_visits(partial_visits_df).withColumn(
            "week", week_partition
        )
        if existing_df is None:
            visits_table.upsert(merged_df, batch_id)
        else:
            visits_table.upsert(
                merged_df.join(existing_df, merged_df.columns, "anti"),
                batch_id,
                existing_df.join(merged_df, key_columns, "anti"),
            )

    events_df = stream_table(spark, source, "clickstream_events", pace).select(
        "customer_id", "event_time", "event_type"
    )
    return run_stream(visits_table, events_df, process_batch, pace).drop("week")
