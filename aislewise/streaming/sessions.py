"""Streams that maintain one current row per session from clickstream events or portal writes."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.algorithms.ranking import last_per_group
from aislewise.clock import SNAPSHOT_TIME
from aislewise.operators import intent, sessions
from aislewise.operators.constraints import filter_accepted, filter_rejected
from aislewise.operators.events import filled
from aislewise.plans.interests import INTERESTS_TABLE
from aislewise.schemas import SESSION_COLUMNS
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import read_table, read_tables
from aislewise.sources.warehouse import WarehouseTarget, open_warehouse
from aislewise.streaming.triggers import (
    AVAILABLE_NOW,
    Pace,
    collect_distinct_weeks,
    read_weeks,
    run_stream,
    stream_table,
    week_of,
)


def maintain_active_sessions(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each browsing session's last activity, category, cart and interest snapshot.

    Snapshots come from the warehouse's interests table. If it is missing, they are computed from the source
    events, a fallback only suitable for a single run. Stored sessions keep the snapshot from their last update,
    while the returned DataFrame has the current one. Streaming state tracks the weeks in which each session has
    events, so each trigger reads only those partitions.
    """
    warehouse, clock = open_warehouse(spark, warehouse), pace.clock(as_of)
    table = warehouse.table(
        "active_sessions", key=["session_id"], cluster_by=["session_id"]
    )
    activity_table = warehouse.table(
        "active_sessions_activity", partition_by=["week"], cluster_by=["session_id"]
    )

    def get_snapshots(snapshot_time: datetime) -> DataFrame:
        if warehouse.has(INTERESTS_TABLE):
            return sessions.build_intent_snapshots(warehouse.read(INTERESTS_TABLE))
        events, products = read_tables(spark, source, "clickstream_events", "products")
        return sessions.build_intent_snapshots(
            intent.compute_interests_from_events(events, products, snapshot_time)
        )

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        batch_df = materialize(batch_df, spark)
        activity_table.append(
            sessions.sum_contributions(filled(batch_df, "week"), "week"), batch_id
        )
        affected_sessions = filled(batch_df, "weeks")
        session_activity = read_weeks(
            activity_table, collect_distinct_weeks(affected_sessions, "weeks")
        ).join(affected_sessions, "session_id", "semi")
        merged_sessions = sessions.merge_sessions(
            session_activity, read_table(spark, source, "products")
        )
        table.upsert(
            sessions.with_snapshots(merged_sessions, get_snapshots(clock())), batch_id
        )

    contributions = sessions.compute_event_contributions(
        stream_table(spark, source, "clickstream_events", pace)
    )
    contributions_with_week = contributions.withColumn(
        "week", week_of("last_event.event_time")
    )
    session_weeks = contributions_with_week.groupBy("session_id").agg(
        F.collect_set("week").alias("weeks")
    )
    stored_sessions = run_stream(
        table, union_all([contributions_with_week, session_weeks]), process_batch, pace
    )
    return sessions.describe_sessions(
        sessions.with_snapshots(stored_sessions, get_snapshots(clock())), clock()
    )


def upsert_session_store(
    spark: SparkSession,
    source: str,
    *,
    warehouse: WarehouseTarget = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the latest valid write for each portal session, and quarantine invalid writes."""
    warehouse = open_warehouse(spark, warehouse)
    key = ["session_id"]
    precedence = ["last_seen", "write_id"]
    table = warehouse.table(
        "portal_sessions", key=key, precedence=precedence, cluster_by=key
    )
    quarantine_table = warehouse.table("portal_session_rejects")

    def process_batch(writes: DataFrame, batch_id: int | None) -> None:
        checked_writes = materialize(sessions.check_session_writes(writes))
        valid_writes = filter_accepted(checked_writes).select(
            "write_id", *SESSION_COLUMNS
        )
        run_concurrently(
            spark,
            partial(
                table.upsert, last_per_group(valid_writes, key, precedence), batch_id
            ),
            partial(quarantine_table.append, filter_rejected(checked_writes), batch_id),
        )

    current_sessions = run_stream(
        table, stream_table(spark, source, "session_writes", pace), process_batch, pace
    )
    output_columns = (
        "customer_id",
        "last_seen",
        "current_category",
        "cart_lines",
        "cart_value",
        "top_interest",
    )
    return sessions.parse_session_json(current_sessions).select(
        "session_id", "write_id", *output_columns
    )
