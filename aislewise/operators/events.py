"""Clickstream preprocessing shared by batch and streaming jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup
from aislewise.algorithms.ranking import first_per_group
from aislewise.clock import days_before, midnight_before


def recent_events(events: DataFrame, as_of: datetime, days: float) -> DataFrame:
    """Return events less than ``days`` * 24 hours old, including future-dated events caused by device clock skew."""
    return events.filter(F.col("event_time") > days_before(as_of, days))


def recent_identified_events(
    events: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return signed-in customers' events after the start of the day ``days`` days before ``as_of``."""
    return filter_identified(events).filter(
        F.col("event_time") > midnight_before(as_of, days)
    )


def filter_identified(df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``customer_id``, whether or not a matching profile exists."""
    return filled(df, "customer_id")


def filled(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_by_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Return events whose type exactly matches ``event_type``."""
    return events.filter(F.col("event_type") == event_type)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the earliest ``landed_at``. Tied rows are assumed to be identical."""
    if not events.isStreaming:
        return first_per_group(events, ["event_id"], ["landed_at"])
    # Streaming DataFrames do not support ranking, so keep each event's earliest delivery as aggregation state.
    delivery = F.struct("landed_at", *events.drop("event_id", "landed_at").columns)
    earliest = events.groupBy("event_id").agg(F.min(delivery).alias("delivery"))
    return earliest.select("event_id", "delivery.*").select(events.columns)


def enrich_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name`` and prefer the product category over the page category. No events are dropped.

    Page views have a null ``product_id``, so they bypass the join to avoid skewing a single partition.
    """
    return _join_catalog(
        events, products, F.col("name").alias("product_name"), often_null=True
    )


def with_product_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Prefer the product category over the page category, for jobs that do not need product names."""
    return _join_catalog(events, products)


def _join_catalog(
    events: DataFrame,
    products: DataFrame,
    *extra_columns: Column,
    often_null: bool = False
) -> DataFrame:
    catalog = products.select(
        "product_id", F.col("category").alias("_catalog_category"), *extra_columns
    )
    joined = lookup(events, catalog, "product_id", often_null=often_null)
    return joined.withColumn(
        "category", F.coalesce("_catalog_category", "category")
    ).drop("_catalog_category")


def with_loyalty_tier(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``loyalty_tier``, dropping anonymous events and those without a matching profile."""
    return lookup(
        filter_identified(events),
        profiles.select("customer_id", "loyalty_tier"),
        "customer_id",
        "inner",
    )
