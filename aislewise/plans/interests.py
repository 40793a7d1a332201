"""Batch jobs for shopper intent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.clock import SNAPSHOT_TIME, date_before
from aislewise.operators import intent, intent_history
from aislewise.operators.customers import filter_by_customer
from aislewise.operators.events import recent_events, recent_identified_events
from aislewise.sources.tables import Source, read_tables, read_table_if_exists
from aislewise.sources.warehouse import WarehouseTarget, Warehouse, open_warehouse

SILVER_TABLE = "clickstream_silver"
INTERESTS_TABLE = "customer_current_interests"


def _read_events_and_catalog(spark: SparkSession, source: Source) -> list[DataFrame]:
    return read_tables(spark, source, "clickstream_events", "products")


def score_events(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Enrich each event with its product, weight and decayed score. Batch equivalent of the streaming silver table."""
    return intent.build_silver_events(*_read_events_and_catalog(spark, source), as_of)


def category_intent(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each customer's intent score for every category browsed in the past week."""
    events, products = _read_events_and_catalog(spark, source)
    return intent.aggregate_category_intent(
        intent.build_silver_events(
            recent_identified_events(events, as_of), products, as_of
        ),
        as_of,
    )


def current_interests(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
) -> DataFrame:
    """Rebuild the stored table of each customer's top three categories.

    Uses the warehouse's silver table if a stream maintains one, and otherwise falls back to the source events.
    """
    warehouse = open_warehouse(spark, warehouse)
    if warehouse.has(SILVER_TABLE):
        return store_interests(warehouse, interests_from_silver(warehouse, as_of))
    return store_interests(
        warehouse,
        intent.compute_interests_from_events(
            *_read_events_and_catalog(spark, source), as_of
        ),
    )


def interests_from_silver(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Compute each customer's top categories from the ingestion-time scores in the silver table."""
    return intent.compute_current_interests(
        intent.filter_recent_partitions(warehouse.read(SILVER_TABLE), as_of), as_of
    )


def store_interests(warehouse: Warehouse, interests: DataFrame) -> DataFrame:
    """Replace and publish the interests table."""
    return warehouse.replace_published(INTERESTS_TABLE, interests, ["customer_id"])


def read_recent_silver(
    spark: SparkSession, source: Source, as_of: datetime, days: int
) -> DataFrame:
    """Read the last ``days`` days from the source's silver table, or score raw events if it does not exist."""
    if (silver := read_table_if_exists(source, SILVER_TABLE)) is not None:
        return recent_events(
            intent.filter_recent_partitions(silver, as_of, days), as_of, days
        )
    events, products = _read_events_and_catalog(spark, source)
    return intent.build_silver_events(
        recent_events(events, as_of, days), products, as_of
    )


def top_interests(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    customer_id: str | None = None,
) -> DataFrame:
    """Return the top three categories for one or all customers, using the source's interests table if it exists."""
    if (interests := read_table_if_exists(source, INTERESTS_TABLE)) is None:
        events, products = _read_events_and_catalog(spark, source)
        interests = intent.compute_interests_from_events(
            filter_by_customer(events, customer_id), products, as_of
        )
    return intent.get_top_interests(interests, customer_id=customer_id)


def current_interests_with_ties(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each customer's top three categories, including ties."""
    return intent.compute_interests_from_events(
        *_read_events_and_catalog(spark, source), as_of, ties=True
    )


def category_intent_rescored(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return category intent rescored at ``as_of``, alongside the sum of ingestion-time scores."""
    return intent.compute_rescored_intent(
        *_read_events_and_catalog(spark, source), as_of
    )


def recent_interest_48h(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each customer's intent per category over the last 48 hours."""
    return intent.aggregate_recent_interest(
        read_recent_silver(spark, source, as_of, days=2), as_of, hours=48
    )


def stitch_anonymous_intent(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute category intent, including anonymous events from before the customer signed in."""
    return intent.compute_stitched_intent(
        *_read_events_and_catalog(spark, source), as_of
    )


def trending_products(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top ten products per category by intent score over the past week."""
    return intent.rank_trending_products(
        *_read_events_and_catalog(spark, source), as_of
    )


def session_start_interests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer's top three categories as of the start of each session."""
    return intent_history.compute_session_start_interests(
        *_read_events_and_catalog(spark, source)
    )


def interest_backtest(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backtest how well start-of-day interests predicted same-day purchases for each of the last 28 full days."""
    tables = read_tables(
        spark, source, "clickstream_events", "products", "purchase_history"
    )
    return intent_history.backtest_interests(
        *tables, date_before(as_of, 28), date_before(as_of, 1)
    )
