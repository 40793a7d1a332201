"""Customer portal lookups and serving data. Jobs that accept a ``customer_id`` cover all customers if it is omitted."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.clock import SNAPSHOT_TIME
from aislewise.operators import customers, journeys, spending
from aislewise.operators.customers import filter_by_customer
from aislewise.operators.embedding import Embedder
from aislewise.plans.recommendations import Recommender
from aislewise.plans.state_store import OFFERS_TABLE
from aislewise.sources.tables import Source, read_table, read_tables
from aislewise.sources.warehouse import WarehouseTarget, Warehouse, open_warehouse


def lookup_customers_by_id(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve staff lookups by customer ID, masking PII according to each caller's access."""
    return customers.lookup_by_id(
        *read_tables(spark, source, "portal_lookups", "customer_profiles")
    )


def search_customers_by_name(
    spark: SparkSession,
    source: Source,
    *,
    text: str = "En_V",
    roles: Sequence[str] = (),
) -> DataFrame:
    """Return customers whose first or last name contains ``text``."""
    return customers.search_by_name(
        read_table(spark, source, "customer_profiles"), text, roles
    )


def resolve_name_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve staff lookups by name, returning the match count and, for a unique match, the customer."""
    return customers.resolve_name_lookups(
        *read_tables(spark, source, "portal_lookups", "customer_profiles")
    )


def profile_cards(
    spark: SparkSession, source: Source, *, customer_id: str | None = None
) -> DataFrame:
    """Return loyalty profile cards formatted for display."""
    cards = customers.build_profile_cards(
        *read_tables(spark, source, "customer_profiles", "purchase_history")
    )
    return filter_by_customer(cards, customer_id)


def purchase_summary(
    spark: SparkSession, source: Source, *, customer_id: str | None = None
) -> DataFrame:
    """Return order count and total spend per customer, including customers with no purchases."""
    purchases, profiles = read_tables(
        spark, source, "purchase_history", "customer_profiles"
    )
    return spending.summarize_purchases(
        purchases, filter_by_customer(profiles, customer_id).select("customer_id")
    )


def last_purchases(
    spark: SparkSession, source: Source, *, customer_id: str | None = None
) -> DataFrame:
    """Return the five most recent purchases for each customer."""
    purchases, products = read_tables(spark, source, "purchase_history", "products")
    return spending.get_latest_purchases(
        filter_by_customer(purchases, customer_id), products
    )


def browsing_history(
    spark: SparkSession, source: Source, *, customer_id: str | None = None
) -> DataFrame:
    """Return the 20 most recent events for each customer."""
    events, products = read_tables(spark, source, "clickstream_events", "products")
    return journeys.get_browsing_history(
        filter_by_customer(events, customer_id), products
    )


def customer_portal_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Write every customer's portal home page data, clustered by customer ID for point lookups."""
    warehouse = open_warehouse(spark, warehouse)
    recommender = Recommender.refresh(spark, source, as_of, warehouse, embedder)
    recommendations = recommender.recommend(
        read_table(spark, source, "customer_profiles")
    )
    return store_snapshot(
        warehouse, source, recommender.interests, recommendations, as_of
    )


def store_snapshot(
    warehouse: Warehouse,
    source: Source,
    interests: DataFrame,
    recommendations: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Overwrite the portal serving table, using the warehouse's offers table if it exists, otherwise the source's."""
    profiles, purchases = read_tables(
        warehouse.spark, source, "customer_profiles", "purchase_history"
    )
    offers = read_table(
        warehouse.spark,
        warehouse if warehouse.has(OFFERS_TABLE) else source,
        OFFERS_TABLE,
    )
    snapshot = customers.build_portal_snapshot(
        profiles, purchases, interests, recommendations, offers, as_of
    )
    return warehouse.replace("customer_portal_snapshot", snapshot, ["customer_id"])
