"""Batch jobs for customer journey and conversion analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.clock import SNAPSHOT_TIME
from aislewise.operators import journeys, spending
from aislewise.sources.tables import Source, read_table, read_tables


def session_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions at each funnel stage (product view, cart, purchase) by device and traffic source."""
    return journeys.compute_session_funnel(
        read_table(spark, source, "clickstream_events")
    )


def abandoned_carts(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return cart items abandoned in the past week, flagging those already covered by an offer."""
    tables = read_tables(
        spark,
        source,
        "clickstream_events",
        "purchase_history",
        "products",
        "personalized_offers",
    )
    return journeys.find_abandoned_carts(*tables, as_of)


def purchase_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each purchase to the traffic source of the buyer's last preceding browsing event (last touch)."""
    return journeys.attribute_purchases(
        *read_tables(spark, source, "purchase_history", "clickstream_events")
    )


def bundle_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three most frequently co-purchased products for each product."""
    return spending.find_bundle_candidates(
        read_table(spark, source, "purchase_history")
    )


def product_browse_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score each product's popularity using PageRank over browsing paths."""
    return journeys.compute_product_pagerank(
        *read_tables(spark, source, "clickstream_events", "products")
    )
