"""Marketing cohorts and reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.clock import SNAPSHOT_TIME, date_before
from aislewise.operators import activity, cohorts, events, intent, spending
from aislewise.operators.governance import masked_view
from aislewise.plans.interests import read_recent_silver
from aislewise.sources.tables import Source, read_table, read_tables
from aislewise.sources.warehouse import WarehouseTarget, open_warehouse


def lapsed_top_browsers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    category: str = "Denim",
    roles: Sequence[str] = (),
) -> DataFrame:
    """Return top-decile customers who browsed the category but have not purchased in 30 days."""
    profiles, clickstream = read_tables(
        spark, source, "customer_profiles", "clickstream_events"
    )
    return cohorts.lapsed_top_browsers(
        masked_view(profiles, roles), clickstream, as_of, category
    )


def churn_risk(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    roles: Sequence[str] = (),
) -> DataFrame:
    """Return high-LTV customers who browsed in the last seven days but have not purchased in 30 days."""
    profiles, clickstream = read_tables(
        spark, source, "customer_profiles", "clickstream_events"
    )
    return cohorts.churn_risk(masked_view(profiles, roles), clickstream, as_of)


def churn_risk_silver(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the churn-risk cohort without PII, for analysts who can only access scored (silver) events."""
    profiles = read_table(spark, source, "customer_profiles")
    at_risk = cohorts.churn_risk(
        profiles, read_recent_silver(spark, source, as_of, days=7), as_of
    )
    return at_risk.select("customer_id", "ltv_score", "last_purchase_date")


def ltv_percent_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each customer's exact percent rank by lifetime value (LTV) score."""
    return cohorts.with_ltv_percent_rank(read_table(spark, source, "customer_profiles"))


def category_browsers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    category: str = "Denim",
) -> DataFrame:
    """Return the customers who browsed the category in the last 30 days."""
    return cohorts.get_category_visitors(
        read_table(spark, source, "clickstream_events"), as_of, category
    )


def reengagement_campaign(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
) -> DataFrame:
    """Write the campaign list of at-risk customers with their top interest and best offer."""
    profiles, clickstream, products, offers = read_tables(
        spark,
        source,
        "customer_profiles",
        "clickstream_events",
        "products",
        "personalized_offers",
    )
    at_risk = cohorts.churn_risk(profiles, clickstream, as_of)
    interests = intent.compute_interests_from_events(clickstream, products, as_of)
    campaign = cohorts.reengagement_campaign(
        at_risk, interests, offers, products, as_of
    )
    return open_warehouse(spark, warehouse).replace("reengagement_campaign", campaign)


def lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total spend and order count for each customer with a purchase."""
    return spending.lifetime_value(read_table(spark, source, "purchase_history"))


def top_spenders_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 100 spenders in each loyalty tier and their share of the tier's revenue."""
    return spending.rank_top_spenders_by_tier(
        *read_tables(spark, source, "purchase_history", "customer_profiles")
    )


def approx_spend_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate lifetime spend percentiles per loyalty tier, for setting segment thresholds."""
    return spending.compute_spend_quantiles(
        *read_tables(spark, source, "purchase_history", "customer_profiles")
    )


def purchases_with_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases of catalog products, enriched with product name and category."""
    return spending.enrich_purchases(
        *read_tables(spark, source, "purchase_history", "products")
    )


def events_with_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return events from known customers, enriched with their loyalty tier."""
    return events.with_loyalty_tier(
        *read_tables(spark, source, "clickstream_events", "customer_profiles")
    )


def recent_category_activity(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count events and sessions per customer and category over the last seven days."""
    return activity.recent_category_activity(
        read_table(spark, source, "clickstream_events"), as_of
    )


def tier_category_breakdown(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize browsing activity by loyalty tier and category over the last seven days."""
    clickstream, profiles = read_tables(
        spark, source, "clickstream_events", "customer_profiles"
    )
    return activity.tier_category_breakdown(clickstream, profiles, as_of)


def category_trend_by_tier(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare daily interest per loyalty tier and category week over week."""
    tables = read_tables(
        spark, source, "clickstream_events", "customer_profiles", "products"
    )
    return activity.category_trend_by_tier(*tables, as_of)


def approx_audience_reach(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate rolling seven-day distinct customer counts per category for each of the last 31 dates."""
    clickstream = read_table(spark, source, "clickstream_events")
    return activity.audience_reach(
        clickstream, date_before(as_of, 30), date_before(as_of, 0)
    )


def approx_top_search_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the search terms that account for at least 0.5% of all searches."""
    return activity.top_search_terms(read_table(spark, source, "clickstream_events"))
