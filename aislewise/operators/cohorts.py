"""Customer cohorts for marketing campaigns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup, union_all
from aislewise.algorithms.ranking import (
    first_per_group,
    percent_rank_at_least,
    with_percent_rank,
)
from aislewise.clock import date_before
from aislewise.operators.events import recent_events
from aislewise.operators.intent import get_primary_interest, get_top_interests
from aislewise.operators.offers import unexpired
from aislewise.sources.scratch import materialize

LAPSED_DAYS = 30
HIGH_VALUE_LTV_THRESHOLD = 70

COHORT_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "loyalty_tier",
    "ltv_score",
    "last_purchase_date",
)


def is_lapsed(as_of: datetime, lapsed_days: int = LAPSED_DAYS) -> Column:
    """Return whether the last purchase was more than ``lapsed_days`` days ago, or null if there is none."""
    return F.col("last_purchase_date") < date_before(as_of, lapsed_days)


def get_lapsed_high_value_customers(
    profiles: DataFrame,
    as_of: datetime,
    min_ltv: float = HIGH_VALUE_LTV_THRESHOLD,
    lapsed_days: int = LAPSED_DAYS,
) -> DataFrame:
    """Return lapsed customers with an LTV score above ``min_ltv``."""
    return profiles.filter(
        (F.col("ltv_score") > min_ltv) & is_lapsed(as_of, lapsed_days)
    )


def churn_risk(
    profiles: DataFrame,
    events: DataFrame,
    as_of: datetime,
    min_ltv: float = HIGH_VALUE_LTV_THRESHOLD,
    lapsed_days: int = LAPSED_DAYS,
    active_days: int = 7,
) -> DataFrame:
    """Return lapsed high-value customers with recent browsing activity. ``events`` may be raw or silver."""
    active_customers = (
        recent_events(events, as_of, active_days).select("customer_id").distinct()
    )
    at_risk = get_lapsed_high_value_customers(profiles, as_of, min_ltv, lapsed_days)
    return at_risk.join(active_customers, "customer_id", "semi").select(*COHORT_COLUMNS)


def with_ltv_percent_rank(profiles: DataFrame) -> DataFrame:
    """Return each customer's exact percent rank by LTV score, from 0 to 1, as ``ltv_pct``."""
    return with_percent_rank(
        profiles.select("customer_id", "ltv_score"), "ltv_score", "ltv_pct"
    )


def get_category_visitors(
    events: DataFrame, as_of: datetime, category: str = "Denim", days: int = 30
) -> DataFrame:
    """Return the distinct customers who recently visited a page in the category. Anonymous visitors appear as null."""
    category_events = recent_events(events, as_of, days).filter(
        F.col("category") == category
    )
    return category_events.select("customer_id").distinct()


def lapsed_top_browsers(
    profiles: DataFrame,
    events: DataFrame,
    as_of: datetime,
    category: str = "Denim",
    min_standing: float = 0.9,
    lapsed_days: int = LAPSED_DAYS,
    browse_days: int = 30,
) -> DataFrame:
    """Return lapsed top customers who recently browsed the category, ordered by descending LTV score.

    ``min_standing`` is the minimum LTV percent rank, computed over all customers, lapsed or not.
    """
    lapsed = profiles.filter(
        percent_rank_at_least(profiles, "ltv_score", min_standing)
        & is_lapsed(as_of, lapsed_days)
    )
    cohort = lapsed.join(
        get_category_visitors(events, as_of, category, browse_days),
        "customer_id",
        "semi",
    )
    return cohort.select(*COHORT_COLUMNS).orderBy(F.desc("ltv_score"), "customer_id")


def build_churn_watch_list(
    profiles: DataFrame,
    purchases: DataFrame,
    events: DataFrame,
    silver: DataFrame,
    interests: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return customers in ``churn_risk`` or ``lapsed_top_browsers``, with spend, recent intent and top interest."""
    cohorts = {
        "is_churn_risk": churn_risk,
        "is_lapsed_top_browser": lapsed_top_browsers,
    }
    members = union_all(
        fn(profiles, events, as_of).withColumn("list", F.lit(name))
        for name, fn in cohorts.items()
    )
    watch_list = members.groupBy(
        "customer_id", "first_name", "last_name", "ltv_score"
    ).agg(*(F.bool_or(F.col("list") == name).alias(name) for name in cohorts))
    spend = purchases.groupBy("customer_id").agg(
        F.sum("total_amount").alias("lifetime_value")
    )
    intent = (
        recent_events(silver, as_of, 2)
        .groupBy("customer_id")
        .agg(F.sum("intent_score").alias("recent_score"))
    )
    top_interest = get_top_interests(interests, 1).select(
        "customer_id", F.col("category").alias("top_interest"), "updated_at"
    )
    for details in (spend, intent, top_interest):
        watch_list = watch_list.join(details, "customer_id", "left")
    return watch_list.fillna({"recent_score": 0.0})


def reengagement_campaign(
    at_risk: DataFrame,
    interests: DataFrame,
    offers: DataFrame,
    products: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return at-risk customers with their top interest and best active offer, excluding PII.

    Offers for products in the customer's top category rank first, with ties broken by relevance.
    """
    days_lapsed = F.datediff(F.lit(date_before(as_of, 0)), "last_purchase_date").alias(
        "days_lapsed"
    )
    lapsed = at_risk.select("customer_id", "loyalty_tier", "ltv_score", days_lapsed)
    audience = materialize(
        lapsed.join(get_primary_interest(interests), "customer_id", "left")
    )
    candidates = lookup(
        unexpired(offers, as_of),
        audience.select("customer_id", "top_interest"),
        "customer_id",
        "inner",
    )
    categorized = lookup(
        candidates, products.select("product_id", "category"), "product_id"
    )
    matches_interest = F.coalesce(
        F.col("category") == F.col("top_interest"), F.lit(False)
    )
    best_offers = first_per_group(
        categorized,
        ["customer_id"],
        [matches_interest.desc(), F.desc("relevance_score"), "offer_id"],
    )
    return audience.join(
        best_offers.select("customer_id", "offer_id", "offer_code"),
        "customer_id",
        "left",
    )
