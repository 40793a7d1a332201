"""Reports on browsing activity, search activity and audience reach."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.clock import date_before, midnight_before
from aislewise.functions.aggregates import sum_or_zero
from aislewise.functions.scoring import DEFAULT_SCORING, ScoringConfig
from aislewise.functions.text import ascii_lower
from aislewise.functions.times import utc_date, utc_midnight
from aislewise.operators.events import (
    filled,
    filter_identified,
    filter_by_event_type,
    recent_events,
    with_product_category,
)

# Reach is estimated with HyperLogLog sketches of 2^15 registers (0.6% standard error).
_SKETCH_BITS = 15


def recent_category_activity(
    events: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Count events and distinct sessions per customer and page category. Anonymous traffic counts as one customer."""
    return (
        recent_events(events, as_of, days)
        .groupBy("customer_id", "category")
        .agg(
            F.count("*").alias("browse_count"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )


def tier_category_breakdown(
    events: DataFrame, profiles: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Count events and distinct customers per loyalty tier and page category, most events first within each tier."""
    per_customer = (
        filter_identified(recent_events(events, as_of, days))
        .groupBy("customer_id", "category")
        .count()
    )
    return (
        per_customer.join(profiles.select("customer_id", "loyalty_tier"), "customer_id")
        .groupBy("loyalty_tier", "category")
        .agg(
            F.sum("count").alias("event_count"), F.count("*").alias("unique_customers")
        )
        .orderBy("loyalty_tier", F.desc("event_count"), "category")
    )


def category_trend_by_tier(
    events: DataFrame,
    profiles: DataFrame,
    products: DataFrame,
    as_of: datetime,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Compute daily undecayed interest and week-over-week growth per tier and category for the last seven days."""
    two_week_events = filter_identified(events).filter(
        (F.col("event_time") >= midnight_before(as_of, 13))
        & (F.col("event_time") < midnight_before(as_of, -1))
    )
    daily = (
        with_product_category(two_week_events, products)
        .groupBy("customer_id", "category", utc_date("event_time").alias("day"))
        .agg(F.sum(scoring.weight()).alias("weight"))
    )
    is_current_week = F.col("day") > date_before(as_of, 7)
    event_date = F.when(is_current_week, F.col("day")).otherwise(F.col("day") + 7)
    return (
        daily.join(profiles.select("customer_id", "loyalty_tier"), "customer_id")
        .groupBy("loyalty_tier", "category", event_date.alias("event_date"))
        .agg(
            sum_or_zero(F.when(is_current_week, F.col("weight"))).alias("interest"),
            sum_or_zero(F.when(~is_current_week, F.col("weight"))).alias(
                "prior_interest"
            ),
        )
        .withColumn("growth", F.try_divide("interest", "prior_interest"))
    )


def sliding_category_interest(
    events: DataFrame,
    products: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Aggregate event counts and undecayed interest per category over sliding windows, in batch or streaming mode."""
    return (
        with_product_category(filled(events, "event_time"), products)
        .groupBy(F.window("event_time", window_duration, slide_duration), "category")
        .agg(
            F.count("*").alias("event_count"), F.sum(scoring.weight()).alias("interest")
        )
        .select(
            F.col("window.start").alias("window_start"),
            "category",
            "event_count",
            "interest",
        )
    )


def audience_reach(
    events: DataFrame, start_date: date, end_date: date, days: int = 7
) -> DataFrame:
    """Estimate distinct customers per date and page category over a trailing window of ``days`` days.

    HyperLogLog sketches are built once per day and merged for each window.
    """
    start = F.lit(start_date)
    end = F.lit(end_date)
    event_time = F.col("event_time")
    # Hash the ids first, because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS)
    return (
        filled(events, "customer_id", "category")
        .filter(
            (event_time >= utc_midnight(start - (days - 1)))
            & (event_time < utc_midnight(end + 1))
        )
        .groupBy(utc_date(event_time).alias("day"), "category")
        .agg(F.count("*").alias("event_count"), customer_sketch.alias("customers"))
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("reach_date", F.date_add("day", "later"))
        .filter(F.col("reach_date").between(start, end))
        .groupBy("reach_date", "category")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("reach"),
        )
    )


def top_search_terms(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return terms that make up at least ``min_share`` of all searches, after normalizing case and spacing."""
    searches = filter_by_event_type(events, "search").filter(
        F.trim("search_term") != ""
    )
    normalized_term = F.regexp_replace(F.trim(ascii_lower("search_term")), " {2,}", " ")
    return (
        searches.groupBy(normalized_term.alias("term"))
        .agg(F.count("*").alias("searches"))
        .withColumn("total_searches", searches.agg(F.count("*")).scalar())
        .filter(F.try_divide("searches", "total_searches") >= min_share)
    )
