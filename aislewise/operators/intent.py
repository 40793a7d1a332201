"""Customer intent: time-decayed event scores, aggregated by category and ranked."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.algorithms.ranking import top_k
from aislewise.clock import date_before, days_before, midnight_before
from aislewise.functions.aggregates import sum_or_zero
from aislewise.functions.scoring import DEFAULT_SCORING, ScoringConfig, desc_rounded
from aislewise.functions.times import utc_date
from aislewise.operators.events import (
    enrich_events,
    filled,
    filter_identified,
    recent_events,
    recent_identified_events,
    with_product_category,
)

INTEREST_DAYS = 7
TOP_INTERESTS = 3

SILVER_COLUMNS = (
    "event_id",
    "session_id",
    "customer_id",
    "event_type",
    "search_term",
    "category",
    "product_name",
    "product_id",
    "event_time",
    "device_type",
    "referrer",
    "event_weight",
    "intent_score",
)


def add_event_weight(
    events: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Add ``event_weight``."""
    return events.withColumn("event_weight", scoring.weight())


def add_intent_score(
    events: DataFrame, as_of: datetime, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Add ``intent_score``, the event's time-decayed weight at ``as_of``."""
    return events.withColumn("intent_score", scoring.score(F.lit(as_of)))


def build_silver_events(
    events: DataFrame,
    products: DataFrame,
    as_of: datetime,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Build the silver table by enriching every event from the catalog, then weighting and scoring it."""
    weighted = add_event_weight(enrich_events(events, products), scoring)
    return add_intent_score(weighted, as_of, scoring).select(*SILVER_COLUMNS)


def with_event_week(silver: DataFrame) -> DataFrame:
    """Add the silver table's partition column, ``event_week``: the Monday of the event's week."""
    return silver.withColumn("event_week", F.trunc(utc_date("event_time"), "week"))


def filter_recent_partitions(
    silver: DataFrame, as_of: datetime, days: int = INTEREST_DAYS
) -> DataFrame:
    """Prune the stored silver table to the partitions covering the last ``days`` days."""
    return silver.filter(
        F.col("event_week") >= F.trunc(F.lit(date_before(as_of, days)), "week")
    )


def aggregate_category_intent(
    silver: DataFrame,
    as_of: datetime,
    days: int = INTEREST_DAYS,
    rescore: ScoringConfig | None = None,
) -> DataFrame:
    """Sum recent scores per customer and category, treating a null category as its own group.

    Stored scores are used unless ``rescore`` provides a config to recompute them.
    """
    recent = recent_identified_events(silver, as_of, days)
    scored = add_intent_score(recent, as_of, rescore) if rescore else recent
    return scored.groupBy("customer_id", "category").agg(
        F.sum("intent_score").alias("intent_score")
    )


def rank_interests(
    intent: DataFrame,
    group_columns: Sequence[str],
    k: int = TOP_INTERESTS,
    *,
    ties: bool = False
) -> DataFrame:
    """Return the top ``k`` categories per group. Equal scores are ordered by name or, with ``ties``, share a rank."""
    tiebreakers = [] if ties else [F.asc_nulls_last("category")]
    return top_k(
        intent,
        group_columns,
        [desc_rounded("intent_score"), *tiebreakers],
        k,
        ties=ties,
    )


def compute_current_interests(
    silver: DataFrame,
    as_of: datetime,
    k: int = TOP_INTERESTS,
    days: int = INTEREST_DAYS,
    *,
    ties: bool = False
) -> DataFrame:
    """Compute the interests table (each customer's top categories) from scored events."""
    ranked = rank_interests(
        aggregate_category_intent(silver, as_of, days), ["customer_id"], k, ties=ties
    )
    return ranked.withColumn("updated_at", F.lit(as_of))


def compute_interests_from_events(
    events: DataFrame,
    products: DataFrame,
    as_of: datetime,
    scoring: ScoringConfig = DEFAULT_SCORING,
    *,
    ties: bool = False
) -> DataFrame:
    """Score raw events at ``as_of`` and apply ``compute_current_interests``."""
    recent = with_product_category(
        recent_identified_events(events, as_of, INTEREST_DAYS), products
    )
    return compute_current_interests(
        add_intent_score(recent, as_of, scoring), as_of, ties=ties
    )


def get_top_interests(
    interests: DataFrame, k: int = TOP_INTERESTS, customer_id: str | None = None
) -> DataFrame:
    """Return the top ``k`` interests for every customer, or for a single customer in rank order."""
    top = interests.filter(F.col("rank") <= k)
    return (
        top
        if customer_id is None
        else top.filter(F.col("customer_id") == customer_id).orderBy("rank")
    )


def get_primary_interest(interests: DataFrame) -> DataFrame:
    """Return each customer's top-ranked category as ``top_interest``."""
    return get_top_interests(interests, 1).select(
        "customer_id", F.col("category").alias("top_interest")
    )


def aggregate_recent_interest(
    scored: DataFrame,
    as_of: datetime,
    hours: float = 48,
    time_column: str = "event_time",
) -> DataFrame:
    """Sum the last ``hours`` of scores per customer and category, from silver or interests (using ``updated_at``)."""
    recent = filter_identified(scored).filter(
        F.col(time_column) > days_before(as_of, hours / 24)
    )
    return recent.groupBy("customer_id", "category").agg(
        F.sum("intent_score").alias("recent_score")
    )


def compute_rescored_intent(
    events: DataFrame,
    products: DataFrame,
    as_of: datetime,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Compute category intent at ``as_of``, along with ``frozen_score``, which applies no decay after ``landed_at``."""
    recent = with_product_category(
        recent_identified_events(events, as_of, INTEREST_DAYS), products
    )
    return recent.groupBy("customer_id", "category").agg(
        F.count("*").alias("event_count"),
        F.sum(scoring.score(F.lit(as_of))).alias("intent_score"),
        F.sum(scoring.score("landed_at")).alias("frozen_score"),
    )


def compute_stitched_intent(
    events: DataFrame,
    products: DataFrame,
    as_of: datetime,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Compute category intent, including anonymous events from sessions with exactly one signed-in customer.

    ``stitched_score`` and ``stitched_events`` report the contribution from this session stitching.
    """
    session_owners = (
        filled(events, "session_id", "customer_id")
        .groupBy("session_id")
        .agg(F.min("customer_id").alias("owner"), F.max("customer_id").alias("other"))
        .filter(F.col("owner") == F.col("other"))
        .select("session_id", F.col("owner").alias("customer_id"))
    )
    recent = events.filter(F.col("event_time") > midnight_before(as_of, INTEREST_DAYS))
    identified, anonymous = (
        add_intent_score(with_product_category(subset, products), as_of, scoring)
        for subset in (
            filter_identified(recent),
            recent.filter(F.col("customer_id").isNull()),
        )
    )
    stitched = (
        anonymous.groupBy("session_id", "category")
        .agg(
            F.sum("intent_score").alias("intent_score"),
            F.count("*").alias("stitched_events"),
        )
        .join(session_owners, "session_id")
        .withColumn("stitched_score", F.col("intent_score"))
    )
    return (
        union_all(
            [identified.select("customer_id", "category", "intent_score"), stitched]
        )
        .groupBy("customer_id", "category")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("intent_score", "stitched_score", "stitched_events")
            )
        )
    )


def rank_trending_products(
    events: DataFrame,
    products: DataFrame,
    as_of: datetime,
    k: int = 10,
    days: int = INTEREST_DAYS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return the top ``k`` products by intent score in each catalog category, including anonymous events."""
    scored = add_intent_score(
        filled(recent_events(events, as_of, days), "product_id"), as_of, scoring
    )
    product_intent = scored.groupBy("product_id").agg(
        F.sum("intent_score").alias("intent_score"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    enriched = product_intent.join(
        products.select("product_id", "name", "category"), "product_id"
    )
    ranked = top_k(
        enriched,
        ["category"],
        [desc_rounded("intent_score", decimals=6), "product_id"],
        k,
    )
    return ranked.select(
        "category", "rank", "product_id", "name", "intent_score", "unique_customers"
    )
