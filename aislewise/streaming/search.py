"""Streams that maintain or search the product index. Each trigger searches the latest version of the stored index."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup
from aislewise.algorithms.neighbors import APPROXIMATE_REACH
from aislewise.algorithms.ranking import last_per_group
from aislewise.clock import SNAPSHOT_TIME, midnight_before
from aislewise.operators import offers, recommendations, retrieval, suggestions
from aislewise.operators.embedding import Embedder
from aislewise.operators.events import filter_identified
from aislewise.operators.intent import INTEREST_DAYS
from aislewise.operators.journeys import EVENT_ORDER
from aislewise.operators.offers import DEFAULT_TERMS, OfferTerms
from aislewise.plans.recommendations import RECOMMENDATIONS_TABLE, Recommender
from aislewise.plans.search import PROBE_TEXT, StoredIndex
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import read_table
from aislewise.sources.warehouse import WarehouseTarget
from aislewise.streaming.intent import EventFileSource, refresh_current_interests
from aislewise.streaming.triggers import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    stream_table,
    week_of,
)


def sync_product_index(
    spark: SparkSession,
    source: str,
    *,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the catalog's change feed to the stored index, building the index first if it does not exist.

    The latest change is retained for each product, including deleted ones. As a result, late-arriving older
    changes are ignored, and a later rebuild or refresh of the index does not revert applied changes.
    """
    index = StoredIndex.open(spark, source, warehouse, embedder)
    synced_index = retrieval.with_sync_state(
        _consume_change_feed(index, pace), read_table(spark, source, "products")
    )
    return retrieval.probe_index(synced_index, PROBE_TEXT, index.embedder)


def refresh_recommendations(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    landing: EventFileSource | str | None = None,
    embedder: Embedder | None = None,
    sync: bool = True,
) -> DataFrame:
    """Ingest new events and, if ``sync`` is set, catalog changes, then overwrite all customers' recommendations.

    Each returned row includes the product's ``previous_rank`` and the customer's ``previous_query_text`` from
    the recommendations that this update replaced.
    """
    index = StoredIndex.open(spark, source, warehouse, embedder)
    warehouse = index.warehouse
    interests, _ = run_concurrently(
        spark,
        lambda: refresh_current_interests(
            spark, source, as_of=as_of, warehouse=warehouse, landing=landing
        ),
        lambda: _consume_change_feed(index) if sync else index.read(),
    )
    previous_df = (
        warehouse.read(RECOMMENDATIONS_TABLE)
        if warehouse.has(RECOMMENDATIONS_TABLE)
        else None
    )
    new_recommendations = Recommender(interests, index.read()).recommend(
        read_table(spark, source, "customer_profiles")
    )
    current_df = warehouse.replace(RECOMMENDATIONS_TABLE, new_recommendations)
    return recommendations.compare_recommendations(
        current_df, current_df.limit(0) if previous_df is None else previous_df
    )


def stream_live_offers(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
    terms: OfferTerms = DEFAULT_TERMS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Generate an offer for the best-matching product of each search event.

    Offers are upserted by customer and product, keeping the one from the latest search.
    """
    index = StoredIndex.open(spark, source, warehouse, embedder)
    clock = pace.clock(as_of)
    key = ["customer_id", "product_id"]
    precedence = ["created_at", "event_id", "landed_at"]
    offers_table = index.warehouse.table(
        "live_offers", key=key, precedence=precedence, cluster_by=["customer_id"]
    )

    def process_batch(events: DataFrame, batch_id: int | None) -> None:
        recent_searches = retrieval.filter_recent_searches(
            events, clock(), terms.valid_days
        )
        searches = recent_searches.withColumnRenamed("search_term", "query_text")
        top_matches = (
            index.read()
            .search(searches, k=1)
            .select("query_text", "product_id", "score")
        )
        new_offers = lookup(searches, top_matches, "query_text", "inner").select(
            *key,
            offers.relevance("score").alias("relevance_score"),
            "session_id",
            F.col("event_time").alias("created_at"),
            terms.expiry("event_time").alias("expires_at"),
            "event_id",
            "landed_at",
        )
        offers_table.upsert(last_per_group(new_offers, key, precedence), batch_id)

    # The clock never moves backwards, so searches already expired at startup can be filtered out at the scan.
    events = filter_identified(stream_table(spark, source, "clickstream_events", pace))
    events = retrieval.filter_recent_searches(events, as_of, terms.valid_days)
    searches = events.select(
        "customer_id", "session_id", "event_type", "search_term", *EVENT_ORDER
    )
    return run_stream(offers_table, searches, process_batch, pace).drop(
        "event_id", "landed_at"
    )


def stream_session_recommendations(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
    reach: float = APPROXIMATE_REACH,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain five similar-product recommendations per session, signed in or not, from the past week's interactions."""
    index = StoredIndex.open(spark, source, warehouse, embedder)
    clock = pace.clock(as_of)
    table = index.warehouse.table(
        "session_recommendations", key=["session_id", "rank"], cluster_by=["session_id"]
    )
    interactions_table = index.warehouse.table(
        "session_touches", partition_by=["week"], cluster_by=["session_id"]
    )

    def process_batch(events: DataFrame, batch_id: int | None) -> None:
        cutoff = midnight_before(clock(), INTEREST_DAYS)
        new_interactions = materialize(
            suggestions.aggregate_daily_interactions(events, cutoff).withColumn(
                "week", week_of("day")
            )
        )
        interactions_table.append(new_interactions, batch_id)
        active_sessions = new_interactions.select("session_id").distinct()
        recent_interactions = interactions_table.read().filter(
            (F.col("week") >= week_of(F.lit(cutoff))) & (F.col("day") >= cutoff)
        )
        new_recommendations = suggestions.suggest_unseen_products(
            recent_interactions.join(active_sessions, "session_id", "semi"),
            index.read(),
            reach,
        )
        keys_to_replace = active_sessions.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.lit(retrieval.TOP_PRODUCTS)))
        )
        table.upsert(
            new_recommendations, batch_id, keys_to_replace if table.exists() else None
        )

    events = stream_table(spark, source, "clickstream_events", pace)
    return run_stream(
        table,
        events.select("session_id", "product_id", "event_type", "event_time"),
        process_batch,
        pace,
    )


def _consume_change_feed(index: StoredIndex, pace: Pace = AVAILABLE_NOW) -> DataFrame:
    index.read()
    change_feed = stream_table(
        index.warehouse.spark, index.source, "product_changes", pace
    )
    return run_stream(index.table, change_feed, index.apply_changes, pace)
