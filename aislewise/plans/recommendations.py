"""Batch recommendation jobs and shopping assistant log processing."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.algorithms.sizing import get_shuffle_partitions
from aislewise.clock import SNAPSHOT_TIME
from aislewise.operators import (
    assistant_log,
    intent,
    recommendations,
    retrieval,
    stylist,
)
from aislewise.operators.embedding import Embedder
from aislewise.operators.events import filter_identified
from aislewise.operators.generation import TextGenerator
from aislewise.operators.retrieval import TOP_PRODUCTS, ProductIndex
from aislewise.operators.spending import get_latest_purchases
from aislewise.plans.interests import current_interests
from aislewise.plans.search import StoredIndex
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import Source, read_table, read_tables
from aislewise.sources.warehouse import WarehouseTarget, Warehouse, open_warehouse

RECOMMENDATIONS_TABLE = "customer_recommendations"


@dataclass(frozen=True)
class Recommender:
    """Generates recommendations from the stored customer interests and product index."""

    interests: DataFrame
    index: ProductIndex

    @classmethod
    def refresh(
        cls,
        spark: SparkSession,
        source: Source,
        as_of: datetime,
        warehouse: Warehouse,
        embedder: Embedder | None = None,
    ) -> Recommender:
        """Recompute customer interests and sync the index with the catalog, including ingested product changes."""
        interests, index = run_concurrently(
            spark,
            lambda: current_interests(spark, source, as_of=as_of, warehouse=warehouse),
            StoredIndex.open(spark, source, warehouse, embedder).refresh,
        )
        return cls(interests, index)

    def recommend(
        self,
        customers: DataFrame,
        generator: TextGenerator | None = None,
        k: int = TOP_PRODUCTS,
    ) -> DataFrame:
        """Return one row per customer with the query text and recommended products. ``customers`` must be distinct."""
        return recommendations.recommend(
            customers, self.interests, self.index, generator, k
        )


def interest_queries(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the catalog search query for each customer."""
    profiles, events, products = read_tables(
        spark, source, "customer_profiles", "clickstream_events", "products"
    )
    return recommendations.build_interest_queries(
        profiles, intent.compute_interests_from_events(events, products, as_of)
    )


def recommend_all_customers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
    generator: TextGenerator | None = None,
) -> DataFrame:
    """Write a five-product recommendation document for every customer, and return one row per recommendation."""
    warehouse = open_warehouse(spark, warehouse)
    recommender = Recommender.refresh(spark, source, as_of, warehouse, embedder)
    customer_recommendations = recommender.recommend(
        read_table(spark, source, "customer_profiles"), generator
    )
    return retrieval.explode_products(
        warehouse.replace(RECOMMENDATIONS_TABLE, customer_recommendations)
    )


def recommendation_context(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Build each customer's LLM prompt from their interests, recent purchases and candidate products."""
    warehouse = open_warehouse(spark, warehouse)
    return stylist.describe_context(
        _build_context(spark, source, as_of, warehouse, embedder, TOP_PRODUCTS)
    )


def generate_recommendation_reasons(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
    generator: TextGenerator = stylist.RULE_BASED_STYLIST,
    candidates: int = TOP_PRODUCTS,
) -> DataFrame:
    """Use an LLM to select five of each customer's candidate products and explain the choices.

    Raw responses are persisted before parsing, so inference runs only once and its output can be audited.
    """
    warehouse = open_warehouse(spark, warehouse)
    context = _build_context(spark, source, as_of, warehouse, embedder, candidates)
    # Inference is expensive relative to row size, so repartition to use all cores even for small inputs.
    repartitioned = context.repartition(get_shuffle_partitions(context), "customer_id")
    return stylist.parse_stylist_answers(
        warehouse.replace(
            "stylist_answers",
            stylist.generate_stylist_answers(repartitioned, generator),
        )
    )


def answer_assistant_requests(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
    generator: TextGenerator | None = None,
) -> DataFrame:
    """Write a response with five recommended products for every logged request."""
    warehouse = open_warehouse(spark, warehouse)
    requests, recommender = run_concurrently(
        spark,
        lambda: materialize(
            assistant_log.parse_requests(read_table(spark, source, "assistant_calls"))
        ),
        lambda: Recommender.refresh(spark, source, as_of, warehouse, embedder),
    )
    customer_recommendations = recommender.recommend(
        filter_identified(requests).select("customer_id").distinct(), generator
    )
    return warehouse.replace(
        "assistant_responses",
        assistant_log.build_responses(requests, customer_recommendations),
    )


def parse_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the assistant's logged responses into one row per recommended product."""
    return assistant_log.parse_recommendations(
        read_table(spark, source, "assistant_calls")
    )


def audit_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Check each logged response for hallucinated products, incorrect names or prices, and a wrong product count."""
    return assistant_log.audit_recommendations(
        *read_tables(spark, source, "assistant_calls", "products")
    )


def _build_context(
    spark: SparkSession,
    source: Source,
    as_of: datetime,
    warehouse: Warehouse,
    embedder: Embedder | None,
    k: int,
) -> DataFrame:
    profiles, purchases, products = read_tables(
        spark, source, "customer_profiles", "purchase_history", "products"
    )
    recommender = Recommender.refresh(spark, source, as_of, warehouse, embedder)
    candidates = recommender.recommend(profiles, k=k)
    return stylist.with_context(
        candidates, recommender.interests, get_latest_purchases(purchases, products)
    )
