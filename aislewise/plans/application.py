"""Multi-stage pipelines in which each stage reads upstream outputs from a shared warehouse."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.clock import SNAPSHOT_TIME
from aislewise.operators import cohorts, customers, intent, quality
from aislewise.plans.interests import INTERESTS_TABLE, SILVER_TABLE
from aislewise.plans.loading import foundation_setup
from aislewise.plans.portal import store_snapshot
from aislewise.plans.profiles import (
    PROFILES_TABLE,
    READER_ROLES,
    read_as,
    store_governed,
)
from aislewise.plans.recommendations import RECOMMENDATIONS_TABLE, Recommender
from aislewise.plans.search import StoredIndex
from aislewise.plans.state_store import OFFERS_TABLE, merge_recommended, offer_table
from aislewise.schemas import CLUSTER_KEYS, TABLE_SCHEMAS
from aislewise.session import run_concurrently
from aislewise.sources.tables import read_table
from aislewise.sources.warehouse import WarehouseTarget, Warehouse, open_warehouse
from aislewise.streaming.intent import refresh_current_interests


def landing_to_portal(
    spark: SparkSession,
    landing: str,
    *,
    word_vectors: str,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
) -> DataFrame:
    """Load CSV files, build interests, index, recommendations and offers, and return each customer's portal overview.

    Afterwards the warehouse can serve as the sole source for other jobs. Products and profiles are deduplicated
    by id; rows with a missing id or conflicting values for an id are written to ``<table>_conflicts``. The job is
    idempotent, including after an interrupted run.
    """
    warehouse = open_warehouse(spark, warehouse)
    foundation_setup(
        spark, landing, as_of=as_of, warehouse=warehouse, word_vectors=word_vectors
    )
    _, profiles, _ = run_concurrently(
        spark,
        partial(_store_unique_key_rows, warehouse, "products"),
        partial(_store_unique_key_rows, warehouse, PROFILES_TABLE),
        partial(
            offer_table(warehouse).read_or_seed,
            lambda: spark.createDataFrame([], TABLE_SCHEMAS[OFFERS_TABLE]),
        ),
    )
    interests, index = run_concurrently(
        spark,
        partial(
            refresh_current_interests,
            spark,
            warehouse,
            as_of=as_of,
            warehouse=warehouse,
            landing=landing,
        ),
        StoredIndex.open(spark, warehouse, warehouse).rebuild,
    )
    recommendations = warehouse.replace(
        RECOMMENDATIONS_TABLE, Recommender(interests, index).recommend(profiles)
    )
    merge_recommended(
        warehouse, recommendations.join(interests, "customer_id", "semi"), as_of
    )
    snapshot = store_snapshot(warehouse, warehouse, interests, recommendations, as_of)
    events = warehouse.read("clickstream_events")
    offers = warehouse.read(OFFERS_TABLE)
    return customers.build_portal_overview(
        snapshot, interests, events, recommendations, offers, as_of
    )


def publish_marketing_space(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
) -> DataFrame:
    """Publish profiles, purchases, events, silver and interests for SQL users, and return the marketing cohorts."""
    warehouse = open_warehouse(spark, warehouse)

    def publish_copy(name: str) -> None:
        warehouse.replace_published(
            name, read_table(spark, source, name), CLUSTER_KEYS[name]
        )

    run_concurrently(
        spark,
        partial(store_governed, warehouse, read_table(spark, source, PROFILES_TABLE)),
        partial(publish_copy, "purchase_history"),
        partial(publish_copy, "clickstream_events"),
        partial(
            refresh_current_interests, spark, source, as_of=as_of, warehouse=warehouse
        ),
    )
    return build_marketing_cohorts(warehouse, as_of)


def build_marketing_cohorts(
    warehouse: Warehouse, as_of: datetime, roles: Sequence[str] = READER_ROLES
) -> DataFrame:
    """Return at-risk customers and lapsed top browsers as visible to each role. Reads only published tables."""
    purchases, events, silver, interests = (
        warehouse.spark.table(f"{warehouse.namespace}.{name}")
        for name in (
            "purchase_history",
            "clickstream_events",
            SILVER_TABLE,
            INTERESTS_TABLE,
        )
    )
    recent_silver = intent.filter_recent_partitions(silver, as_of)
    return union_all(
        cohorts.build_churn_watch_list(
            read_as(warehouse, role), purchases, events, recent_silver, interests, as_of
        ).select(F.lit(role).alias("reader_role"), "*")
        for role in roles
    )


def _store_unique_key_rows(warehouse: Warehouse, name: str) -> DataFrame:
    valid_rows, conflicts = quality.split_by_key_uniqueness(
        warehouse.read(name), quality.PRIMARY_KEYS[name]
    )
    warehouse.replace(f"{name}_conflicts", conflicts)
    return warehouse.replace(name, valid_rows, CLUSTER_KEYS[name])
