"""Session-based product suggestions derived from product interactions."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup
from aislewise.functions.scoring import DEFAULT_SCORING, ScoringConfig
from aislewise.functions.times import utc_date, utc_midnight
from aislewise.functions.vectors import is_nonzero, l2_normalize
from aislewise.operators.events import filled
from aislewise.operators.retrieval import TOP_PRODUCTS, ProductIndex
from aislewise.sources.scratch import materialize


def aggregate_daily_interactions(
    events: DataFrame, since: datetime, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Count the events after ``since`` and sum their weights by session, product and UTC day."""
    product_events = filled(events, "session_id", "product_id").filter(
        F.col("event_time") > since
    )
    return product_events.groupBy(
        "session_id", "product_id", utc_midnight(utc_date("event_time")).alias("day")
    ).agg(F.sum(scoring.weight()).alias("weight"), F.count("*").alias("events"))


def suggest_unseen_products(
    interactions: DataFrame, index: ProductIndex, reach: float, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the ``k`` unseen products nearest to the weighted sum of each session's product vectors.

    Products missing from the index are ignored. Sessions that sum to a zero vector get no suggestions.
    """
    with_vectors = lookup(
        interactions, index.rows.select("product_id", "vector"), "product_id", "inner"
    )
    weighted_sum = Summarizer.sum(
        array_to_vector("vector"), F.col("weight").cast("double")
    )
    sessions = with_vectors.groupBy(F.col("session_id").alias("query_id")).agg(
        vector_to_array(weighted_sum).alias("vector"),
        F.collect_set("product_id").alias("excluded"),
        F.sum("events").alias("event_count"),
    )
    sessions = (
        materialize(sessions)
        .filter(is_nonzero("vector"))
        .withColumn("vector", l2_normalize(F.col("vector")))
    )
    matches = index.nearest(sessions, k, reach).join(
        sessions.select("query_id", "event_count"), "query_id"
    )
    return matches.select(
        F.col("query_id").alias("session_id"),
        "rank",
        "product_id",
        "score",
        "event_count",
    )
