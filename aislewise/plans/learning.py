"""Feature table and model training jobs.

Models are trained on the data available at ``cutoff``. The default cutoff is far enough before the snapshot
time for predictions to be evaluated against actual outcomes.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.clustering import assign_clusters, compute_cluster_centroids
from aislewise.clock import SNAPSHOT_TIME, days_before
from aislewise.models import buyers, categories, collaborative, event_weights, segments
from aislewise.operators.features import customer_features
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import Source, read_table, read_tables
from aislewise.sources.warehouse import WarehouseTarget, open_warehouse

_ONE_WEEK_AGO = days_before(SNAPSHOT_TIME, 7)
_DEFAULT_HORIZON_CUTOFF = days_before(SNAPSHOT_TIME, buyers.HORIZON_DAYS)


def customer_feature_table(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    weeks: int = 4
) -> DataFrame:
    """Upsert weekly snapshots of each customer's purchase and browsing features up to ``as_of``.

    Existing rows for other feature times are left unchanged.
    """
    feature_times = [days_before(as_of, 7 * week) for week in range(weeks)]
    tables = read_tables(
        spark, source, "customer_profiles", "purchase_history", "clickstream_events"
    )
    feature_table = open_warehouse(spark, warehouse).table(
        "customer_features", key=["feature_time", "customer_id"]
    )
    in_current_run = F.col("feature_time").isin(feature_times)
    orphaned_rows = (
        feature_table.read()
        .filter(in_current_run)
        .join(tables[0], "customer_id", "anti")
        if feature_table.exists()
        else None
    )
    feature_table.upsert(
        customer_features(*tables, feature_times), delete=orphaned_rows
    )
    return feature_table.read().filter(in_current_run)


def fit_event_weights(
    spark: SparkSession, source: Source, *, cutoff: datetime = _ONE_WEEK_AGO
) -> DataFrame:
    """Estimate how strongly each event type predicts a purchase, for comparison with the manually set weights."""
    tables = read_tables(
        spark, source, "clickstream_events", "products", "purchase_history"
    )
    return event_weights.fit_event_weights(
        event_weights.build_browsing_examples(*tables, cutoff)
    )


def churn_model(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: datetime = _DEFAULT_HORIZON_CUTOFF,
    warehouse: WarehouseTarget = None
) -> DataFrame:
    """Fit and save a churn model (no purchase in the next 30 days), and score every buyer."""
    checkouts = _read_checkouts(spark, source)
    model = buyers.fit_churn(
        materialize(buyers.build_training_history(checkouts, cutoff))
    )
    open_warehouse(spark, warehouse).save_model("churn", model)
    scored = buyers.predict_churn(model, buyers.build_buyer_history(checkouts, cutoff))
    return scored.select("customer_id", "churn_probability", "churned")


def spend_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: datetime = _DEFAULT_HORIZON_CUTOFF,
    warehouse: WarehouseTarget = None
) -> DataFrame:
    """Fit and save a model that predicts spend over the next 30 days, and score every buyer."""
    checkouts = _read_checkouts(spark, source)
    model = buyers.fit_spend(
        materialize(buyers.build_training_history(checkouts, cutoff))
    )
    open_warehouse(spark, warehouse).save_model("spend", model)
    scored = buyers.predict_spend(model, buyers.build_buyer_history(checkouts, cutoff))
    return scored.select(
        "customer_id", "predicted_spend", "previous_spend", "actual_spend"
    )


def collaborative_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: datetime = _ONE_WEEK_AGO,
    warehouse: WarehouseTarget = None
) -> DataFrame:
    """Recommend and store five unseen products per customer using collaborative filtering on browsing history."""
    interactions = collaborative.seen_products(
        *read_tables(spark, source, "clickstream_events", "products"), cutoff
    )
    recommendations = collaborative.recommend_unseen(interactions)
    return open_warehouse(spark, warehouse).replace(
        "collaborative_recommendations", recommendations
    )


def shopper_segments(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: WarehouseTarget = None,
    k: int = 8
) -> DataFrame:
    """Cluster customers by their share of browsing in each category, and store the segment centroids."""
    category_shares = materialize(
        segments.compute_category_shares(
            read_table(spark, source, "clickstream_events")
        )
    )
    segmented = assign_clusters(category_shares, k, "segment")
    centroid_shares = F.map_from_arrays(F.lit(list(segments.MIX_CATEGORIES)), "center")
    centroids = compute_cluster_centroids(segmented, "segment").withColumn(
        "center", centroid_shares
    )
    open_warehouse(spark, warehouse).replace("shopper_segment_centers", centroids)
    return segmented.drop("vector")


def fill_product_categories(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: datetime = _DEFAULT_HORIZON_CUTOFF,
    warehouse: WarehouseTarget = None
) -> DataFrame:
    """Fit and save a category classifier, and label new products and those without a valid category."""
    products = read_table(spark, source, "products")
    model = categories.fit_categories(products.filter(categories.is_labeled(cutoff)))
    open_warehouse(spark, warehouse).save_model("product_categories", model)
    predictions = categories.predict_categories(
        model, products.filter(~categories.is_labeled(cutoff))
    )
    return predictions.select("product_id", "category", "predicted_category")


def _read_checkouts(spark: SparkSession, source: Source) -> DataFrame:
    return materialize(
        buyers.customer_checkouts(
            *read_tables(spark, source, "purchase_history", "customer_profiles")
        )
    )
