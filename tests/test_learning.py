"""Tests comparing fitted models with simple baselines on held-out outcomes."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.sql import functions as F

from aislewise.models import buyers, categories, collaborative
from aislewise.plans import learning, search
from aislewise.schemas import CATEGORIES, EVENT_TYPES
from aislewise.sources.tables import read_tables
from tests.support import (
    SQL,
    ago,
    write_source_file,
    write_catalog,
    event,
    make_df,
    query,
    collect_sorted_rows,
    sample_tables_path,
)


@pytest.fixture(scope="module")
def source() -> str:
    return sample_tables_path("sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_good_clusters(
    vectors: np.ndarray, clusters: pd.Series, baseline: pd.Series
) -> np.ndarray:
    """Assert that clusters converged with lower inertia than the baseline; return squared distances to centroids."""

    def compute_squared_distances(
        assignments: pd.Series,
    ) -> tuple[np.ndarray, np.ndarray]:
        codes, labels = pd.factorize(assignments)
        centroids = np.array(
            [vectors[codes == code].mean(axis=0) for code in range(len(labels))]
        )
        squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[np.arange(len(vectors)), codes], squared_distances.min(
            axis=1
        )

    assigned_distances, nearest_distances = compute_squared_distances(clusters)
    assert np.mean(assigned_distances <= nearest_distances) >= 0.95
    assert (
        assigned_distances.sum() <= 0.9 * compute_squared_distances(baseline)[0].sum()
    )
    assert (
        clusters.groupby([vector.tobytes() for vector in vectors]).nunique().max() == 1
    )
    return assigned_distances


def test_churn_model_beats_base_rate_and_matches_recency_auc(spark, source, warehouse):
    scored = (
        learning.churn_model(spark, source, warehouse=warehouse)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    ground_truth = query(
        source,
        """
        SELECT customer_id, -max(day) FILTER (day <= 0) AS idle, count(*) FILTER (day > 0 AND day <= 30) = 0 AS churned
        FROM (SELECT *, epoch(purchase_date - TIMESTAMPTZ '2024-01-01 12:00:00Z') / 86400 AS day FROM purchase_history)
        SEMI JOIN customer_profiles USING (customer_id)
        GROUP BY customer_id HAVING idle IS NOT NULL ORDER BY customer_id
        """,
    ).set_index("customer_id")
    assert (
        scored.churned.equals(ground_truth.churned)
        and scored.churn_probability.between(0, 1).all()
    )
    recency_auc = area_under_curve(ground_truth.idle, ground_truth.churned)
    assert (
        area_under_curve(scored.churn_probability, ground_truth.churned)
        >= recency_auc - 0.01
    )
    assert (
        (scored.churn_probability - ground_truth.churned) ** 2
    ).mean() < ground_truth.churned.var(ddof=0)
    assert (
        LogisticRegressionModel.load(warehouse.model_folder("churn")).numFeatures == 4
    )


def test_spend_forecast_has_plausible_total_and_beats_previous_spend_on_top_decile(
    spark, source
):
    scored = (
        learning.spend_forecast(spark, source).toPandas().sort_values("customer_id")
    )

    def sum_top_decile_spend(rank_column: str) -> float:
        return scored.nlargest(len(scored) // 10, rank_column).actual_spend.sum()

    assert (scored.predicted_spend >= 0).all()
    assert 0.6 <= scored.predicted_spend.sum() / scored.actual_spend.sum() <= 1.5
    assert sum_top_decile_spend("predicted_spend") > sum_top_decile_spend(
        "previous_spend"
    )


def test_data_after_cutoff_does_not_leak_into_predictions(spark):
    cutoff = ago(days=30)
    purchases, profiles = read_tables(
        spark, sample_tables_path("sf0.001"), "purchase_history", "customer_profiles"
    )

    def fit_and_predict(input_purchases):
        checkouts = buyers.customer_checkouts(input_purchases, profiles)
        model = buyers.fit_spend(buyers.build_training_history(checkouts, cutoff))
        scored = buyers.predict_spend(
            model, buyers.build_buyer_history(checkouts, cutoff)
        )
        return dict(collect_sorted_rows(scored, "customer_id", "predicted_spend"))

    assert fit_and_predict(purchases) == pytest.approx(
        fit_and_predict(purchases.where(F.col("purchase_date") <= cutoff))
    )


def test_event_weights_match_newton_method_optimum(spark):
    source = sample_tables_path("sf0.01")
    feature_exprs = (
        f"ln(1 + sum(if(event_type = '{event_type}', pow(0.5, age / 172800), 0))) AS {event_type}"
        for event_type in EVENT_TYPES
    )
    examples = query(
        source,
        f"""
        WITH events AS (
            SELECT *, epoch(TIMESTAMPTZ '2024-01-24 12:00:00+00') - epoch(event_time) AS age
            FROM ({SQL["enriched_events"]})
        ), bought AS (
            SELECT DISTINCT customer_id, category, 1 AS label FROM purchase_history JOIN products USING (product_id)
            WHERE purchase_date > '2024-01-24 12:00:00+00' AND purchase_date <= '2024-01-31 12:00:00+00'
        )
        SELECT {", ".join(feature_exprs)}, 1 AS intercept, coalesce(max(label), 0) AS label
        FROM events LEFT JOIN bought USING (customer_id, category)
        WHERE age >= 0 AND age < 7 * 86400 AND customer_id IS NOT NULL AND category IS NOT NULL
        GROUP BY customer_id, category
        """,
    )
    labels = examples.pop("label").to_numpy()
    features = examples.to_numpy(float)
    l2_penalty = np.diag([0.001] * 5 + [0])
    weights = np.zeros(6)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * probs * (1 - probs) @ features / len(labels) + l2_penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) / len(labels) + l2_penalty @ weights
        )

    fitted = collect_sorted_rows(learning.fit_event_weights(spark, source))
    assert {term: value for term, value, _ in fitted} == pytest.approx(
        dict(zip(examples.columns, weights)), abs=0.001
    )
    assert {count for *_, count in fitted} == {len(labels)}


def test_collaborative_filtering_returns_five_unseen_products_and_beats_popularity(
    spark, source
):
    views = query(
        source,
        """
        SELECT DISTINCT customer_id, product_id, event_time > '2024-01-24 12:00:00+00' AS later
        FROM clickstream_events SEMI JOIN products USING (product_id)
        WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
        """,
    )
    seen, held_out = (
        split.groupby("customer_id").product_id.agg(set).to_dict()
        for _, split in views.groupby("later")
    )
    viewer_counts = Counter(views.product_id[~views.later])
    popularity_ranking = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    recommended = learning.collaborative_recommendations(spark, source).toPandas()
    recs_by_customer = recommended.groupby("customer_id").product_id.agg(set).to_dict()

    assert recs_by_customer.keys() == seen.keys() and len(recommended) == 5 * len(seen)
    assert all(
        len(recs_by_customer[customer] - seen[customer]) == 5 for customer in seen
    )
    eval_customers = seen.keys() & held_out.keys()
    baseline = {
        c: [
            product
            for product in popularity_ranking[: len(seen[c]) + 5]
            if product not in seen[c]
        ][:5]
        for c in eval_customers
    }
    assert sum(
        bool(held_out[c] & recs_by_customer[c]) for c in eval_customers
    ) > 1.2 * sum(bool(held_out[c] & {*baseline[c]}) for c in eval_customers)


def test_recommends_remaining_products_when_customer_has_seen_nearly_all(spark):
    products = make_df(spark, "products", *({"product_id": f"p{n}"} for n in range(30)))
    kiosk_events = [event(customer_id="kiosk", product_id=f"p{n}") for n in range(27)]
    other_events = [event(product_id="p27"), event(customer_id="d", product_id="p28")]
    events = make_df(spark, "clickstream_events", *kiosk_events, *other_events)
    recommended = collaborative.recommend_unseen(
        collaborative.seen_products(events, products, ago(days=0))
    )
    ranks, product_ids = zip(
        *collect_sorted_rows(
            recommended.where("customer_id = 'kiosk'"), "rank", "product_id"
        )
    )
    assert ranks == (1, 2) and set(product_ids) == {"p27", "p28"}


def test_category_model_is_accurate_on_new_products_and_works_after_reload(
    spark, source, warehouse
):
    predictions = learning.fill_product_categories(
        spark, source, warehouse=warehouse
    ).toPandas()
    labeled = predictions[predictions.category.isin(CATEGORIES)]
    assert predictions.predicted_category.isin(CATEGORIES).all()
    assert (
        len(labeled) > 100
        and (labeled.category == labeled.predicted_category).mean() >= 0.8
    )
    model = NaiveBayesModel.load(warehouse.model_folder("product_categories"))
    boots = make_df(
        spark,
        "products",
        {"product_id": "p", "description": "Leather boots, new to our footwear range"},
    )
    assert collect_sorted_rows(
        categories.predict_categories(model, boots), "predicted_category"
    ) == [("Footwear",)]


def test_category_model_handles_catalog_with_subset_of_categories(spark):
    products = make_df(
        spark,
        "products",
        {"product_id": "1", "category": "Outerwear", "description": "warm coat"},
        {"product_id": "2", "category": "Footwear", "description": "warm boots"},
    )
    predictions = categories.predict_categories(
        categories.fit_categories(products), products
    )
    assert collect_sorted_rows(
        predictions, "product_id", "predicted_category"
    ) == collect_sorted_rows(products, "product_id", "category")


def test_segments_have_lower_inertia_than_top_category_baseline(
    spark, source, warehouse
):
    segments = (
        learning.shopper_segments(spark, source, warehouse=warehouse)
        .toPandas()
        .sort_values("customer_id")
    )
    events = query(
        source,
        f"SELECT customer_id, category FROM clickstream_events WHERE category IN {CATEGORIES}",
    )
    counts = events.groupby(["customer_id", "category"]).size().unstack(fill_value=0)
    assert list(segments.customer_id) == list(counts.index) and list(
        segments.event_count
    ) == list(counts.sum(axis=1))
    assert list(segments.top_category) == list(counts.idxmax(axis=1))
    assert_good_clusters(
        counts.div(counts.sum(axis=1), axis=0).to_numpy(),
        segments.segment,
        segments.top_category,
    )
    assert collect_sorted_rows(
        warehouse.read("shopper_segment_centers"), "segment"
    ) == [(segment_id,) for segment_id in range(8)]


def test_index_cells_have_lower_inertia_than_category_baseline(
    spark, source, warehouse
):
    cells = (
        search.product_index_cells(spark, source, warehouse=warehouse)
        .toPandas()
        .sort_values("product_id")
    )
    products = query(
        source,
        f"""
        WITH texts(text) AS (SELECT description FROM products)
        SELECT product_id, if(category IN {CATEGORIES}, category, 'other') AS category, vector
        FROM ({SQL["text_vectors"]}) JOIN products ON text = description ORDER BY product_id
        """,
    )
    assert list(cells.product_id) == list(products.product_id) and set(
        cells.cell
    ) == set(range(16))
    vectors = np.array([vector / np.linalg.norm(vector) for vector in products.vector])
    assert list(cells.distance) == pytest.approx(
        assert_good_clusters(vectors, cells.cell, products.category)
    )
    assert warehouse.read("product_index_centers").count() == 16


def test_feature_table_rerun_overwrites_only_recomputed_snapshots(
    spark, tmp_path, warehouse
):
    for folder, customer_ids in (("first", ["c", "gone"]), ("second", ["c"])):
        write_source_file(
            tmp_path / folder,
            "customer_profiles",
            *({"customer_id": customer_id} for customer_id in customer_ids),
        )
        write_source_file(tmp_path / folder, "purchase_history")
        write_source_file(
            tmp_path / folder, "clickstream_events", *[event()] * (folder == "second")
        )
    learning.customer_feature_table(
        spark, str(tmp_path / "first"), warehouse=warehouse, weeks=2
    )
    learning.customer_feature_table(
        spark, str(tmp_path / "second"), warehouse=warehouse, weeks=1
    )
    assert collect_sorted_rows(
        warehouse.read("customer_features"), "feature_time", "customer_id", "events_30d"
    ) == [
        (ago(days=7), "c", 0),
        (ago(days=7), "gone", 0),
        (ago(days=0), "c", 1),
    ]


def test_models_return_defaults_with_insufficient_training_data(spark, tmp_path):
    write_catalog(tmp_path)
    write_source_file(tmp_path, "customer_profiles", {"customer_id": "c"})
    write_source_file(tmp_path, "clickstream_events", event(event_time=ago(days=8)))
    purchase = {
        "transaction_id": "t",
        "customer_id": "c",
        "purchase_date": ago(days=31),
        "total_amount": 5.0,
    }
    write_source_file(tmp_path, "purchase_history", purchase, purchase)
    source = str(tmp_path)
    assert collect_sorted_rows(learning.churn_model(spark, source)) == [
        ("c", 0.5, True)
    ]
    assert collect_sorted_rows(learning.spend_forecast(spark, source)) == [
        ("c", 5, 5, 0)
    ]
    assert (
        collect_sorted_rows(
            learning.fit_event_weights(spark, source), "coefficient", "examples"
        )
        == [(None, 1)] * 6
    )
    assert (
        collect_sorted_rows(
            learning.fill_product_categories(spark, source), "predicted_category"
        )
        == [(None,)] * 2
    )
    assert collect_sorted_rows(learning.shopper_segments(spark, source)) == [
        ("c", 1, "Denim", 0)
    ]
