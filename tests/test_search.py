"""Tests comparing approximate nearest neighbor search jobs with exact brute-force results."""

import pytest

from aislewise.plans.search import approx_product_neighbors, search_term_matches
from aislewise.streaming.search import stream_session_recommendations
from tests.support import SQL, query, sample_tables_path


@pytest.mark.parametrize(
    ("job", "statement", "asker"),
    [
        (search_term_matches, "exact_search_term_matches", "customer_id"),
        (approx_product_neighbors, "exact_product_neighbors", "product_id"),
        (stream_session_recommendations, "exact_session_recommendations", "session_id"),
    ],
)
def test_approximate_search_has_high_recall_at_5(spark, job, statement, asker):
    source = sample_tables_path("sf0.01")
    approx_results = job(spark, source).toPandas()
    exact_scores = query(source, SQL[statement]).groupby(asker).score
    assert (
        approx_results.groupby(asker).size().to_dict() == exact_scores.size().to_dict()
    )
    assert (
        approx_results.score >= approx_results[asker].map(exact_scores.min()) - 1e-6
    ).mean() >= 0.95
