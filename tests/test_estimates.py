"""Test sketch-based and iterative results against exact values."""

import numpy as np
import pytest

from aislewise.plans import journeys, marketing, profiles, quality
from tests.support import SQL, query, collect_sorted_rows, sample_tables_path


@pytest.fixture(scope="module")
def source() -> str:
    return sample_tables_path("sf0.1")


def assert_is_quantile(
    estimate: float, values: np.ndarray, quantile: float, rank_error: float
) -> None:
    assert estimate in values
    assert (
        np.mean(values <= estimate) >= quantile - rank_error
        and np.mean(values < estimate) <= quantile + rank_error
    )


def test_approx_audience_reach_is_within_five_percent(spark, source):
    expected = sorted(
        query(source, SQL["exact_audience_reach"]).itertuples(index=False, name=None)
    )
    estimates = collect_sorted_rows(marketing.approx_audience_reach(spark, source))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    assert all(
        abs(actual_row[3] - expected_row[3]) <= max(2, 0.05 * expected_row[3])
        for actual_row, expected_row in zip(estimates, expected)
    )


def test_spend_quantiles_are_within_a_tenth_of_a_percentile(spark, source):
    buyers_pdf = query(source, SQL["spend_by_buyer"]).fillna({"loyalty_tier": "none"})
    estimates = collect_sorted_rows(
        marketing.approx_spend_quantiles(spark, source).fillna("none")
    )
    assert len(estimates) == 4 * buyers_pdf.loyalty_tier.nunique()
    for tier, percentile, count, spend in estimates:
        lifetime_values = buyers_pdf.lifetime_value[
            buyers_pdf.loyalty_tier == tier
        ].to_numpy()
        assert count == len(lifetime_values)
        assert_is_quantile(spend, lifetime_values, percentile / 100, 0.001)


def test_ingest_freshness_has_exact_counts_and_delay_quantiles_within_tolerance(
    spark, source
):
    delays_by_date = {
        landed_date: rows.delay.to_numpy()
        for landed_date, rows in query(source, SQL["landing_delays"]).groupby(
            "landed_date"
        )
    }
    report = collect_sorted_rows(quality.ingest_freshness(spark, source))
    assert [row[0] for row in report] == sorted(delays_by_date)
    for (
        landed_date,
        event_count,
        fresh_count,
        future_count,
        p50_delay,
        p95_delay,
    ) in report:
        delays = delays_by_date[landed_date]
        assert (event_count, fresh_count, future_count) == (
            len(delays),
            np.sum((delays >= 0) & (delays <= 60)),
            np.sum(delays < 0),
        )
        assert_is_quantile(p50_delay, delays, 0.5, 0.005)
        assert_is_quantile(p95_delay, delays, 0.95, 0.005)


def test_high_value_threshold_is_within_a_tenth_of_a_percentile(spark, source):
    profiles_pdf = (
        profiles.govern_customer_profiles(spark, source)
        .dropna(subset="ltv_score")
        .toPandas()
    )
    threshold = profiles_pdf.ltv_score[profiles_pdf.is_high_value].min()
    assert (profiles_pdf.is_high_value == (profiles_pdf.ltv_score >= threshold)).all()
    assert_is_quantile(threshold, profiles_pdf.ltv_score.to_numpy(), 0.9, 0.001)


def test_product_pagerank_matches_twenty_dense_power_iterations(spark):
    source = sample_tables_path("sf0.01")
    ranks = dict(collect_sorted_rows(journeys.product_browse_rank(spark, source)))
    product_index = {product_id: i for i, product_id in enumerate(ranks)}
    assert len(product_index) == len(query(source, "FROM products"))
    adjacency = np.zeros((len(product_index), len(product_index)))
    for node, target, weight in query(source, SQL["browse_links"]).itertuples(
        index=False
    ):
        adjacency[product_index[node], product_index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(len(product_index), 1 / len(product_index))
    for _ in range(20):
        expected = 0.15 / len(product_index) + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    assert list(ranks.values()) == pytest.approx(expected, rel=1e-9)
