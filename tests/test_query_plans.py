"""Tests for physical plan properties that only matter at scale, and for report sort order."""

import re
from collections import Counter

import pytest

from aislewise.operators.journeys import get_browsing_history
from aislewise.plans import interests, journeys, marketing, portal
from tests.support import NO_BROADCAST, physical_plan, sample_tables_path, settings


@pytest.fixture(scope="module")
def source() -> str:
    return sample_tables_path("sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        marketing.lapsed_top_browsers,
        marketing.churn_risk,
        marketing.approx_audience_reach,
        marketing.category_trend_by_tier,
        interests.top_interests,
        interests.trending_products,
        interests.interest_backtest,
        journeys.abandoned_carts,
    ],
)
def test_event_scan_pushes_down_time_filter_and_prunes_columns_with_broadcast_disabled(
    spark, source, job
):
    with settings(spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(job(spark, source))
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "clickstream_events" in line
    )
    assert re.search(r"PushedFilters: .*GreaterThan(OrEqual)?\(event_time", scan)
    assert "referrer" not in scan
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize(
    "job",
    [
        portal.browsing_history,
        portal.last_purchases,
        marketing.top_spenders_by_tier,
        interests.top_interests,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, source, job):
    assert re.search(r"WindowGroupLimit .*Partial", physical_plan(job(spark, source)))


@pytest.mark.parametrize("job", [portal.browsing_history, portal.purchase_summary])
def test_customer_filter_is_pushed_down_to_scan(spark, source, job):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        customer_df = job(spark, source, customer_id="CUST-00001")
        assert "EqualTo(customer_id,CUST-00001)" in physical_plan(customer_df)
    assert {row.customer_id for row in customer_df.collect()} == {"CUST-00001"}


def test_null_product_ids_do_not_cause_partition_skew(spark):
    events = spark.range(8_000).selectExpr(
        "string(id) AS event_id",
        "string(id % 2000) AS customer_id",
        "if(id < 4000, NULL, string(id)) AS product_id",
        *(f"timestamp_seconds(id) AS {name}" for name in ("event_time", "landed_at")),
        *(f"'own' AS {name}" for name in ("event_type", "category", "search_term")),
    )
    products = spark.range(6_000).selectExpr(
        "string(id) AS product_id", "'Jeans' AS name", "'Denim' AS category"
    )
    with settings(
        spark,
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        rows = (
            get_browsing_history(events, products)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    product_counts = Counter((row.product_name, row.category) for row in rows)
    assert product_counts == {("Jeans", "Denim"): 2_000, (None, "own"): 6_000}
    assert max(Counter(row.task for row in rows).values()) < 2_000


def test_reports_are_sorted(spark, source):
    scores = [
        row.ltv_score for row in marketing.lapsed_top_browsers(spark, source).collect()
    ]
    assert len(scores) > 1 and scores == sorted(scores, reverse=True)
    breakdown = marketing.tier_category_breakdown(spark, source).collect()
    sort_keys = [(row.loyalty_tier or "", -row.event_count) for row in breakdown]
    assert sort_keys == sorted(sort_keys)
