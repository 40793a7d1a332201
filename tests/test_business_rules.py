"""Test business rule edge cases on small inputs with hand-computed results. All customer data is synthetic."""

from datetime import date

import pytest

from aislewise.clock import SNAPSHOT_TIME
from aislewise.operators import (
    activity,
    cohorts,
    intent,
    intent_history,
    journeys,
    profiles,
    spending,
)
from tests.support import ago, event, make_df, collect_sorted_rows, sale

LAPSED_PURCHASE_DATE = date(2023, 12, 31)


@pytest.fixture
def events(spark):
    return lambda *rows: make_df(spark, "clickstream_events", *rows)


@pytest.fixture
def customers(spark):
    def make_customers(
        *scores: float | None, last_purchase_date: date | None = LAPSED_PURCHASE_DATE
    ):
        rows = (
            {
                "customer_id": f"c{i}",
                "ltv_score": score,
                "last_purchase_date": last_purchase_date,
            }
            for i, score in enumerate(scores)
        )
        return make_df(spark, "customer_profiles", *rows)

    return make_customers


@pytest.fixture
def catalog(spark):
    jeans = {"product_id": "jeans", "name": "Jeans", "category": "Denim", "price": 50.0}
    return make_df(spark, "products", jeans, {"product_id": "loose", "name": "Loose"})


def test_top_decile_uses_all_customers_and_ranks_null_scores_lowest(customers, events):
    customers_df = customers(*[None] * 5, 1, 2, 3, 4, 5, 6)
    events_df = events(*(event(customer_id=f"c{i}") for i in [*range(11), 10]))
    assert collect_sorted_rows(
        cohorts.lapsed_top_browsers(customers_df, events_df, SNAPSHOT_TIME), "ltv_score"
    ) == [(5,), (6,)]
    tied_customers_df = customers(*[1] * 8, 9, 9, 9)
    assert cohorts.lapsed_top_browsers(
        tied_customers_df, events_df, SNAPSHOT_TIME
    ).isEmpty()


def test_category_visitors_require_exact_category_match_within_thirty_days(events):
    events_df = events(
        event(customer_id="just in", event_time=ago(days=30, microseconds=-1)),
        event(customer_id="future", event_time=ago(days=-3)),
        event(customer_id="just out", event_time=ago(days=30)),
        event(customer_id="no time", event_time=None),
        event(customer_id="misspelt", category="Denim "),
    )
    assert collect_sorted_rows(
        cohorts.get_category_visitors(events_df, SNAPSHOT_TIME)
    ) == [("future",), ("just in",)]


@pytest.mark.parametrize(
    ("last_purchase", "at_risk"),
    [(LAPSED_PURCHASE_DATE, [(70.01,)]), (date(2024, 1, 1), []), (None, [])],
)
def test_churn_risk_requires_score_above_seventy_and_lapsed_purchase_date(
    customers, events, last_purchase, at_risk
):
    customers_df = customers(70, 70.01, last_purchase_date=last_purchase)
    events_df = events(event(customer_id="c0"), event(customer_id="c1"))
    assert (
        collect_sorted_rows(
            cohorts.churn_risk(customers_df, events_df, SNAPSHOT_TIME), "ltv_score"
        )
        == at_risk
    )


def test_interest_lookback_starts_at_midnight_but_activity_lookback_is_exactly_seven_days(
    events, catalog
):
    events_df = events(
        event(category="at midnight", event_time=ago(days=7, hours=12)),
        event(category="that morning", event_time=ago(days=7, hours=6)),
        event(customer_id=None, session_id=None),
    )
    interests_df = intent.compute_interests_from_events(
        events_df, catalog, SNAPSHOT_TIME
    )
    assert collect_sorted_rows(interests_df, "category", "intent_score") == [
        ("that morning", pytest.approx(0.081052, abs=1e-6))
    ]
    assert collect_sorted_rows(
        activity.recent_category_activity(events_df, SNAPSHOT_TIME)
    ) == [(None, "Denim", 1, 0)]


def test_tied_interests_sort_by_category_nulls_last_or_share_rank(events, catalog):
    events_df = events(
        *(event(category=category) for category in (None, "c", "b", "a"))
    )
    ranked_df, tied_df = (
        intent.compute_interests_from_events(
            events_df, catalog, SNAPSHOT_TIME, ties=ties
        )
        for ties in (False, True)
    )
    assert collect_sorted_rows(ranked_df, "rank", "category") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert collect_sorted_rows(tied_df, "rank") == [(1,)] * 4


def test_silver_events_use_product_category_with_fallback_to_event_category(
    events, catalog
):
    events_df = events(
        *(
            event(product_id, product_id=product_id, category="Tops")
            for product_id in ("jeans", "loose", "unknown")
        )
    )
    assert collect_sorted_rows(
        intent.build_silver_events(events_df, catalog, SNAPSHOT_TIME),
        "event_id",
        "category",
        "product_name",
    ) == [
        ("jeans", "Denim", "Jeans"),
        ("loose", "Tops", "Loose"),
        ("unknown", "Tops", None),
    ]


def test_session_interests_include_earlier_same_day_events_but_exclude_session_start(
    events, catalog
):
    earlier_events = [
        event(session_id=None, category=category, event_time=ago(days=2))
        for category in "abcd"
    ]
    same_day_event = event(
        session_id=None, category="riser", event_time=ago(microseconds=1)
    )
    session_start_event = event(category="too late", event_type="add_to_cart")
    snapshot_df = intent_history.compute_session_start_interests(
        events(*earlier_events, same_day_event, session_start_event), catalog
    )
    assert collect_sorted_rows(snapshot_df, "rank", "category", "intent_score") == [
        (1, "riser", pytest.approx(0.5 ** (1 / 172_800), rel=1e-12)),
        (2, "a", pytest.approx(0.5)),
        (3, "b", pytest.approx(0.5)),
    ]


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(events):
    view = "product_view"
    cart = "add_to_cart"
    purchase = "purchase"
    steps_by_session = {
        "at once": [(view, 0), (cart, 0), (purchase, 0)],
        "cart first": [(cart, 0), (view, 1), (purchase, 2)],
        "carts around": [(cart, 0), (view, 1), (purchase, 2), (cart, 3)],
        "no view": [(cart, 0), (purchase, 1)],
    }
    funnel_events = (
        event(
            session_id=session_id,
            referrer=session_id,
            event_type=event_type,
            event_time=ago(seconds=-offset_seconds),
        )
        for session_id, steps in steps_by_session.items()
        for event_type, offset_seconds in steps
    )
    assert collect_sorted_rows(
        journeys.compute_session_funnel(events(*funnel_events)),
        "referrer",
        "viewed",
        "carted",
        "purchased",
    ) == [
        ("at once", 1, 1, 1),
        ("cart first", 1, 0, 0),
        ("carts around", 1, 1, 0),
        ("no view", 0, 0, 0),
    ]


def test_cart_is_abandoned_after_thirty_minutes_without_subsequent_purchase(
    spark, events, catalog
):
    added_at_by_customer = {
        "left": ago(minutes=30),
        "bought": ago(minutes=30),
        "still there": ago(minutes=30, microseconds=-1),
    }
    cart_events = (
        event(
            customer_id=customer_id,
            event_type="add_to_cart",
            product_id="jeans",
            event_time=added_at,
        )
        for customer_id, added_at in added_at_by_customer.items()
    )
    purchases_df = make_df(
        spark,
        "purchase_history",
        sale("t1", customer_id="bought", purchase_date=ago(minutes=30)),
        sale("t2", customer_id="left", purchase_date=ago(minutes=30, microseconds=1)),
    )
    empty_offers_df = make_df(spark, "personalized_offers")
    abandoned_df = journeys.find_abandoned_carts(
        events(*cart_events), purchases_df, catalog, empty_offers_df, SNAPSHOT_TIME
    )
    assert collect_sorted_rows(abandoned_df) == [
        ("left", "jeans", ago(minutes=30), 1, 50, False)
    ]


def test_purchase_is_attributed_to_last_touch_within_seven_days(spark, events):
    touchpoints_df = events(
        event("e1", referrer="lower id"),
        event("e2", referrer="first delivery"),
        event("e2", referrer="second delivery", landed_at=ago(days=-1)),
        event("e3", referrer="the purchase itself", event_type="purchase"),
    )
    purchase_ages_micros = {
        "1 before": 1,
        "2 at once": 0,
        "3 within": 1 - 7 * 86_400 * 10**6,
        "4 a week on": -7 * 86_400 * 10**6,
    }
    purchases = (
        sale(transaction_id, purchase_date=ago(microseconds=age))
        for transaction_id, age in purchase_ages_micros.items()
    )
    attributed_df = journeys.attribute_purchases(
        make_df(spark, "purchase_history", *purchases), touchpoints_df
    )
    assert [
        row[1]
        for row in collect_sorted_rows(attributed_df, "transaction_id", "referrer")
    ] == [None, *["first delivery"] * 2, None]


def test_latest_purchases_exclude_unknown_products_before_ranking(spark, catalog):
    purchases = [
        sale("newest", product_id="unknown"),
        *(sale(f"t{age}", purchase_date=ago(days=age)) for age in range(6)),
    ]
    latest_df = spending.get_latest_purchases(
        make_df(spark, "purchase_history", *purchases), catalog
    )
    assert collect_sorted_rows(latest_df, "rank", "transaction_id") == [
        (age + 1, f"t{age}") for age in range(5)
    ]


def test_accounts_link_transitively_by_email_and_card_ignoring_blanks(spark):
    card_fields = {"first_name": "Éva", "last_name": "Lee", "credit_card_last4": "0042"}
    accounts_df = make_df(
        spark,
        "customer_profiles",
        {"customer_id": "c9", "email": " A@x.example", "loyalty_points": 5},
        {"customer_id": "c8", "email": "a@X.example", **card_fields},
        {
            "customer_id": "c10",
            "email": "",
            **card_fields,
            "first_name": "éva ",
            "loyalty_points": 2,
        },
        {"customer_id": "c1", "email": " ", **card_fields, "credit_card_last4": None},
    )
    linked_rows = [(customer_id, "c10", 3, 7) for customer_id in ("c10", "c8", "c9")]
    assert collect_sorted_rows(profiles.build_golden_records(accounts_df)) == [
        ("c1", "c1", 1, 0),
        *linked_rows,
    ]
