"""Customer journey analytics: funnels, cart abandonment, attribution and sessionization."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.graph import page_rank
from aislewise.algorithms.joins import salted_join, lookup, union_all
from aislewise.algorithms.ranking import top_k
from aislewise.algorithms.running import with_running_aggregate
from aislewise.algorithms.temporal import asof_join
from aislewise.clock import days_before
from aislewise.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    period_number,
    seconds_between,
)
from aislewise.operators.events import (
    enrich_events,
    filled,
    deduplicate_events,
    filter_identified,
    filter_by_event_type,
    recent_events,
)
from aislewise.operators.offers import unexpired
from aislewise.operators.spending import deduplicate_purchases
from aislewise.sources.scratch import materialize

# Inactivity timeout: a longer gap between events ends the visit.
IDLE_TIME = timedelta(minutes=30)

# Sort order for clickstream rows. Rows that match on all three columns are duplicates.
EVENT_ORDER = ("event_time", "event_id", "landed_at")

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def get_browsing_history(
    events: DataFrame, products: DataFrame, n: int = 20
) -> DataFrame:
    """Return each customer's latest ``n`` events, enriched with product names."""
    latest_events = top_k(
        filter_identified(events),
        ["customer_id"],
        [F.desc("event_time"), "event_id", "landed_at"],
        n,
    )
    output_columns = (
        "event_id",
        "event_time",
        "event_type",
        "category",
        "product_id",
        "product_name",
        "search_term",
    )
    return enrich_events(latest_events, products).select(
        "customer_id", "rank", *output_columns
    )


def compute_session_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel stage in order: product view, add to cart, purchase.

    Sessions are grouped by the device type and referrer of their first event.
    """

    def event_time_for(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_time"))

    session_events = filled(events, "session_id", "event_time")
    sessions = materialize(
        session_events.groupBy("session_id").agg(
            F.min_by(F.struct("device_type", "referrer"), F.struct(*EVENT_ORDER)).alias(
                "entry"
            ),
            F.min(event_time_for("product_view")).alias("first_view"),
            F.max(event_time_for("add_to_cart")).alias("last_cart"),
            F.max(event_time_for("purchase")).alias("last_purchase"),
        )
    )
    cart_events = filter_by_event_type(session_events, "add_to_cart").select(
        "session_id", "event_time"
    )
    converted_sessions = (
        lookup(
            cart_events,
            sessions.filter(F.col("first_view") <= F.col("last_purchase")),
            "session_id",
            "inner",
        )
        .filter(
            F.col("event_time").between(F.col("first_view"), F.col("last_purchase"))
        )
        .select("entry", F.col("session_id").alias("completed_id"))
        .distinct()
    )
    return (
        union_all([sessions, converted_sessions])
        .groupBy("entry.device_type", "entry.referrer")
        .agg(
            F.count("session_id").alias("sessions"),
            F.count("first_view").alias("viewed"),
            F.count_if(F.col("last_cart") >= F.col("first_view")).alias("carted"),
            F.count("completed_id").alias("purchased"),
        )
    )


def find_abandoned_carts(
    events: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    offers: DataFrame,
    as_of: datetime,
    days: int = 7,
) -> DataFrame:
    """Find catalog products that a customer recently added to the cart and abandoned without purchasing."""
    events_in_window = recent_events(events, as_of, days).filter(
        F.col("event_time") <= as_of
    )
    cart_events = filter_identified(
        filter_by_event_type(events_in_window, "add_to_cart")
    )
    idle_cart_items = (
        lookup(
            cart_events, products.select("product_id", "price"), "product_id", "inner"
        )
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.max("event_time").alias("last_added"),
            F.count_distinct("event_id").alias("times_added"),
            F.max("price").alias("price"),
        )
        .filter(F.col("last_added") <= as_of - IDLE_TIME)
    )
    latest_purchases = (
        purchases.filter(F.col("purchase_date") > days_before(as_of, days))
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(F.max("purchase_date").alias("last_bought"))
    )
    offer_counts = (
        unexpired(offers, as_of)
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(F.count("*").alias("offers"))
    )
    return (
        idle_cart_items.join(latest_purchases, _CUSTOMER_PRODUCT_KEYS, "left")
        .filter(
            F.col("last_bought").isNull() | (F.col("last_bought") < F.col("last_added"))
        )
        .join(offer_counts, _CUSTOMER_PRODUCT_KEYS, "left")
        .withColumn("has_offer", F.col("offers").isNotNull())
        .select(
            *_CUSTOMER_PRODUCT_KEYS, "last_added", "times_added", "price", "has_offer"
        )
    )


def attribute_purchases(
    purchases: DataFrame, events: DataFrame, days: int = 7
) -> DataFrame:
    """Attribute each transaction to the buyer's last browsing event (last touch), if less than ``days`` days old."""
    # Break timestamp ties by highest event ID, then by earliest landing time among duplicates.
    tiebreaker = F.struct(
        "event_id", (-F.unix_micros("landed_at")).alias("earliness"), "referrer"
    )
    browsing_events = filter_identified(events).filter(
        ~F.col("event_type").eqNullSafe("purchase")
    )
    touchpoints = browsing_events.select(
        "customer_id", F.col("event_time").alias("time"), tiebreaker.alias("value")
    )
    transactions = materialize(
        deduplicate_purchases(purchases, "customer_id", "total_amount", "purchase_date")
    )
    in_attribution_window = (
        seconds_between("mark.time", "purchase_date") < days * DAY_SECONDS
    )
    return (
        asof_join(transactions, touchpoints, ["customer_id"], "purchase_date")
        .withColumn("touch", F.when(in_attribution_window, F.col("mark")))
        .select(
            "transaction_id",
            "customer_id",
            "total_amount",
            "touch.value.event_id",
            F.col("touch.time").alias("touch_time"),
            "touch.value.referrer",
        )
    )


def cart_conversions(
    cart_events: DataFrame, purchases: DataFrame, within_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Join each cart event to the customer's purchases of that product in the next ``within_seconds`` seconds.

    The join key includes a time bin, so a high-volume account is not joined against its entire history.
    """
    time_bin = period_number("event_time", within_seconds)
    binned_carts = cart_events.withColumn(
        "period", F.explode(F.array(time_bin, time_bin + 1))
    )
    binned_purchases = purchases.withColumn(
        "period", period_number("purchase_date", within_seconds)
    )
    return (
        salted_join(
            binned_carts,
            binned_purchases,
            [*_CUSTOMER_PRODUCT_KEYS, "period"],
            "event_id",
        )
        .filter(
            seconds_between("event_time", "purchase_date").between(0, within_seconds)
        )
        .select(
            "event_id",
            "transaction_id",
            *_CUSTOMER_PRODUCT_KEYS,
            "event_time",
            "purchase_date",
            "total_amount"
        )
    )


def build_partial_visits(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by customer and ``IDLE_TIME`` bin; events in a group always belong to the same visit."""
    return (
        filled(events, "customer_id", "event_time")
        .groupBy(
            "customer_id",
            period_number("event_time", IDLE_TIME.seconds).alias("period"),
        )
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == "add_to_cart").alias("cart_events"),
        )
        .drop("period")
    )


def merge_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge partial or complete visits separated by no more than ``IDLE_TIME``.

    Each customer's history is partitioned by day, regardless of its length.
    """
    partition_kwargs = {
        "groups": ["customer_id"],
        "slices": period_number("started_at", DAY_SECONDS),
    }
    with_previous_end = with_running_aggregate(
        partial_visits,
        "seen_before",
        F.max,
        "last_seen",
        order=["started_at"],
        **partition_kwargs
    )
    is_same_visit = seconds_between("seen_before", "started_at") <= IDLE_TIME.seconds
    with_boundaries = materialize(
        with_previous_end.withColumn(
            "opens", F.when(is_same_visit, None).otherwise(F.col("started_at"))
        )
    )
    with_visit_start = with_running_aggregate(
        with_boundaries,
        "opened",
        F.max,
        "opens",
        order=["started_at", F.desc("opens")],
        **partition_kwargs
    )
    return with_visit_start.groupBy(
        "customer_id", F.coalesce("opens", "opened").alias("started_at")
    ).agg(
        F.max("last_seen").alias("last_seen"),
        *(F.sum(name).alias(name) for name in ("event_count", "cart_events"))
    )


def browse_links(events: DataFrame, products: DataFrame) -> DataFrame:
    """Build edges whose ``weight`` counts view transitions from one product (``node``) to another (``target``)."""
    views = filled(
        filter_by_event_type(deduplicate_events(events), "product_view"),
        "session_id",
        "event_time",
    )
    view_columns = ("event_time", "event_id", "product_id")
    catalog_views = lookup(
        materialize(views.select("session_id", *view_columns)),
        products.select("product_id"),
        "product_id",
        "semi",
    )
    transitions = with_running_aggregate(
        catalog_views.select("session_id", F.struct(*view_columns).alias("view")),
        "previous",
        F.max,
        "view",
        groups=["session_id"],
        slices=period_number("view.event_time", HOUR_SECONDS),
        order=["view.event_time", "view.event_id"],
    )
    return (
        transitions.select(
            F.col("previous.product_id").alias("node"),
            F.col("view.product_id").alias("target"),
        )
        .filter(F.col("node") != F.col("target"))
        .groupBy("node", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_product_pagerank(
    events: DataFrame, products: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each product's PageRank over the graph of product view transitions."""
    ranks = page_rank(
        products.select(F.col("product_id").alias("node")),
        browse_links(events, products),
        iterations,
    )
    return ranks.toDF("product_id", "browse_rank")
