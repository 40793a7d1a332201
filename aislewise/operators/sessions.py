"""Session state from portal writes and clickstream events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup
from aislewise.algorithms.sizing import repartition_small_input
from aislewise.functions import strict_json
from aislewise.functions.aggregates import collect_ranked_list
from aislewise.operators.constraints import (
    filter_accepted,
    any_exceeds_length,
    any_null,
    first_matching_condition,
    with_defaults,
)
from aislewise.operators.events import filled
from aislewise.operators.journeys import EVENT_ORDER, IDLE_TIME

# The session store's required columns and length limits.
REQUIRED_COLUMNS = ("session_id", "customer_id", "last_seen")
LENGTH_LIMITS = {"session_id": 100, "customer_id": 50, "current_category": 50}

# Schemas of the two JSON columns when written by this library.
CART_SCHEMA = "array<struct<product_id: string, quantity: long, price: double>>"
SNAPSHOT_SCHEMA = "array<struct<category: string, intent_score: double, rank: int>>"
_EMPTY_LIST = "[]"


def check_session_writes(writes: DataFrame) -> DataFrame:
    """Apply the session store's defaults and add ``failed_rule``: the first violated constraint, or null."""

    def is_invalid_json(column: str) -> Column:
        return F.col(column).isNotNull() & strict_json.parse_json(column).isNull()

    defaults = {
        "last_seen": F.col("received_at"),
        "cart_items": F.lit(_EMPTY_LIST),
        "intent_snapshot": F.lit(_EMPTY_LIST),
    }
    violations = {
        "not_null": any_null(*REQUIRED_COLUMNS),
        "length": any_exceeds_length(LENGTH_LIMITS),
        "json": is_invalid_json("cart_items") | is_invalid_json("intent_snapshot"),
    }
    return with_defaults(repartition_small_input(writes), defaults).withColumn(
        "failed_rule", first_matching_condition(violations)
    )


def flag_duplicate_keys(checked_writes: DataFrame) -> DataFrame:
    """Add ``repeats_key``, which is true for accepted writes whose session has an earlier accepted write."""
    first_writes = (
        filter_accepted(checked_writes)
        .groupBy("session_id")
        .agg(F.min("write_id").alias("write_id"))
    )
    flagged = checked_writes.join(
        first_writes.select("write_id", F.lit(True).alias("is_first")),
        "write_id",
        "left",
    )
    is_duplicate = F.col("failed_rule").isNull() & F.col("is_first").isNull()
    return flagged.withColumn("repeats_key", is_duplicate).drop("is_first")


def parse_session_json(sessions: DataFrame) -> DataFrame:
    """Add ``cart_lines``, ``cart_value`` and ``top_interest`` using best-effort parsing of arbitrary JSON."""

    def add_line_amount(total: Column, line: Column) -> Column:
        amount = strict_json.get_number(line, "$.quantity") * strict_json.get_number(
            line, "$.price"
        )
        return total + F.coalesce(amount, F.lit(0.0))

    cart_lines = F.coalesce(
        strict_json.get_array(F.try_parse_json("cart_items")), F.array()
    )
    derived_columns = {
        "cart_lines": F.size("lines"),
        "cart_value": F.aggregate("lines", F.lit(0.0), add_line_amount),
        "top_interest": strict_json.get_string(
            F.try_parse_json("intent_snapshot"), "$[0].category"
        ),
    }
    return (
        sessions.withColumn("lines", cart_lines)
        .withColumns(derived_columns)
        .drop("lines")
    )


def build_intent_snapshots(interests: DataFrame) -> DataFrame:
    """Serialize each customer's interests to the JSON array ``intent_snapshot``, ordered by rank."""
    snapshot = strict_json.to_json(collect_ranked_list("category", "intent_score"))
    return interests.groupBy("customer_id").agg(snapshot.alias("intent_snapshot"))


def compute_event_contributions(events: DataFrame) -> DataFrame:
    """Map each event from a signed-in customer to its session state contribution, for ``merge_sessions``."""
    return filled(events, "session_id", "customer_id", "event_time").select(
        "session_id",
        F.struct(*EVENT_ORDER, "customer_id").alias("last_event"),
        F.when(F.col("category").isNotNull(), F.struct(*EVENT_ORDER, "category")).alias(
            "last_page"
        ),
        F.when(F.col("event_type") == "add_to_cart", F.col("product_id")).alias(
            "product_id"
        ),
        F.lit(1).alias("quantity"),
    )


def sum_contributions(contributions: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate contributions by session, product and ``extra_keys``."""
    return contributions.groupBy("session_id", "product_id", *extra_keys).agg(
        *_latest_activity_aggregates(), F.sum("quantity").alias("quantity")
    )


def merge_sessions(contributions: DataFrame, products: DataFrame) -> DataFrame:
    """Merge contributions into one row per session. Uses only sums and maxima, so arrival order does not matter."""
    cart_line = F.when(
        F.col("product_id").isNotNull(), F.struct("product_id", "quantity", "price")
    )
    return (
        lookup(
            sum_contributions(contributions),
            products.select("product_id", "price"),
            "product_id",
        )
        .groupBy("session_id")
        .agg(
            *_latest_activity_aggregates(),
            F.sort_array(F.collect_list(cart_line)).alias("cart")
        )
        .select(
            "session_id",
            "last_event.customer_id",
            F.col("last_event.event_time").alias("last_seen"),
            F.col("last_page.category").alias("current_category"),
            strict_json.to_json("cart").alias("cart_items"),
        )
    )


def _latest_activity_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("last_event", "last_page")]


def with_snapshots(sessions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each customer's ``intent_snapshot`` onto their sessions, replacing any existing value."""
    return lookup(sessions.drop("intent_snapshot"), snapshots, "customer_id").fillna(
        {"intent_snapshot": _EMPTY_LIST}
    )


def describe_sessions(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Format the cart and snapshot of ``merge_sessions`` output as plain text and flag active sessions."""
    cart = F.transform(
        "lines", lambda line: F.concat_ws(":", line["product_id"], line["quantity"])
    )
    cart_value = F.aggregate(
        "lines",
        F.lit(0.0),
        lambda total, line: total
        + line["quantity"] * F.coalesce(line["price"], F.lit(0.0)),
    )
    return sessions.withColumn("lines", F.from_json("cart_items", CART_SCHEMA)).select(
        "session_id",
        "customer_id",
        "last_seen",
        "current_category",
        F.array_join(cart, "|").alias("cart"),
        cart_value.alias("cart_value"),
        F.array_join(
            F.from_json("intent_snapshot", SNAPSHOT_SCHEMA)["category"], "|"
        ).alias("intent_snapshot"),
        (F.col("last_seen") > as_of - IDLE_TIME).alias("is_active"),
    )
