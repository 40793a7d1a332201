"""Customer profile lookup, search and display views for the portal."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup, union_all
from aislewise.algorithms.wildcards import wildcard_join
from aislewise.functions.text import (
    dollars,
    empty_to_null,
    format_decimal,
    strip_space,
    wildcard_to_regex,
)
from aislewise.operators.events import filled
from aislewise.operators.governance import (
    MASK,
    Roles,
    flag_high_value,
    is_masked_reader,
    masked_view,
)
from aislewise.operators.intent import get_primary_interest
from aislewise.operators.offers import offer_summary, unexpired
from aislewise.operators.spending import summarize_purchases
from aislewise.sources.scratch import materialize


def filter_by_customer(df: DataFrame, customer_id: str | None) -> DataFrame:
    """Filter to one customer, or return all rows if ``customer_id`` is ``None``."""
    return df if customer_id is None else df.filter(F.col("customer_id") == customer_id)


def get_customer_by_id(profiles: DataFrame, raw_id: str, roles: Roles) -> DataFrame:
    """Return the profile for a user-entered ID, masked according to ``roles``. Surrounding whitespace is ignored."""
    return masked_view(filter_by_customer(profiles, raw_id.strip()), roles)


def lookup_by_id(lookups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Resolve a table of ID lookups like ``get_customer_by_id``, masking each by its own ``caller_roles``."""
    id_lookups = lookups.filter(F.col("search_by") == "id").select(
        "lookup_id", "caller_roles", strip_space("search_text").alias("customer_id")
    )
    matches = lookup(
        id_lookups.filter(F.col("customer_id") != ""), profiles, "customer_id", "inner"
    )
    return masked_view(matches, F.col("caller_roles")).select(
        "lookup_id", *profiles.columns
    )


def search_by_name(profiles: DataFrame, search_text: str, roles: Roles) -> DataFrame:
    """Return profiles whose first or last name contains ``search_text``, ignoring case; ``_`` and ``%`` are wildcards.

    Masking is applied before matching, so a masked reader cannot infer names from the search results.
    """
    regex = wildcard_to_regex(F.lower(F.lit(search_text)))
    is_match = F.rlike(F.lower("first_name"), regex) | F.rlike(
        F.lower("last_name"), regex
    )
    return masked_view(profiles, roles).filter(F.lit(bool(search_text)) & is_match)


def resolve_name_lookups(lookups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the match count for each name search, and the customer ID if the match is unique.

    Matching follows ``search_by_name``, so a masked caller matches either all customers or none.
    """
    searches = lookups.filter(F.col("search_by") == "name").select(
        "lookup_id",
        empty_to_null(F.lower("search_text")).alias("pattern"),
        is_masked_reader(F.col("caller_roles")).alias("masked"),
    )
    name_counts = materialize(
        profiles.withColumn("customers", F.lit(1))
        .groupBy(
            F.lower("first_name").alias("first"), F.lower("last_name").alias("last")
        )
        .agg(*_match_aggregates())
    )
    patterns = (
        filled(searches, "pattern")
        .filter(~F.col("masked"))
        .select("pattern")
        .distinct()
    )
    matches = union_all(
        [
            _match_literals(name_counts, patterns),
            _match_wildcard_only(name_counts, patterns),
        ]
    )
    match_counts = materialize(
        matches.groupBy("pattern").agg(F.struct(*_match_aggregates()).alias("tally"))
    )

    match_all_result = name_counts.agg(F.struct(*_match_aggregates())).scalar()
    matches_mask = F.rlike(F.lit(MASK), wildcard_to_regex(F.col("pattern")))
    return (
        lookup(searches, match_counts, "pattern")
        .withColumn(
            "found",
            F.when(~F.col("masked"), F.col("tally")).when(
                matches_mask, match_all_result
            ),
        )
        .select(
            "lookup_id",
            F.coalesce("found.customers", F.lit(0)).alias("match_count"),
            F.when(F.col("found.customers") == 1, F.col("found.customer_id")).alias(
                "selected_customer_id"
            ),
        )
    )


def _match_aggregates() -> list[Column]:
    return [
        F.sum("customers").alias("customers"),
        F.min("customer_id").alias("customer_id"),
    ]


def _match_literals(name_counts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Match by inclusion-exclusion (first name + last name - both), so a common name is matched only once."""
    single_names = (
        name_counts.withColumn("name", F.explode(F.array("first", "last")))
        .groupBy("name")
        .agg(*_match_aggregates())
    )
    inclusions = single_names.withColumns(
        {"first": F.col("name"), "last": F.col("name")}
    ).drop("name")
    exclusions = name_counts.withColumn("customers", -F.col("customers"))
    return wildcard_join(
        filled(union_all([inclusions, exclusions]), "first", "last"),
        ["first", "last"],
        patterns,
    )


def _match_wildcard_only(name_counts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Match wildcard-only patterns by length: a name must have at least one character per ``_``."""
    by_length = name_counts.groupBy(
        F.greatest(F.length("first"), F.length("last")).alias("longest")
    ).agg(*_match_aggregates())
    by_min_length = by_length.withColumn(
        "needed", F.explode(F.sequence(F.lit(0), "longest"))
    )
    wildcard_only = patterns.filter(F.translate("pattern", "%_", "") == "")
    required_lengths = wildcard_only.withColumn(
        "needed", F.length(F.replace("pattern", F.lit("%")))
    )
    return required_lengths.join(
        by_min_length.groupBy("needed").agg(*_match_aggregates()), "needed"
    )


def build_profile_cards(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build each customer's loyalty card and purchase summary, formatted for display."""
    return summarize_purchases(purchases, flag_high_value(profiles, exact=True)).select(
        "customer_id",
        "loyalty_tier",
        F.format_number("loyalty_points", 0).alias("points_text"),
        format_decimal("ltv_score", 1).alias("ltv_text"),
        F.when(F.col("is_high_value"), "Yes").otherwise("No").alias("high_value"),
        "age_bucket",
        "gender",
        "preferred_categories",
        "last_purchase_date",
        "total_orders",
        dollars(F.col("total_spend")).alias("spend_text"),
    )


def build_portal_snapshot(
    profiles: DataFrame,
    purchases: DataFrame,
    interests: DataFrame,
    recommendations: DataFrame,
    offers: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one row per customer with the data for the portal's home page, excluding PII."""
    relevance = F.col("relevance_score")
    sort_key = F.struct(relevance.isNull(), -relevance, "offer_id")
    offer_status = (
        unexpired(offers, as_of)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("active_offers"),
            F.min_by("offer_code", sort_key).alias("best_offer_code"),
        )
    )
    top_products = recommendations.select(
        "customer_id", F.get("products", 0)["product_id"].alias("top_product_id")
    )
    loyalty = profiles.select(
        "customer_id", "loyalty_tier", "loyalty_points", "ltv_score"
    )
    return (
        summarize_purchases(purchases, loyalty)
        .join(get_primary_interest(interests), "customer_id", "left")
        .join(top_products, "customer_id", "left")
        .join(offer_status, "customer_id", "left")
        .fillna({"active_offers": 0})
    )


def build_portal_overview(
    snapshot: DataFrame,
    interests: DataFrame,
    events: DataFrame,
    recommendations: DataFrame,
    offers: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Join the output of ``build_portal_snapshot`` with summaries of the intent, history, product and offer pages."""
    scores = interests.filter(F.col("rank") == 1).select(
        "customer_id", F.col("intent_score").alias("top_intent_score")
    )
    last_events = events.groupBy("customer_id").agg(
        F.max("event_time").alias("last_event_time")
    )
    products = recommendations.select(
        "customer_id", F.array_join("products.product_id", "|").alias("product_ids")
    )
    offer_codes = F.array_join(F.sort_array(F.collect_list("offer_code")), "|").alias(
        "offer_codes"
    )
    customer_offers = offer_summary(offers, as_of, offer_codes).select(
        "customer_id", "offer_codes", "avg_relevance"
    )
    display_columns = (
        "loyalty_tier",
        "loyalty_points",
        "total_orders",
        "total_spend",
        "top_interest",
    )
    overview = snapshot.select("customer_id", *display_columns)
    for page_summary in (scores, last_events, products, customer_offers):
        overview = overview.join(page_summary, "customer_id", "left")
    return overview.fillna({"offer_codes": ""})
