"""Customer profile updates and identity resolution across accounts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.graph import connected_components
from aislewise.algorithms.joins import lookup, union_all
from aislewise.functions.aggregates import sum_or_zero
from aislewise.functions.text import empty_to_null
from aislewise.functions.times import utc_date
from aislewise.operators.cohorts import is_lapsed
from aislewise.operators.events import filled
from aislewise.sources.scratch import materialize


def advance_last_purchase_dates(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Update each profile's ``last_purchase_date`` from its latest purchase, never moving the date backwards."""
    latest_purchases = purchases.groupBy("customer_id").agg(
        utc_date(F.max("purchase_date")).alias("newest")
    )
    joined = profiles.join(latest_purchases, "customer_id", "left")
    return joined.withColumn(
        "last_purchase_date", F.greatest("last_purchase_date", "newest")
    ).select(profiles.columns)


def diff_last_purchase_dates(
    before: DataFrame, after: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare each customer's last purchase date between two profile snapshots."""
    previous_dates = before.select(
        "customer_id", F.col("last_purchase_date").alias("previous_date")
    )
    return (
        previous_dates.join(
            after.select("customer_id", "last_purchase_date"), "customer_id"
        )
        .withColumn(
            "changed", ~F.col("last_purchase_date").eqNullSafe(F.col("previous_date"))
        )
        .withColumn("is_lapsed", F.coalesce(is_lapsed(as_of), F.lit(False)))
    )


def build_account_edges(profiles: DataFrame) -> DataFrame:
    """Build edges between accounts that match on email, or on first name, last name and card digits.

    Matching ignores case and surrounding spaces, and missing values never match. Accounts that share an
    identifier are linked to the one with the lowest customer ID rather than pairwise.
    """

    def build_match_key(*columns: str) -> Column:
        return F.array(*(empty_to_null(F.lower(F.trim(column))) for column in columns))

    match_keys = F.array(
        build_match_key("email"),
        build_match_key("first_name", "last_name", "credit_card_last4"),
    )
    complete_keys = F.filter(
        match_keys, lambda parts: F.forall(parts, lambda part: part.isNotNull())
    )
    account_keys = profiles.select(
        F.col("customer_id").alias("node"), F.explode(complete_keys).alias("identifier")
    )
    key_groups = account_keys.groupBy("identifier").agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    shared_keys = materialize(key_groups.filter(F.col("holders") > 1))
    return lookup(account_keys, shared_keys, "identifier", "inner").select(
        "node", "other"
    )


def build_golden_records(profiles: DataFrame) -> DataFrame:
    """Group accounts into connected components using ``build_account_edges``.

    ``golden_id`` is the lowest customer ID in each component.
    """
    components = connected_components(build_account_edges(profiles)).withColumnRenamed(
        "node", "customer_id"
    )
    accounts = materialize(
        profiles.select("customer_id", "loyalty_points").join(
            components, "customer_id", "left"
        )
    )
    linked_accounts = filled(accounts, "component")
    golden_records = linked_accounts.groupBy("component").agg(
        F.min("customer_id").alias("golden_id"),
        F.count("*").alias("accounts"),
        sum_or_zero("loyalty_points").alias("total_points"),
    )
    unlinked_accounts = accounts.filter(F.col("component").isNull()).select(
        "customer_id",
        F.col("customer_id").alias("golden_id"),
        F.lit(1).alias("accounts"),
        F.coalesce("loyalty_points", F.lit(0)).alias("total_points"),
    )
    return union_all(
        [
            unlinked_accounts,
            lookup(linked_accounts, golden_records, "component").select(
                unlinked_accounts.columns
            ),
        ]
    )
