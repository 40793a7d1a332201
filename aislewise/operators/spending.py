"""Customer purchase and spend analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.cooccurrence import top_cooccurring_items
from aislewise.algorithms.joins import lookup
from aislewise.algorithms.ranking import top_k
from aislewise.operators.events import filled, filter_identified
from aislewise.sources.scratch import materialize


def deduplicate_purchases(purchases: DataFrame, *columns: str) -> DataFrame:
    """Select ``transaction_id`` and ``columns``, dropping duplicate records of the same transaction."""
    return purchases.select("transaction_id", *columns).distinct()


def lifetime_value(purchases: DataFrame) -> DataFrame:
    """Return total spend and purchase row count per customer. Guest purchases form a single group."""
    return purchases.groupBy("customer_id").agg(
        F.sum("total_amount").alias("lifetime_value"),
        F.count("*").alias("total_orders"),
    )


def summarize_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``total_orders`` and ``total_spend`` to customers. Those with no purchases get 0 and null, respectively."""
    totals = lifetime_value(purchases).withColumnRenamed(
        "lifetime_value", "total_spend"
    )
    joined = customers.join(
        totals.select("customer_id", "total_orders", "total_spend"),
        "customer_id",
        "left",
    )
    return joined.fillna({"total_orders": 0})


def enrich_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``name`` and ``category``, dropping purchases with no catalog match."""
    return lookup(
        purchases,
        products.select("product_id", "name", "category"),
        "product_id",
        "inner",
    )


def get_latest_purchases(
    purchases: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Return each customer's ``n`` most recent purchases of products in the catalog."""
    enriched = enrich_purchases(filter_identified(purchases), products)
    return top_k(
        enriched, ["customer_id"], [F.desc("purchase_date"), "transaction_id"], n
    ).select(
        "customer_id",
        "rank",
        "transaction_id",
        "product_id",
        "name",
        "category",
        "total_amount",
        "purchase_date",
    )


def rank_top_spenders_by_tier(
    purchases: DataFrame, profiles: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` spenders per loyalty tier, with their share of the tier's total spend."""
    buyers = _aggregate_spend_with_tier(purchases, profiles)
    tier_totals = buyers.groupBy(F.col("loyalty_tier").alias("tier")).agg(
        F.round(F.sum("lifetime_value"), 2).alias("tier_value")
    )
    return (
        top_k(buyers, ["loyalty_tier"], [F.desc("lifetime_value"), "customer_id"], k)
        .join(tier_totals, F.col("loyalty_tier").eqNullSafe(F.col("tier")))
        .withColumn("tier_share", F.try_divide("lifetime_value", "tier_value"))
        .select(
            "loyalty_tier",
            "rank",
            "customer_id",
            "lifetime_value",
            "total_orders",
            "tier_share",
        )
    )


def compute_spend_quantiles(
    purchases: DataFrame,
    profiles: DataFrame,
    percentiles: Sequence[int] = (25, 50, 90, 99),
) -> DataFrame:
    """Compute approximate lifetime spend percentiles per tier, with a rank error of at most 0.01%."""
    quantiles = F.percentile_approx(
        "lifetime_value", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        _aggregate_spend_with_tier(purchases, profiles)
        .groupBy("loyalty_tier")
        .agg(F.count("*").alias("buyers"), quantiles.alias("spend"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select("loyalty_tier", "buyers", F.inline(F.arrays_zip("percentile", "spend")))
        .select("loyalty_tier", "percentile", "buyers", "spend")
    )


def _aggregate_spend_with_tier(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    spend = lifetime_value(filled(purchases, "total_amount"))
    rounded_spend = spend.withColumn("lifetime_value", F.round("lifetime_value", 2))
    return rounded_spend.join(
        profiles.select("customer_id", "loyalty_tier"), "customer_id"
    )


def find_bundle_candidates(purchases: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequently co-purchased products for each product, with confidence and lift.

    A basket groups purchases by customer and timestamp. A pair must co-occur in at least two baskets.
    """
    basket_items = materialize(
        filled(purchases, "customer_id", "purchase_date", "product_id")
        .select(
            F.struct("customer_id", "purchase_date").alias("basket"),
            F.col("product_id").alias("item"),
        )
        .distinct()
    )
    support = basket_items.groupBy("item").agg(F.count("*").alias("with_item"))
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("shared") / F.col("with_item")
    item_pairs = top_cooccurring_items(basket_items, k).join(support, "item")
    return lookup(
        item_pairs, support.toDF("partner", "with_partner"), "partner"
    ).select(
        F.col("item").alias("product_id"),
        "rank",
        F.col("partner").alias("partner_id"),
        F.col("shared").alias("baskets"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_partner") / basket_count)).alias("lift"),
    )
