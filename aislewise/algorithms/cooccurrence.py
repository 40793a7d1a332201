"""Exact top-k item co-occurrence that scales to very large baskets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup, union_all
from aislewise.algorithms.ranking import top_k
from aislewise.sources.scratch import materialize

# Largest basket whose pairs are enumerated directly. This also bounds the pairs per item in each basket.
MAX_SMALL_BASKET_SIZE = 64

# Minimum number of baskets a pair must share. The large-basket search relies on this threshold.
_MIN_COOCCURRENCES = 2

# Large baskets are split across tasks in blocks of roughly this many items.
_ITEMS_PER_BLOCK = 1_000


def top_cooccurring_items(
    basket_items: DataFrame, k: int, max_small_basket_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the top ``k`` co-occurring items for each item, requiring at least two shared baskets.

    ``basket_items`` holds distinct ``(basket, item)`` rows and should be materialized, as it is read repeatedly.
    Returns ``(item, partner, shared, rank)``; ties are broken by lowest partner ID.

    Pairs in small baskets are enumerated and counted. Large baskets add to the counts of those
    pairs and are searched only for the few additional candidates that could still reach the top ``k``.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(
        basket_sizes.filter(F.col("size") > max_small_basket_size)
    )
    pair_counts = _count_pairs(lookup(basket_items, large_baskets, "basket", "anti"))
    if not large_baskets.isEmpty():
        large_basket_items = materialize(
            lookup(basket_items, large_baskets, "basket", "inner")
        )
        pair_counts = _add_large_basket_counts(pair_counts, large_basket_items, k)
    return top_k(
        pair_counts.filter(F.col("shared") >= _MIN_COOCCURRENCES),
        ["item"],
        [F.desc("shared"), "partner"],
        k,
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = (
        basket_items.groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .filter(F.size("items") > 1)
    )
    pairs = baskets.select("items", F.explode("items").alias("item")).select(
        "item", F.explode(F.array_remove("items", F.col("item"))).alias("partner")
    )
    return pairs.groupBy("item", "partner").agg(F.count("*").alias("shared"))


def _add_large_basket_counts(
    pair_counts: DataFrame, basket_items: DataFrame, k: int
) -> DataFrame:
    large_baskets = _LargeBaskets.of(basket_items)
    candidates = large_baskets.best_partners(k).withColumn("shared", F.lit(0))
    pairs = (
        union_all([pair_counts, candidates])
        .groupBy("item", "partner")
        .agg(F.sum("shared").alias("shared"))
    )
    with_counts = large_baskets.count_shared(materialize(pairs))
    return with_counts.select(
        "item", "partner", (F.col("shared") + F.col("in_large")).alias("shared")
    )


@dataclass(frozen=True)
class _LargeBaskets:
    """Co-occurrence index for large baskets, built with two lossless reductions.

    Items with identical basket sets have identical counts, so they form an equivalence class (``kind``) and
    only classes are paired. Two items that share two baskets must share one that is the ``largest`` of
    neither, so each class's largest basket is excluded from the self-join. A single huge basket, or any
    number of identical ones, therefore takes linear time.
    """

    contents: DataFrame
    items: DataFrame
    meetings: DataFrame

    @classmethod
    def of(cls, basket_items: DataFrame) -> "_LargeBaskets":
        # Identify each equivalence class by a 128-bit hash of its basket set.
        hash_parts = (F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
        largest_basket = F.max(F.struct("size", "basket")).alias("largest")
        items = materialize(
            basket_items.groupBy("item").agg(
                F.concat_ws(":", *hash_parts).alias("kind"), largest_basket
            )
        )
        basket_classes = materialize(
            lookup(basket_items, items, "item")
            .filter(F.col("basket") != F.col("largest.basket"))
            .select(
                "basket",
                F.ceil(F.col("size") / _ITEMS_PER_BLOCK).alias("blocks"),
                "kind",
            )
            .distinct()
        )
        salted = basket_classes.select(
            "basket", F.pmod(F.xxhash64("kind"), F.col("blocks")).alias("block"), "kind"
        )
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        class_pairs = salted.join(
            basket_classes.select(
                "basket", all_blocks, F.col("kind").alias("partner_kind")
            ),
            ["basket", "block"],
        )
        return cls(
            basket_items,
            items,
            materialize(
                class_pairs.groupBy("kind", "partner_kind").agg(
                    F.count("*").alias("met")
                )
            ),
        )

    def count_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``in_large``, the number of large baskets containing both ``item`` and ``partner``."""
        partners = self.items.toDF("partner", "partner_kind", "partner_largest")
        enriched = lookup(lookup(pairs, self.items, "item"), partners, "partner")
        # The only shared basket the self-join can miss is the smaller of the two items' largest baskets.
        is_item_basket_smaller = F.col("largest") < F.col("partner_largest")
        probes = lookup(enriched, self.meetings, ["kind", "partner_kind"]).withColumns(
            {
                "basket": F.when(
                    is_item_basket_smaller, F.col("largest.basket")
                ).otherwise(F.col("partner_largest.basket")),
                "other": F.when(is_item_basket_smaller, F.col("partner")).otherwise(
                    F.col("item")
                ),
            }
        )
        joined = lookup(
            probes,
            self.contents.withColumnRenamed("item", "other"),
            ["basket", "other"],
        )
        shared_count = F.coalesce("met", F.lit(0)) + F.col("size").isNotNull().cast(
            "int"
        )
        return joined.select(*pairs.columns, shared_count.alias("in_large"))

    def best_partners(self, k: int) -> DataFrame:
        """Return each item's top-``k`` candidates by large baskets alone, which cannot promote any other new pair."""
        # Keep the lowest k + 1 IDs per class: ties are broken by ID, and one of them may be the item itself.
        representatives = materialize(
            top_k(self.items, ["kind"], ["item"], k + 1).select("kind", "item", "rank")
        )
        first_items = representatives.filter(F.col("rank") == 1).drop("rank")
        class_pairs = lookup(
            lookup(self.meetings, first_items, "kind"),
            first_items.toDF("partner_kind", "partner"),
            "partner_kind",
        )
        representative_pairs = class_pairs.select(
            "item", "partner", F.struct("kind", "partner_kind").alias("kinds")
        )
        rank_order = [F.desc("in_large"), "partner"]
        top_classes = top_k(
            self.count_shared(materialize(representative_pairs)),
            ["item"],
            rank_order,
            k + 1,
        )
        members = representatives.drop("rank").toDF("partner_kind", "partner")
        candidates = lookup(
            materialize(top_classes.select("kinds.*", "in_large")),
            members,
            "partner_kind",
        )
        top_partners = top_k(candidates, ["kind"], rank_order, k + 1).select(
            "kind", "partner"
        )
        pairs = lookup(self.items, materialize(top_partners), "kind", "inner").select(
            "item", "partner"
        )
        return pairs.filter(F.col("item") != F.col("partner"))
