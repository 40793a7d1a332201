"""Product vector index construction and batch similarity search."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup, union_all
from aislewise.algorithms.neighbors import EXACT_REACH, SCORE_DECIMALS, nearest
from aislewise.algorithms.ranking import top_k
from aislewise.clock import days_before
from aislewise.functions.aggregates import collect_ranked_list
from aislewise.functions.vectors import dot, is_nonzero
from aislewise.operators.embedding import Embedder
from aislewise.operators.events import (
    filled,
    filter_identified,
    filter_by_event_type,
    recent_events,
)
from aislewise.sources.scratch import materialize

# Catalog columns stored in the index alongside each vector.
SYNCED_COLUMNS = ("name", "category", "price")
MATCH_COLUMNS = ("product_id", *SYNCED_COLUMNS, "score")

TOP_PRODUCTS = 5


def description_hash() -> Column:
    """Return the SHA-256 hash of the description, used for change detection."""
    return F.sha2("description", 256).alias("description_hash")


def build_index(products: DataFrame, embedder: Embedder) -> DataFrame:
    """Return one row per product with its description embedding."""
    hashed = products.withColumn("description_hash", description_hash())
    return embedder.embed(
        hashed, "description", ["product_id", *SYNCED_COLUMNS, "description_hash"]
    )


def is_index_current(index: DataFrame, products: DataFrame) -> bool:
    """Return whether the index contains exactly these products, with matching descriptions and synced columns."""
    expected = products.select(
        "product_id", F.struct(*SYNCED_COLUMNS, description_hash()).alias("wanted")
    )
    indexed = index.select(
        "product_id", F.struct(*SYNCED_COLUMNS, "description_hash").alias("held")
    )
    return (
        expected.join(indexed, "product_id", "full")
        .filter(~F.col("wanted").eqNullSafe(F.col("held")))
        .isEmpty()
    )


def reindex(products: DataFrame, index: DataFrame, embedder: Embedder) -> DataFrame:
    """Build index rows for changed products, reusing embeddings where the description is unchanged."""
    hashed = products.withColumn("description_hash", description_hash())
    indexed = index.select(
        "product_id",
        F.col("description_hash").alias("held_hash"),
        "known_tokens",
        "vector",
    )
    reused = hashed.join(indexed, "product_id").filter(
        F.col("description_hash").eqNullSafe(F.col("held_hash"))
    )
    newly_embedded = build_index(products.join(reused, "product_id", "anti"), embedder)
    return union_all([newly_embedded, reused.select(*newly_embedded.columns)])


def with_sync_state(index: DataFrame, initial_products: DataFrame) -> DataFrame:
    """Add ``sync_state`` (added, reembedded, updated or unchanged) relative to ``initial_products``."""
    baseline = initial_products.select(
        "product_id",
        F.struct(description_hash(), F.struct(*SYNCED_COLUMNS).alias("synced")).alias(
            "start"
        ),
    )
    sync_state = (
        F.when(F.col("start").isNull(), "added")
        .when(
            ~F.col("description_hash").eqNullSafe(F.col("start.description_hash")),
            "reembedded",
        )
        .when(F.struct(*SYNCED_COLUMNS) != F.col("start.synced"), "updated")
        .otherwise("unchanged")
    )
    return (
        index.join(baseline, "product_id", "left")
        .withColumn("sync_state", sync_state)
        .drop("start")
    )


def probe_index(index: DataFrame, text: str, embedder: Embedder) -> DataFrame:
    """Return the index with each vector replaced by ``test_score``, its cosine similarity to ``text``."""
    query = index.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(text).alias("query_text")
    )
    query_vector = (
        embedder.embed(query, "query_text", ["query_text"]).select("vector").scalar()
    )
    scored = index.withColumn("probe", query_vector).withColumn(
        "vector", F.round(dot("vector", "probe"), SCORE_DECIMALS)
    )
    return scored.withColumnRenamed("vector", "test_score").drop(
        "probe", "description_hash", "cell", "angle"
    )


@dataclass(frozen=True)
class ProductIndex:
    """A vector index of ``rows`` assigned to the cells defined by ``centers``, with the embedder used to build it."""

    rows: DataFrame
    centers: DataFrame
    embedder: Embedder

    def nearest(
        self, queries: DataFrame, k: int = TOP_PRODUCTS, reach: float = EXACT_REACH
    ) -> DataFrame:
        """Return the nearest neighbors of already embedded queries as ``(query_id, product_id, score, rank)``."""
        items = self.rows.withColumnRenamed("product_id", "item_id")
        return nearest(queries, items, self.centers, k, reach).withColumnRenamed(
            "item_id", "product_id"
        )

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_PRODUCTS,
        *,
        reach: float = EXACT_REACH,
        answer_all: bool = False
    ) -> DataFrame:
        """Return the top ``k`` products per distinct ``query_text``, ranked by cosine similarity, then product id.

        Queries with no in-vocabulary tokens return no matches unless ``answer_all`` is set, which accepts any score.
        """
        distinct_queries = queries.select(
            F.col("query_text").alias("query_id")
        ).distinct()
        vectors = self.embedder.embed(distinct_queries, "query_id", ["query_id"])
        matches = self.nearest(
            vectors if answer_all else vectors.filter(is_nonzero("vector")), k, reach
        )
        enriched = lookup(
            matches,
            self.rows.select("product_id", *SYNCED_COLUMNS),
            "product_id",
            "inner",
        )
        return enriched.select(
            F.col("query_id").alias("query_text"), "rank", *MATCH_COLUMNS
        )


def collect_product_lists(matches: DataFrame) -> DataFrame:
    """Collect the matches for each ``query_text`` into a ``products`` array ordered by rank."""
    detail_columns = matches.drop("query_text", "rank").columns
    return matches.groupBy("query_text").agg(
        collect_ranked_list(*detail_columns).alias("products")
    )


def with_products(queries: DataFrame, product_lists: DataFrame) -> DataFrame:
    """Left join ``product_lists`` on ``query_text``. Unmatched rows get an empty ``products`` array."""
    return lookup(queries, materialize(product_lists), "query_text").withColumn(
        "products", F.coalesce("products", F.array())
    )


def explode_products(customers: DataFrame) -> DataFrame:
    """Explode ``products`` into one row per customer and product."""
    exploded = customers.select("customer_id", "query_text", F.inline("products"))
    leading_columns = ["customer_id", "rank", "query_text"]
    return exploded.select(
        *leading_columns,
        *(name for name in exploded.columns if name not in leading_columns)
    )


def match_customers(
    queries: DataFrame,
    index: ProductIndex,
    k: int = TOP_PRODUCTS,
    reach: float = EXACT_REACH,
) -> DataFrame:
    """Return the products nearest to each customer's ``query_text``. Duplicate queries are searched only once."""
    return explode_products(
        with_products(
            queries, collect_product_lists(index.search(queries, k, reach=reach))
        )
    )


def find_product_neighbors(
    index: ProductIndex, k: int = TOP_PRODUCTS, reach: float = EXACT_REACH
) -> DataFrame:
    """Return each product's ``k`` nearest neighbors, excluding itself and products with no in-vocabulary tokens."""
    nonzero_index = replace(index, rows=index.rows.filter(is_nonzero("vector")))
    excluded_ids = F.array("product_id").alias("excluded")
    neighbors = nonzero_index.nearest(
        nonzero_index.rows.select(
            F.col("product_id").alias("query_id"), "vector", excluded_ids
        ),
        k,
        reach,
    )
    return neighbors.select("query_id", "rank", "product_id", "score").toDF(
        "product_id", "rank", "neighbor_id", "score"
    )


def filter_recent_searches(
    events: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return recent search events that have a search term."""
    return filled(
        filter_by_event_type(recent_events(events, as_of, days), "search"),
        "search_term",
    )


def build_search_term_queries(
    events: DataFrame, as_of: datetime, max_terms: int = 3
) -> DataFrame:
    """Concatenate each customer's most recent search terms, newest first, into ``query_text``."""
    term_usage = (
        filter_identified(filter_recent_searches(events, as_of))
        .groupBy("customer_id", "search_term")
        .agg(F.max("event_time").alias("last_used"))
    )
    latest_terms = top_k(
        term_usage, ["customer_id"], [F.desc("last_used"), "search_term"], max_terms
    )
    query_text = F.array_join(collect_ranked_list("search_term")["search_term"], " ")
    return latest_terms.groupBy("customer_id").agg(query_text.alias("query_text"))


def build_preference_queries(profiles: DataFrame, max_categories: int = 3) -> DataFrame:
    """Concatenate each customer's first ``max_categories`` preferred categories into ``query_text``."""
    query_text = F.array_join(
        F.slice(F.array_compact("preferred_categories"), 1, max_categories), " "
    )
    return filled(profiles, "preferred_categories").select(
        "customer_id", query_text.alias("query_text")
    )


def filter_new_arrivals(
    products: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return products added to the catalog less than ``days`` days before ``as_of``."""
    return products.filter(F.col("created_at") > days_before(as_of, days))
