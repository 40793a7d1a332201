"""Collaborative filtering: recommend unseen products by matrix factorization of all browsing history."""

from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.cells import fit_centroids, assign_cells
from aislewise.algorithms.joins import lookup
from aislewise.algorithms.neighbors import nearest
from aislewise.algorithms.ranking import number_rows
from aislewise.functions.vectors import dot, l2_normalize
from aislewise.operators.events import filled
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize

_PAIRS_PER_BLOCK = 2_000_000
_RESULT_SCHEMA = "customer_id string, rank int, product_id string, score double"


def seen_products(
    events: DataFrame, products: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the distinct catalog products each customer interacted with up to ``cutoff``."""
    interactions = filled(events, "customer_id", "product_id").filter(
        F.col("event_time") <= cutoff
    )
    in_catalog = lookup(
        interactions, products.select("product_id"), "product_id", "semi"
    )
    return in_catalog.select("customer_id", "product_id").distinct()


def fit_factors(
    interactions: DataFrame, rank: int = 16, iterations: int = 5
) -> list[DataFrame]:
    """Fit latent ``factors`` for each ``customer_id`` and ``product_id``; their dot product is an affinity score.

    Trains on all materialized pairs using alternating least squares for implicit feedback (Hu, Koren and
    Volinsky, "Collaborative filtering for implicit feedback datasets", 2008).
    """

    def build_id_mapping(id_col: str) -> DataFrame:
        return materialize(
            number_rows(
                interactions.select(id_col).distinct(), [], [id_col]
            ).withColumnRenamed("rank", "id")
        )

    def restore_ids(factors: DataFrame, id_mapping: DataFrame) -> DataFrame:
        return materialize(
            id_mapping.join(factors, "id").withColumn(
                "factors", F.col("features").cast("array<double>")
            )
        )

    spark = interactions.sparkSession
    num_blocks = 1 + interactions.count() // _PAIRS_PER_BLOCK
    customers, products = run_concurrently(
        spark,
        lambda: build_id_mapping("customer_id"),
        lambda: build_id_mapping("product_id"),
    )
    pairs = lookup(
        interactions, customers.withColumnRenamed("id", "user"), "customer_id", "inner"
    )
    pairs = lookup(
        pairs, products.withColumnRenamed("id", "item"), "product_id", "inner"
    )
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=1.0,
        implicitPrefs=True,
        alpha=10.0,
        seed=7,
    )
    model = als.setNumBlocks(num_blocks).fit(pairs.withColumn("rating", F.lit(1.0)))
    return [
        restore_ids(model.userFactors, customers),
        restore_ids(model.itemFactors, products),
    ]


def recommend_unseen(interactions: DataFrame, k: int = 5) -> DataFrame:
    """Recommend to each customer the top ``k`` products in ``interactions`` that they have not seen.

    ``score`` is the affinity, scaled per customer to lie between -1 and 1.
    """
    interactions = materialize(interactions)
    if interactions.isEmpty():
        return interactions.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    customers, products = fit_factors(interactions)

    # Append a dimension that equalizes product norms, reducing maximum inner product search to cosine search.
    squared_norm = dot("factors", "factors")
    max_squared_norm = products.agg(F.max(squared_norm)).first()[0]
    augmented = l2_normalize(
        F.array_append("factors", F.sqrt(max_squared_norm - squared_norm))
    )
    items = materialize(
        products.select(F.col("product_id").alias("item_id"), augmented.alias("vector"))
    )
    exclusions = interactions.groupBy("customer_id").agg(
        F.collect_list("product_id").alias("excluded")
    )
    queries = customers.join(exclusions, "customer_id").select(
        F.col("customer_id").alias("query_id"),
        l2_normalize(F.array_append("factors", 0.0)).alias("vector"),
        "excluded",
    )
    centroids = fit_centroids(items)
    neighbors = nearest(
        materialize(queries), assign_cells(items, centroids), centroids, k
    )
    return neighbors.select("query_id", "rank", "item_id", "score").toDF(
        "customer_id", "rank", "product_id", "score"
    )
