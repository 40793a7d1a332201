"""Connected components and PageRank over edge tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup
from aislewise.algorithms.sizing import get_shuffle_partitions
from aislewise.functions.aggregates import sum_or_zero
from aislewise.sources.scratch import materialize

# Target maximum number of edges per task.
EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected edges ``(node, other)``, using a member node as the component ID.

    Contracts the graph until no edges remain by relabeling each node with the lowest-hash node in its
    neighborhood. With a new seed, even a long chain shrinks by a constant factor (Bögeholz, Brand and
    Todor, "In-database connected component analysis", ICDE 2020). Each seed is used twice, which collapses
    a star of any size. Both sides of every join are materialized so Spark can split a hub's skewed partitions.
    """
    edges = materialize(_deduplicate_edges(edges))
    contractions = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, len(contractions) // 2))
        contractions.append(leaders)
        for _ in range(2):
            edges = edges.join(leaders, "node").select(
                F.col("other").alias("node"), F.col("leader").alias("other")
            )
        edges = materialize(_deduplicate_edges(edges))

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for leaders in reversed(contractions):
        merged = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = merged.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return materialize(labels) if contractions else labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(*sorted_endpoints)
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("id")
        )
        for column in edges.columns
    ]
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the PageRank (``rank``) of each ``node`` from distinct ``(node, target, weight)`` edges among them.

    Each node distributes its rank in proportion to its outgoing edge weights; dangling nodes distribute it
    uniformly to all nodes. Edges are partitioned once and cached, so iterations shuffle only the ranks.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("rank", F.lit(0.0))
    edges = materialize(edges)
    source_stats = edges.groupBy("node").agg(
        F.sum("weight").alias("all_weight"), F.count("*").alias("degree")
    )
    source_stats = materialize(source_stats)
    transitions = lookup(edges, source_stats, "node").withColumn(
        "share", F.col("weight") / F.col("all_weight")
    )
    num_partitions = min(
        edges.count() // edges_per_task + 1, get_shuffle_partitions(edges)
    )
    transitions, join_to_edges = _partition_edges_by_source(
        transitions, source_stats, edges_per_task, num_partitions
    )

    # A node's rank is ``base + damping * received``. Ranks sum to 1, so the base term (teleportation
    # plus dangling-node mass) can be derived from the total received over edges.
    def compute_rank(total_received: float) -> Column:
        return (1 - damping * total_received) / node_count + damping * F.coalesce(
            "received", F.lit(0.0)
        )

    received = nodes.limit(0).withColumn("received", F.lit(0.0))
    total = 0.0
    transitions.persist()
    try:
        for _ in range(iterations):
            contributions = join_to_edges(received).select(
                F.col("target").alias("node"),
                (compute_rank(total) * F.col("share")).alias("gift"),
            )
            received = materialize(
                contributions.groupBy("node").agg(F.sum("gift").alias("received"))
            )
            total = received.agg(sum_or_zero("received")).first()[0]
    finally:
        transitions.unpersist()
    return nodes.join(received.hint("merge"), "node", "left").select(
        "node", compute_rank(total).alias("rank")
    )


def _partition_edges_by_source(
    transitions: DataFrame,
    source_stats: DataFrame,
    edges_per_task: int,
    num_partitions: int,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return edges partitioned by source, with hubs salted, and a function that joins node values to them."""
    num_salts = F.ceil(F.coalesce("degree", F.lit(1)) / edges_per_task)
    hubs = materialize(
        source_stats.filter(F.col("degree") > edges_per_task).select("node", "degree")
    )
    salted = transitions.select(
        "node", F.pmod(F.xxhash64("target"), num_salts).alias("part"), "target", "share"
    )
    partitioned = salted.repartition(
        num_partitions, "node", "part"
    ).sortWithinPartitions("node", "part")

    def join_to_edges(node_values: DataFrame) -> DataFrame:
        replicated = lookup(node_values, hubs, "node").withColumn(
            "part", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return partitioned.join(
            replicated.repartition(num_partitions, "node", "part").hint("merge"),
            ["node", "part"],
            "left",
        )

    return partitioned, join_to_edges
