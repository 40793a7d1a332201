"""Test the distributed algorithms against brute force, with size limits low enough for small inputs to exceed."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislewise.algorithms.cells import fit_centroids, assign_cells
from aislewise.algorithms.cooccurrence import top_cooccurring_items
from aislewise.algorithms.graph import connected_components, page_rank
from aislewise.algorithms.joins import salted_join, lookup
from aislewise.algorithms.neighbors import APPROXIMATE_REACH, nearest
from aislewise.algorithms.ranking import (
    exact_percentile,
    number_rows,
    percent_rank_at_least,
    with_percent_rank,
)
from aislewise.algorithms.running import with_running_aggregate
from aislewise.algorithms.temporal import asof_join, interval_join
from tests.support import (
    NO_BROADCAST,
    ago,
    assert_same_rows,
    executed_plans,
    physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def draw():
    return random.Random(5)


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows), strict=True))))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, draw, how):
    fact_df = table(
        spark,
        [
            (draw.choice([1, 1, None, draw.randrange(50)]), row_id)
            for row_id in range(300)
        ],
        "key",
        "row",
    )
    dimension_df = table(
        spark, [(key, -key) for key in [1, *range(30)]], "key", "value"
    )
    with settings(spark, NO_BROADCAST):
        assert collect_sorted_rows(
            lookup(fact_df, dimension_df, "key", how)
        ) == collect_sorted_rows(fact_df.join(dimension_df, "key", how))


def test_lookup_broadcasts_only_small_tables_and_otherwise_salts_hot_key(spark):
    fact_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS id"
    )
    assert "Broadcast" in physical_plan(lookup(fact_df, spark.range(100), "id"))
    assert "Broadcast" not in physical_plan(lookup(fact_df, spark.range(10**9), "id"))
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = (
            lookup(fact_df, spark.range(30_000), "id")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert (
            max(count for _, count in collect_sorted_rows(partition_counts_df)) < 10_000
        )


def test_lookup_on_large_aggregate_uses_aqe_skew_join_without_extra_scan(spark):
    partition_scans = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        partition_scans.add(1)
        yield from batches

    fact_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key", "xxhash64(id) AS v"
    )
    totals_df = spark.range(90_000).groupBy(F.xxhash64("id").alias("key")).count()
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with settings(
        spark,
        {
            **NO_BROADCAST,
            **{f"spark.sql.adaptive.{name}": "16k" for name in size_configs},
        },
    ):
        joined_df = lookup(
            fact_df.mapInArrow(count_scans, fact_df.schema), totals_df, "key"
        )
        assert len(joined_df.toArrow()) == 90_000 and partition_scans.value == 8
    assert "skew=true" in physical_plan(joined_df)


def test_salted_join_matches_plain_join(spark, draw):
    left_df, right_df = (
        table(
            spark,
            [(draw.choice([1, 1, 2, None, n]), n) for n in range(60)],
            "key",
            id_column,
        )
        for id_column in "ab"
    )
    assert collect_sorted_rows(
        salted_join(left_df, right_df, ["key"], "a", block_rows=4)
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_running_sum_spans_slices_and_groups_null_keys(spark, draw):
    rows = [
        (draw.choice(["a", "a", "b", None]), position, draw.choice([None, 1, 5]))
        for position in range(200)
    ]
    running_sum_df = with_running_aggregate(
        table(spark, rows, "key", "place", "value"),
        "before",
        F.sum,
        "value",
        groups=["key"],
        slices=F.floor(F.col("place") / 7),
        order=["place"],
    )
    expected = [
        (position, sum(v or 0 for k, p, v in rows if k == key and p < position) or None)
        for key, position, _ in rows
    ]
    assert collect_sorted_rows(running_sum_df, "place", "before") == expected


def test_number_rows_handles_group_spanning_range_partitions(spark, draw):
    rows = [
        (
            draw.choice(["hot", "hot", f"k{draw.randrange(9)}"]),
            draw.randrange(4),
            row_id,
        )
        for row_id in range(400)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            table(spark, rows, "key", "score", "row"), ["key"], [F.desc("score"), "row"]
        )
    expected = [
        (row_id, sum(k == key and (-s, r) <= (-score, row_id) for k, s, r in rows))
        for key, score, row_id in rows
    ]
    assert collect_sorted_rows(numbered_df, "row", "rank") == expected


def test_percent_rank_handles_ties_nulls_and_extreme_values(spark, draw):
    scores = [
        None,
        None,
        0.0,
        -0.0,
        5e-324,
        -1e308,
        1e308,
        *(draw.randint(-9, 9) / 4 for _ in range(40)),
    ]
    scores += [1 + step * 1e-12 for step in range(10)]
    ranked_df = with_percent_rank(
        table(spark, enumerate(scores), "row", "score"), "score", "standing"
    )
    lower_counts = [
        0 if score is None else sum(other is None or other < score for other in scores)
        for score in scores
    ]
    assert collect_sorted_rows(ranked_df, "row", "standing") == [
        (row_id, count / (len(scores) - 1)) for row_id, count in enumerate(lower_counts)
    ]


def test_top_decile_has_fewer_rows_by_percent_rank_than_by_percentile(spark):
    scores_df = spark.range(1, 11).select(F.col("id").cast("double").alias("score"))
    assert collect_sorted_rows(
        scores_df.filter(percent_rank_at_least(scores_df, "score", 0.9))
    ) == [(10,)]
    assert collect_sorted_rows(
        scores_df.filter(F.col("score") >= exact_percentile(scores_df, "score", 0.9))
    ) == [(9,), (10,)]
    assert collect_sorted_rows(
        with_percent_rank(scores_df.limit(1), "score", "standing"), "standing"
    ) == [(0,)]


def test_asof_join_matches_latest_record_at_or_before_timestamp(spark, draw):
    def random_timestamp():
        return draw.choice(
            [None, *(ago(minutes=20 * draw.randrange(30)) for _ in range(9))]
        )

    right_rows = [
        (draw.choice(["a", "b", None]), random_timestamp(), value)
        for value in range(40)
    ]
    left_rows = [
        (draw.choice(["a", "b", "c", None]), random_timestamp(), row_id)
        for row_id in range(80)
    ]
    joined_df = asof_join(
        table(spark, left_rows, "key", "at", "row"),
        table(spark, right_rows, "key", "time", "value"),
        ["key"],
        "at",
    )
    expected = [
        (
            row_id,
            max(
                (
                    (t, v)
                    for k, t, v in right_rows
                    if key and k == key and t and as_of and t <= as_of
                ),
                default=(0, None),
            )[1],
        )
        for key, as_of, row_id in left_rows
    ]
    assert collect_sorted_rows(joined_df, "row", "mark.value") == expected


def test_interval_join_returns_min_matching_value_across_time_scales(spark, draw):
    def random_timestamp():
        return ago(
            microseconds=draw.randrange(12) * draw.choice([1, 1, 10**6, 10**10, 10**15])
        )

    intervals = [
        (draw.randrange(12), random_timestamp(), random_timestamp(), value)
        for value in range(150)
    ]
    points = list({(draw.randrange(13), random_timestamp()) for _ in range(500)})
    joined_df = interval_join(
        table(spark, points, "key", "at"),
        table(spark, intervals, "key", "start", "end", "value"),
        ["key"],
        "at",
    )
    matches_by_point = {
        (key, ts): [
            v for k, start, end, v in intervals if k == key and start <= ts < end
        ]
        for key, ts in points
    }
    assert collect_sorted_rows(joined_df) == sorted(
        (*point, min(values)) for point, values in matches_by_point.items() if values
    )


@pytest.mark.parametrize("conditions", [{}, NO_BROADCAST])
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, draw, conditions
):
    chain_nodes = [f"n{i}" for i in draw.sample(range(60), 60)]
    star_nodes = [f"s{i}" for i in range(40)]
    edges = [
        *itertools.pairwise(chain_nodes),
        *((star_nodes[7], leaf) for leaf in star_nodes),
        ("x", "y"),
        ("y", "x"),
    ]
    nodes_by_component = defaultdict(list)
    with settings(spark, conditions):
        for node, component in collect_sorted_rows(
            connected_components(table(spark, edges, "node", "other"))
        ):
            nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        sorted(chain_nodes),
        sorted(star_nodes),
        ["x", "y"],
    ]


@pytest.mark.parametrize("conditions", [{}, NO_BROADCAST])
def test_page_rank_matches_power_iteration_with_hub_split_across_tasks(
    spark, draw, conditions
):
    node_count = 30
    pairs = {(0, target) for target in range(1, 25)} | {
        (draw.randrange(20), draw.randrange(25)) for _ in range(50)
    }
    edges = [(node, target, draw.randint(1, 5)) for node, target in pairs]
    adjacency = np.zeros((node_count, node_count))
    for node, target, weight in edges:
        adjacency[node, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected_ranks = np.full(node_count, 1 / node_count)
    for _ in range(7):
        expected_ranks = 0.15 / node_count + 0.85 * expected_ranks @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    nodes_df = spark.range(node_count).toDF("node")
    edges = table(spark, edges, "node", "target", "weight")
    with settings(spark, conditions):
        assert_same_rows(
            collect_sorted_rows(
                page_rank(nodes_df, edges, iterations=7, edges_per_task=5)
            ),
            list(enumerate(expected_ranks)),
        )


def test_page_rank_does_not_broadcast_ranks(spark):
    edges_df = spark.range(50).selectExpr(
        "id AS node", "(id + 1) % 50 AS target", "1 AS weight"
    )
    with executed_plans(spark) as plans:
        ranks = collect_sorted_rows(
            page_rank(edges_df.select("node"), edges_df, iterations=3)
        )
    assert_same_rows(ranks, [(node, 0.02) for node in range(50)])
    assert plans and not re.search(
        r"BroadcastExchange\nInput .*received", "".join(plans)
    )


@pytest.mark.parametrize("small_basket", [1, 5, 100])
def test_top_cooccurring_items_are_independent_of_basket_size_threshold(
    spark, draw, monkeypatch, small_basket
):
    monkeypatch.setattr("aislewise.algorithms.cooccurrence._ITEMS_PER_BLOCK", 7)
    baskets = [range(60), range(10, 50), range(0, 60, 2)]
    baskets += [draw.sample(range(30), draw.randint(1, 8)) for _ in range(25)]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    expected = []
    for item in range(60):
        top_items = sorted(
            (-count, other_item)
            for (source_item, other_item), count in pair_counts.items()
            if source_item == item and count > 1
        )[:3]
        expected += [
            (item, rank, other_item, -negated_count)
            for rank, (negated_count, other_item) in enumerate(top_items, 1)
        ]

    basket_items_df = table(
        spark,
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
        "basket",
        "item",
    )
    assert (
        collect_sorted_rows(
            top_cooccurring_items(basket_items_df, 3, small_basket),
            "item",
            "rank",
            "partner",
            "shared",
        )
        == expected
    )


def test_cooccurrence_avoids_pair_explosion_on_large_baskets(spark):
    basket_items_df = spark.range(60_000).select(
        (F.col("id") % 2).alias("basket"), F.floor(F.col("id") / 2).alias("item")
    )
    counts_df = (
        top_cooccurring_items(basket_items_df, 3).groupBy("partner", "shared").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 2, 29_999),
        (1, 2, 29_999),
        (2, 2, 29_999),
        (3, 2, 3),
    ]


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    """Generate unit vectors around 12 cluster centers. A third are identical, and a few are set to zero."""
    rng = np.random.default_rng(seed)
    vectors = np.random.default_rng(0).normal(size=(12, 16))[
        rng.integers(12, size=count)
    ]
    vectors += 0.6 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    vectors[1:40:4] = 0
    return vectors


def search(
    spark, queries: np.ndarray, items: np.ndarray, k: int, **options
) -> list[tuple]:
    queries_df = table(
        spark,
        [(f"{n:04}", v.tolist()) for n, v in enumerate(queries)],
        "query_id",
        "vector",
    )
    items_df = table(
        spark,
        [(f"{n:04}", v.tolist()) for n, v in enumerate(items)],
        "item_id",
        "vector",
    )
    centroids = fit_centroids(items_df)
    neighbors_df = nearest(
        queries_df, assign_cells(items_df, centroids), centroids, k, **options
    )
    neighbors = collect_sorted_rows(
        neighbors_df, "query_id", "rank", "item_id", "score"
    )
    return [
        (int(query_id), rank, int(item_id), score)
        for query_id, rank, item_id, score in neighbors
    ]


@pytest.mark.parametrize(
    ("block_rows", "item_count"), [(20_000, 9_000), (60, 900), (60, 3)]
)
def test_exact_search_matches_brute_force(spark, block_rows, item_count):
    queries = make_clustered_vectors(200, 1)
    items = make_clustered_vectors(item_count, 2)
    queries[50:70] *= -1
    scores = np.round(queries @ items.T, 9)
    expected = [
        (query_id, rank, item_id, scores[query_id, item_id])
        for query_id in range(len(queries))
        for rank, item_id in enumerate(
            np.argsort(-scores[query_id], kind="stable")[:5], 1
        )
    ]
    assert_same_rows(search(spark, queries, items, 5, block_rows=block_rows), expected)


@pytest.mark.parametrize("item_count", [20_000, 2_000, 12])
def test_approximate_search_returns_k_neighbors_with_exact_scores_and_target_recall(
    spark, item_count
):
    queries = make_clustered_vectors(600, 3)
    items = make_clustered_vectors(item_count, 4)
    scores = np.round(queries @ items.T, 9)
    fifth_best_scores = np.sort(scores, axis=1)[:, -5]
    neighbors = search(spark, queries, items, 5, reach=APPROXIMATE_REACH)
    assert [row[:2] for row in neighbors] == list(
        itertools.product(range(600), range(1, 6))
    )
    assert all(
        score == pytest.approx(scores[query_id, item_id], abs=1e-12)
        for query_id, _, item_id, score in neighbors
    )
    assert (
        np.mean(
            [
                score >= fifth_best_scores[query_id]
                for query_id, _, _, score in neighbors
            ]
        )
        >= 0.9
    )
