"""K-nearest-neighbor search by cosine similarity, using one algorithm for any number of queries and items.

Items are partitioned into cells around centroids. Each query first probes its nearest cell to get a lower
bound on its neighbors' scores. It then searches the cells that could contain an item meeting that bound,
pruning by cell radius and by distance to each cell's boundary with the nearest cell. Each task multiplies
two blocks of bounded size and emits only the top ``k`` per query.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from aislewise.algorithms.cells import iter_centroid_similarities, angle, to_matrix
from aislewise.algorithms.ranking import top_k
from aislewise.sources.scratch import materialize

# Cosine scores are rounded to this many decimals so that identical vectors tie exactly.
SCORE_DECIMALS = 9

# How far to search across a cell boundary, as a fraction of the distance to the k-th neighbor. In high dimensions
# a neighbor rarely lies directly across the boundary, so a small fraction still gives high recall.
EXACT_REACH = 1.0
APPROXIMATE_REACH = 0.35

# Approximate number of scores computed per batch, sized to fit in the CPU cache.
_MAX_SCORES_PER_BATCH = 1 << 17
# Upper bound on the angular error caused by rounding a score.
_TOLERANCE = 1e-4

_QUERY_COLUMNS = ["query_id", "vector", "excluded"]
_ROUTED_QUERY_SCHEMA = "query_id string, vector array<double>, excluded array<string>, floor double, cells array<long>"


class _CellIndex(NamedTuple):
    """Metadata for the non-empty cells, whose count grows with the square root of the item count."""

    names: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    centers: np.ndarray


def nearest(
    queries: DataFrame,
    items: DataFrame,
    centroids: DataFrame,
    k: int,
    reach: float = EXACT_REACH,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return the ``k`` nearest items per query as ``(query_id, item_id, score, rank)``, breaking ties by lowest ID.

    ``queries`` has ``query_id``, ``vector`` and optionally ``excluded``, the item IDs to omit. ``items`` has
    ``item_id`` and ``vector`` and is already assigned to the cells of ``centroids``. IDs are unique strings, and
    vectors have norm 1 or 0. Lowering ``reach`` can reduce recall, but not the result count or score accuracy.
    """
    max_duplicates = k
    if "excluded" in queries.columns:
        max_duplicates += queries.agg(F.max(F.size("excluded"))).first()[0] or 0
    else:
        queries = queries.withColumn("excluded", F.array().cast("array<string>"))
    # Ties are broken by lowest ID, so only the first few duplicates of a vector can be returned.
    pruned_items = top_k(
        items, [F.xxhash64("vector"), "vector"], ["item_id"], max_duplicates
    )
    items = materialize(pruned_items.select("item_id", "vector", "cell", "angle"))
    cell_stats = (
        items.groupBy("cell")
        .agg(F.count("*").alias("size"), F.max("angle"))
        .join(centroids, "cell")
        .toArrow()
    )
    if not len(cell_stats):
        queries = queries.limit(0)
    index_arrays = (
        *(column.to_numpy() for column in cell_stats.columns[:3]),
        to_matrix(cell_stats["center"]),
    )
    index_bc = items.sparkSession.sparkContext.broadcast(index_arrays)

    def route_to_initial_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = _CellIndex(*index_bc.value)
        for batch, cosines in iter_centroid_similarities(batches, cells.centers):
            initial_cell_indices = np.where(
                cells.sizes >= k, cosines, cosines - 2
            ).argmax(axis=1)
            with_bounds = batch.append_column(
                "floor", pa.array(np.full(len(batch), -1.0))
            )
            yield _route_queries(
                with_bounds,
                cells,
                np.arange(len(cells.names)) == initial_cell_indices[:, None],
            )

    def route_to_candidate_cells(
        query_block: pa.Table, item_block: pa.Table
    ) -> pa.Table:
        cells = _CellIndex(*index_bc.value)
        scores = _top_k_matches(query_block, item_block, k)[1]
        min_scores = (
            np.maximum(scores[:, -1], -1)
            if scores.shape[1] == k
            else np.full(len(query_block), -1.0)
        )
        with_bounds = query_block.select(_QUERY_COLUMNS).append_column(
            "floor", [min_scores]
        )
        routed_batches = [
            _route_queries(
                batch,
                cells,
                _candidate_cell_mask(batch, cosines, cells, reach)
                | (cells.names == query_block["cell"][0].as_py()),
            )
            for batch, cosines in iter_centroid_similarities(
                with_bounds.to_batches(), cells.centers
            )
        ]
        return pa.Table.from_batches(
            routed_batches,
            with_bounds.schema.append(pa.field("cells", pa.list_(pa.int64()))),
        )

    def find_matches(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        item_ids, scores = _top_k_matches(query_block, item_block, k)
        meets_bound = scores >= query_block["floor"].to_numpy()[:, None]
        query_ids = query_block["query_id"].take(np.nonzero(meets_bound)[0])
        return pa.table(
            {
                "query_id": query_ids,
                "item_id": item_ids.filter(meets_bound.ravel()),
                "score": scores[meets_bound],
            }
        )

    cogroup_with_items = partial(
        _cogroup_by_cell_block,
        items,
        items.sparkSession.createDataFrame(cell_stats.select(["cell", "size"])),
        block_rows,
    )
    routed = cogroup_with_items(
        queries.select(_QUERY_COLUMNS).mapInArrow(
            route_to_initial_cell, _ROUTED_QUERY_SCHEMA
        ),
        one_block=True,
    ).applyInArrow(route_to_candidate_cells, _ROUTED_QUERY_SCHEMA)
    matches = cogroup_with_items(routed).applyInArrow(
        find_matches, "query_id string, item_id string, score double"
    )
    return top_k(matches, ["query_id"], [F.desc("score"), "item_id"], k)


def _candidate_cell_mask(
    queries: pa.RecordBatch, cosines: np.ndarray, cells: _CellIndex, reach: float
) -> np.ndarray:
    """Flag the cells that could meet each query's score bound, or all cells if it has fewer than ``k`` matches."""
    min_scores = queries["floor"].to_numpy()[:, None]
    within_radius = angle(cosines) - cells.radii <= angle(min_scores) + _TOLERANCE
    # The boundary between two cells is the hyperplane halfway between their centroids.
    centroid_distances = _chord_distance(
        cells.centers[cosines.argmax(axis=1)] @ cells.centers.T
    )
    near_boundary = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= reach * _chord_distance(min_scores) * centroid_distances + _TOLERANCE
    )
    return within_radius & (near_boundary | (min_scores <= -1))


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _route_queries(
    queries: pa.RecordBatch, cells: _CellIndex, cell_mask: np.ndarray
) -> pa.RecordBatch:
    offsets = np.concatenate([[0], cell_mask.sum(axis=1).cumsum()])
    return queries.append_column(
        "cells",
        pa.ListArray.from_arrays(offsets, cells.names[np.nonzero(cell_mask)[1]]),
    )


def _cogroup_by_cell_block(
    items: DataFrame,
    sizes: DataFrame,
    block_rows: int,
    routed: DataFrame,
    one_block: bool = False,
) -> PandasCogroupedOps:
    """Cogroup queries and items by cell, splitting large cells into blocks. ``one_block`` keeps one item block each."""
    cell_queries = (
        materialize(routed).withColumn("cell", F.explode("cells")).drop("cells")
    )
    query_blocks = cell_queries.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("query_blocks")
    )
    item_blocks = sizes.select(
        "cell", F.ceil(F.col("size") / block_rows).alias("item_blocks")
    )
    # Small enough to broadcast: one row per cell.
    block_counts = F.broadcast(query_blocks.join(F.broadcast(item_blocks), "cell"))

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.join(block_counts, "cell")
            .withColumn(
                f"{side}_block",
                F.pmod(F.xxhash64(f"{side}_id"), F.col(f"{side}_blocks")),
            )
            .withColumn(
                f"{other_side}_block",
                F.expr(f"explode(sequence(0, {other_side}_blocks - 1))"),
            )
            .where(F.lit(not one_block) | (F.col("item_block") == 0))
            .drop("query_blocks", "item_blocks")
        )

    block_keys = ["cell", "query_block", "item_block"]
    return (
        assign_blocks(cell_queries, "query", "item")
        .groupBy(block_keys)
        .cogroup(assign_blocks(items, "item", "query").groupBy(block_keys))
    )


def _top_k_matches(
    queries: pa.Table, items: pa.Table, k: int
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return a block's top ``k`` item IDs, flattened in query order, and scores. Excluded items score ``-inf``."""
    k = min(k, items.num_rows)
    items = items.select(["item_id", "vector"]).sort_by("item_id")
    item_indices = np.zeros((queries.num_rows, k), np.int64)
    scores = np.zeros((queries.num_rows, k))
    if scores.size:
        excluded = queries["excluded"].combine_chunks()
        excluded_cols = pc.index_in(
            excluded.flatten(), items["item_id"].combine_chunks()
        )
        excluded_rows = (
            pc.list_parent_indices(excluded).filter(excluded_cols.is_valid()).to_numpy()
        )
        excluded_cols = excluded_cols.drop_null().to_numpy()

        scale = 10.0**SCORE_DECIMALS
        query_matrix = to_matrix(queries["vector"]) * scale
        item_matrix = np.ascontiguousarray(to_matrix(items["vector"]).T)
        batch_size = max(16, _MAX_SCORES_PER_BATCH // items.num_rows)
        for start in range(0, len(query_matrix), batch_size):
            score_matrix = query_matrix[start : start + batch_size] @ item_matrix
            np.rint(score_matrix, out=score_matrix)
            exclusion_slice = slice(
                *np.searchsorted(excluded_rows, [start, start + batch_size])
            )
            score_matrix[
                excluded_rows[exclusion_slice] - start, excluded_cols[exclusion_slice]
            ] = -np.inf
            rows = np.arange(len(score_matrix))
            for rank in range(k):
                # Items are sorted by ID, so argmax breaks ties by lowest ID.
                best_cols = score_matrix.argmax(axis=1)
                item_indices[start + rows, rank] = best_cols
                scores[start + rows, rank] = score_matrix[rows, best_cols] / scale + 0.0
                score_matrix[rows, best_cols] = -np.inf
    return items["item_id"].take(item_indices.ravel()), scores
