"""Partition unit or zero vectors into cells using spherical k-means over the full dataset."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Approximate number of vector-centroid cosine similarities computed per batch.
_MAX_COSINES_PER_BATCH = 1 << 20


def fit_centroids(items: DataFrame, iterations: int = 2) -> DataFrame:
    """Fit centroids to the materialized ``vector`` column and return ``(cell, center)`` rows.

    The cell ID is the hash of its centroid. Targets ``sqrt(n) / 4`` centroids, under 8,000 for a billion items.
    Search correctness does not depend on the centroids, and a few iterations give most of the speedup.
    """
    num_centroids = math.ceil(math.sqrt(items.count()) / 4)
    vectors = items.select("vector")
    centroids = _distinct_unit_vectors(
        to_matrix(
            vectors.distinct()
            .orderBy(F.xxhash64("vector"))
            .limit(num_centroids)
            .toArrow()["vector"]
        )
    )
    for _ in range(iterations if len(centroids) > 1 else 0):
        centroids = _distinct_unit_vectors(_sum_vectors_by_centroid(vectors, centroids))
    centroid_table = pa.table(
        {"center": pa.array(list(centroids), pa.list_(pa.float64()))}
    )
    return (
        items.sparkSession.createDataFrame(centroid_table)
        .select(F.xxhash64("center").alias("cell"), "center")
        .coalesce(1)
    )


def assign_cells(items: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``cell`` of the centroid nearest to each ``vector`` and the ``angle`` to that centroid."""
    centroid_table = centroids.toArrow()
    centroids_bc = items.sparkSession.sparkContext.broadcast(
        (centroid_table["cell"].to_numpy(), to_matrix(centroid_table["center"]))
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ids, centroid_matrix = centroids_bc.value
        for batch, cosines in iter_centroid_similarities(batches, centroid_matrix):
            assigned = batch.append_column(
                "cell", pa.array(cell_ids[cosines.argmax(axis=1)])
            )
            yield assigned.append_column("angle", pa.array(angle(cosines.max(axis=1))))

    return items.mapInArrow(
        assign_batches,
        StructType([*items.schema, *StructType.fromDDL("cell long, angle double")]),
    )


def iter_centroid_similarities(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows with their cosine similarities to all centroids, sized to bound memory use."""
    for batch in batches:
        chunk_size = max(1, _MAX_COSINES_PER_BATCH // len(centroids))
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, to_matrix(chunk["vector"]) @ centroids.T


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a NumPy matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 1)


def angle(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles in radians, clipping to [-1, 1] to absorb rounding error."""
    return np.arccos(np.clip(cosines, -1, 1))


def _distinct_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize and deduplicate vectors. Zero vectors are given an arbitrary direction."""
    vectors = vectors.copy()
    vectors[~vectors.any(axis=1), 0] = 1
    return np.unique(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), axis=0)


def _sum_vectors_by_centroid(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids_bc.value)
        for batch, cosines in iter_centroid_similarities(batches, centroids_bc.value):
            np.add.at(sums, cosines.argmax(axis=1), to_matrix(batch["vector"]))
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_indices, "part": sums.take(nonzero_indices)}
        )

    totals = (
        vectors.mapInArrow(compute_partial_sums, "place long, part double")
        .groupBy("place")
        .sum("part")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), centroids.size
    ).reshape(centroids.shape)
