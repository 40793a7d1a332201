"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Texts whose signatures match in a band share a bucket. A cluster is a connected component of the verified
matches within buckets. Buckets are neither capped in size nor expanded into all pairs:

1. Collapse exact duplicates into one node.
2. Compare each member with its bucket's representative (smallest id). This merges large clusters in linear time.
3. Keep only buckets that still span several clusters, and only members that share enough shingle weight with
   other clusters to reach the threshold. This prunes unrelated texts that merely share a passage.
4. Compare the rest in size-bounded tiles (block pairs), skipping pairs within the bucket's largest cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.graph import connected_components
from aislewise.algorithms.ranking import first_per_group
from aislewise.llm.arrays import GOLDEN_RATIO_64, list_array, mix64
from aislewise.llm.documents import (
    Columns,
    apply_block_udf,
    select_id_and_text,
    text_or_empty,
    nest_row_with_keys,
)
from aislewise.llm.shingles import prob_min_hash, weighted_shingles
from aislewise.sources.scratch import materialize

# Floating-point tolerance for comparing similarity bounds with the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: texts match if their similarity over shingles of ``words`` words is at least ``threshold``.

    A pair with similarity s shares a bucket with probability ``1 - (1 - s ** rows) ** bands``: by default 0.9998
    at the threshold, and 0.9999991 at 0.85. A tile holds about ``2 * block`` texts.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 36
    rows: int = 7
    block: int = 128


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``is_duplicate`` flag.

    Words are split on ASCII whitespace and lowercased; shingles are weighted by frequency. A text shorter than
    one shingle only matches texts with the same words, and null, empty and blank texts form one cluster.
    A row is a duplicate unless its id equals ``class_id``. Rows with a null id are clustered by text as usual;
    a cluster of only such rows has a null id. Identical rows get identical results. Texts are compared in full,
    the threshold is inclusive, other columns are not read, and empty input returns no rows.
    """
    sketches = _compute_lsh_buckets(docs, config)
    return sketches.join(
        _assign_duplicate_clusters(docs, sketches, config), "digest"
    ).select(
        "doc_id",
        "class_id",
        (~F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns, choosing the smallest id (nulls last)."""
    representatives = _assign_duplicate_clusters(
        docs, _compute_lsh_buckets(docs, config), config
    ).filter("is_first")
    return (
        _deduplicate_by_digest(docs)
        .join(representatives, "digest", "semi")
        .select("row.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def _deduplicate_by_digest(docs: DataFrame) -> DataFrame:
    """Keep one ``row`` per ``digest``. Each task deduplicates its own partition before the shuffle."""
    return first_per_group(
        nest_row_with_keys(docs, _text_digest(), F.col("doc_id")),
        ["digest"],
        [F.asc_nulls_last("doc_id")],
    )


def _compute_lsh_buckets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_bands(texts: pa.Array) -> Columns:
        num_hashes = config.bands * config.rows
        signatures = prob_min_hash(weighted_shingles(texts, config.words), num_hashes)
        band_hashes = (
            mix64(signatures + np.arange(num_hashes, dtype=np.uint64) * GOLDEN_RATIO_64)
            .reshape(-1, config.rows)
            .sum(axis=1)
        )
        return {
            "buckets": list_array(
                np.arange(len(texts) + 1) * config.bands, band_hashes.view(np.int64)
            )
        }

    buckets = apply_block_udf(hash_bands, "buckets array<long>", "text")["buckets"]
    return materialize(
        select_id_and_text(docs).select(
            "doc_id", _text_digest(), buckets.alias("buckets")
        )
    )


def _assign_duplicate_clusters(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each ``digest`` a ``class_id``, setting ``is_first`` on one digest per cluster that has that id.

    Aggregates are materialized before being joined back, so that Spark can split skewed partitions for hot keys.
    """
    distinct_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    sort_key = F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max))
    nodes = materialize(
        distinct_sketches.withColumns(
            {"node": F.monotonically_increasing_id(), "age": sort_key}
        )
    )

    node_buckets = nodes.select("node", "age", F.explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min_by("node", "age").alias("oldest"), F.count("*").alias("size")
    )
    shared_buckets = materialize(bucket_stats.filter(F.col("size") > 1).drop("size"))
    members = materialize(node_buckets.drop("age").join(shared_buckets, "bucket"))
    candidates = materialize(
        nodes.select("node", "digest").join(members, "node", "semi")
    )
    distinct_docs = _deduplicate_by_digest(docs.select("doc_id", "text"))
    texts = materialize(
        distinct_docs.join(candidates, "digest").select("node", "row.text")
    )

    non_representatives = members.filter(F.col("node") != F.col("oldest"))
    initial_components = connected_components(
        _match_to_oldest(non_representatives, texts, config)
    )
    remaining_candidates = _filter_candidates(
        _with_component(non_representatives.drop("oldest"), initial_components),
        texts,
        config,
    )
    merged_components = connected_components(
        _match_block_pairs(remaining_candidates, texts, config)
    )

    initial_labels = (
        _with_component(nodes.drop("buckets"), initial_components)
        .drop("node")
        .withColumnRenamed("component", "node")
    )
    final_labels = materialize(_with_component(initial_labels, merged_components))
    representatives = materialize(
        final_labels.groupBy("component").agg(
            F.min(F.struct("age", "digest", "doc_id")).alias("first")
        )
    )
    is_first = (F.col("digest") == F.col("first.digest")).alias("is_first")
    return materialize(
        final_labels.join(representatives, "component").select(
            "digest", F.col("first.doc_id").alias("class_id"), is_first
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _match_to_oldest(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def score_pairs(left_texts: pa.Array, right_texts: pa.Array) -> Columns:
        encoded = right_texts.dictionary_encode()
        shingles = weighted_shingles(
            pa.concat_arrays([left_texts, encoded.dictionary]), config.words
        )
        return {
            "similarity": [
                shingles.similarity(*pair)
                for pair in enumerate(len(left_texts) + encoded.indices.to_numpy())
            ]
        }

    pairs = members.select("node", F.col("oldest").alias("other")).distinct()
    text_pairs = pairs.join(texts.toDF("other", "other_text"), "other").join(
        texts, "node"
    )
    similarity = apply_block_udf(
        score_pairs, "similarity double", "text", text_or_empty("other_text")
    )["similarity"]
    scored_pairs = materialize(
        text_pairs.select("node", "other", similarity.alias("similarity"))
    )
    return scored_pairs.filter(F.col("similarity") >= config.threshold).select(
        "node", "other"
    )


def _filter_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that could still match a member of another component in the same bucket.

    Similarity is bounded above by the fraction of either text's weight that falls on shared shingles.
    """

    def compute_shingle_weights(block: pa.Array) -> Columns:
        ids, weights, _, offsets = weighted_shingles(block, config.words)
        return {
            "all": list_array(
                offsets, {"shingle": ids.view(np.int64), "share": weights}
            )
        }

    candidates = materialize(
        _filter_multi_component_keys(materialize(members), "bucket")
    )
    shingle_weights = apply_block_udf(
        compute_shingle_weights, "all array<struct<shingle long, share double>>", "text"
    )["all"]
    candidate_texts = (
        candidates.select("node", "component").distinct().join(texts, "node")
    )
    shingles = materialize(
        candidate_texts.select("node", "component", F.inline_outer(shingle_weights))
    )
    shared_weights = (
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
    )
    return materialize(
        candidates.join(
            shared_weights.filter(F.col("share") >= config.threshold - _TOLERANCE),
            "node",
            "semi",
        )
    )


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one component."""
    key_flags = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("spans")
    )
    return df.join(materialize(key_flags.filter("spans")), key, "semi")


def _match_block_pairs(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between components. A tile pairs two blocks of a bucket, at most one from its largest component."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, config)

    component_sizes = members.groupBy("bucket", "component").count()
    layouts = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest"),
        F.ceil(F.max("count") / config.block).alias("inner"),
        F.ceil((F.sum("count") - F.max("count")) / config.block).alias("outer"),
    )
    # The largest component's blocks are numbered last, so a tile's lower block always comes from the other components.
    node_hash = F.xxhash64("node")
    num_largest_blocks = F.col("inner")
    num_other_blocks = F.col("outer")
    in_largest = F.col("component") == F.col("largest")
    block_id = F.when(
        in_largest, num_other_blocks + F.pmod(node_hash, num_largest_blocks)
    ).otherwise(F.pmod(node_hash, num_other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, num_other_blocks).otherwise(
            num_other_blocks + num_largest_blocks
        )
        - 1,
    )
    return (
        members.join(materialize(layouts.filter(num_other_blocks > 0)), "bucket")
        .join(texts, "node")
        .select(
            "bucket",
            "component",
            "text",
            block_id.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("bucket", "low", "high")
        .applyInArrow(find_edges, "node long, other long")
    )


def _link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return enough edges to connect all matches between the tile's two blocks, or within its single block."""
    shingles = weighted_shingles(
        tile["text"].combine_chunks().fill_null(""), config.words
    )
    block_ids = tile["block"].to_numpy()
    components = tile["component"].to_numpy().copy()
    codes = np.unique(shingles.ids, return_inverse=True)[1]
    in_high_block = block_ids == tile["high"][0].as_py()
    edges = []
    for left in np.flatnonzero(block_ids == tile["low"][0].as_py()):
        is_candidate = in_high_block & (components != components[left])
        if not is_candidate.any():
            continue
        left_slice = slice(shingles.offsets[left], shingles.offsets[left + 1])
        matched_weights = np.bincount(
            codes[left_slice], shingles.shares[left_slice], codes.max() + 1
        )[codes]
        left_overlap, right_overlap = (
            np.add.reduceat(weights, shingles.offsets[:-1])
            for weights in (matched_weights, shingles.shares * (matched_weights > 0))
        )
        # Given each text's weight on shared shingles, similarity is at most 1 / (1 / left_overlap + 1 / right_overlap - 1).
        may_match = (left_overlap > 0) & (
            left_overlap * right_overlap
            >= (config.threshold - _TOLERANCE)
            * (left_overlap + right_overlap - left_overlap * right_overlap)
        )
        for right in np.flatnonzero(is_candidate & may_match):
            if (
                components[right] != components[left]
                and shingles.similarity(left, right) >= config.threshold
            ):
                edges.append((components[left], components[right]))
                components[components == components[right]] = components[left]
    return pa.table(
        dict(zip(("node", "other"), np.array(edges, np.int64).reshape(-1, 2).T))
    )
