"""Exact substring deduplication by suffix sorting: removes passages that appear in an earlier document.

Building a Burrows-Wheeler transform (BWT) column by column takes one pass per symbol of the longest string, so it
works best on many short strings. Documents are therefore hash-partitioned into *shards* and split into excerpts.
Each excerpt is routed to a *bucket* by its anchor, which co-locates all excerpts that could share a window.

1. Shards send their anchors, and buckets report which occur more than once. An excerpt with a unique anchor
   cannot contain a duplicate.
2. Shards deduplicate and send the remaining excerpts. Excerpts with a hot (``_CROWDED``) anchor are split into
   single windows, each routed by its own hash, so that a very common passage does not skew one bucket.
3. Buckets filter out excerpts that share an anchor but no window hash with another document. They build the BWT
   and longest common prefixes of the rest, use them to find the first document containing each window, and report
   which windows are duplicates.
4. Shards remove those windows.

Hashes are used only for routing and candidate selection; matches are decided on bytes. The texts are shuffled
once, and every shard stage reuses that shuffle output and recomputes the same excerpts from it.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    binary_array,
    to_byte_buffers,
    ragged_indices,
    hash_slices,
    list_array,
    lengths_to_offsets,
    rolling_hashes,
    run_offsets,
)
from aislewise.llm.collection_bwt import MAX_WIDTH, build_transforms
from aislewise.llm.documents import text_or_empty
from aislewise.llm.excerpts import Excerpts, split_excerpts, max_windows
from aislewise.llm.parcels import deserialize_records, serialize_records
from aislewise.sources.scratch import materialize, create_scratch_folder

_ALONE, _SHARED, _CROWDED = range(3)
_ANCHOR_DTYPE = np.dtype([("anchor", "<u4"), ("excerpts", "<u2")])
_MAX_DOC_ID = np.iinfo(np.int64).max

# Approximate collection size at which BWT construction fits in the CPU cache.
_STRINGS_PER_COLLECTION = 2_000

# Approximate batch size at which hashing and sorting the windows fits in the CPU cache.
_EXCERPTS_PER_BATCH = 400

# Smaller shards are not worth the overhead of a separate task.
_MIN_SHARD_BYTES = 256 << 10

# With more shards than this, a task processes several sequentially.
_MAX_TASKS = 100_000


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 8 << 20,
    crowd: int = 4_096,
    work_folder: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end`` exclusive) and
    the ``kept`` bytes, which may end mid-character. Texts are UTF-8, and matches are computed on the original input
    and never cross documents. Duplicates within a document, or between rows with the same id, are kept. A null id
    sorts last. Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged.
    Duplicate rows get identical results. Other columns are not read. Empty input returns no rows.

    A task holds about ``shard_bytes`` of text, a single longer text, or the equivalent in excerpts. An anchor with
    more than ``crowd`` excerpts is treated as a hot key. BWT files are written to ``work_folder``, which defaults
    to a folder in the shared scratch space. These three tuning parameters do not affect the result.
    """
    if min_bytes < 1 or min_bytes + max_windows(min_bytes) - 1 > MAX_WIDTH:
        raise ValueError(f"cannot index windows of {min_bytes} bytes")
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    hashed, total_bytes = _with_shard_hash(
        texts, F.length("text") + min_bytes, shard_bytes
    )
    n_shards = max(
        math.ceil(total_bytes / shard_bytes),
        min(spark.sparkContext.defaultParallelism, total_bytes // _MIN_SHARD_BYTES),
    )
    folder = work_folder or str(create_scratch_folder(spark).absolute()).replace(
        "s3a://", "s3://"
    )
    stages = _DedupStages(
        min_bytes, n_shards, min(crowd, np.iinfo(np.uint16).max - 1), folder
    )

    def group_by(key: str, rows: DataFrame) -> GroupedData:
        # Partition by id rather than by hash to distribute groups evenly across tasks.
        return rows.repartitionById(min(n_shards, _MAX_TASKS), key).groupBy(key)

    shards = group_by(
        "shard",
        hashed.select(
            "doc_id", "text", F.pmod("draw", F.lit(n_shards)).cast("int").alias("shard")
        ),
    )
    message_schema = "shard int, bucket int, {} binary".format
    anchors = _apply_to_groups(shards, stages.send_anchors, message_schema("anchors"))
    statuses = _apply_to_groups(
        group_by("bucket", anchors), stages.count_anchors, message_schema("standings")
    )
    excerpts = _cogroup_with_responses(
        shards,
        group_by("shard", statuses),
        stages.send_excerpts,
        message_schema("excerpts"),
    )
    repeats = _apply_to_groups(
        group_by("bucket", excerpts), stages.find_repeats, message_schema("repeats")
    )
    responses = group_by(
        "shard", statuses.unionByName(repeats, allowMissingColumns=True)
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return _cogroup_with_responses(shards, responses, stages.cut_repeats, schema)


def _with_shard_hash(
    texts: DataFrame, size: Column, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Add a uniform sharding key, ``draw``, that is stable across task retries. Return the rows and their total size.

    The key is the row hash, unless a row has enough duplicates to overflow a shard. Each of those duplicates gets
    its own key and is materialized so that the key stays stable.
    """
    hashed = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    key_stats = hashed.groupBy("draw").agg(
        F.sum(size).alias("size"), F.count("*").alias("rows")
    )
    is_hot = (F.col("rows") > 1) & (F.col("size") > shard_bytes)
    total_bytes, has_hot_keys = key_stats.agg(F.sum("size"), F.bool_or(is_hot)).first()
    if has_hot_keys:
        hot_keys = materialize(key_stats.filter(is_hot).select("draw"))
        salted = hashed.join(hot_keys, "draw", "semi").withColumn(
            "draw", F.xxhash64(F.monotonically_increasing_id())
        )
        hashed = hashed.join(hot_keys, "draw", "anti").unionByName(materialize(salted))
    return hashed, total_bytes or 1


def _apply_to_groups(
    groups: GroupedData, stage: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def apply(group: pa.Table) -> pa.Table:
        return stage(group)

    return groups.applyInArrow(apply, schema)


def _cogroup_with_responses(
    shards: GroupedData,
    responses: GroupedData,
    stage: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def apply(shard: pa.Table, shard_responses: pa.Table) -> pa.Table:
        return stage(shard, shard_responses)

    return shards.cogroup(responses).applyInArrow(apply, schema)


@dataclass(frozen=True)
class _DedupStages:
    """Per-shard and per-bucket deduplication stages. A response has one value per record sent, in the same order."""

    length: int
    buckets: int
    crowd: int
    folder: str

    @property
    def record(self) -> np.dtype:
        """The record dtype: a zero-padded excerpt and the smallest id of a document known to contain it."""
        width = self.length + max_windows(self.length) - 1
        return np.dtype(
            [
                ("doc_id", "<i8"),
                ("route", "<u8"),
                ("windows", "u1"),
                ("bytes", "u1", (width,)),
            ]
        )

    def send_anchors(self, docs: pa.Table) -> pa.Table:
        routes, counts = np.unique(
            self._routes(self._read(docs)[-1].anchors), return_counts=True
        )
        records = np.empty(len(routes), _ANCHOR_DTYPE)
        records["anchor"], records["excerpts"] = routes, np.minimum(
            counts, self.crowd + 1
        )
        return _route_to_buckets(docs, "anchors", records, routes)

    def count_anchors(self, messages: pa.Table) -> pa.Table:
        records, offsets = deserialize_records(messages["anchors"], _ANCHOR_DTYPE)
        groups = np.unique(records["anchor"], return_inverse=True)[1]
        totals = np.bincount(groups, records["excerpts"])[groups]
        statuses = np.select(
            [totals > self.crowd, totals > 1], [_CROWDED, _SHARED], _ALONE
        ).astype(np.uint8)
        return messages.select(["shard", "bucket"]).append_column(
            "standings", serialize_records(statuses, offsets)
        )

    def send_excerpts(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        _, candidates, is_hot = self._candidates(*self._read(docs), responses)
        excerpts, source_indices, _ = _deduplicate_excerpts(candidates)
        distinct_parts = _deduplicate_excerpts(
            self._split_crowded(excerpts, is_hot[source_indices])[0]
        )[0]
        return _route_to_buckets(
            docs, "excerpts", distinct_parts, distinct_parts["route"]
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        received, offsets = deserialize_records(messages["excerpts"], self.record)
        excerpts, _, inverse = _deduplicate_excerpts(received)
        rows = np.flatnonzero(self._may_share_window(excerpts))
        candidates = _take(excerpts, rows)
        excerpt_masks = np.zeros(len(excerpts), np.uint32)
        if len(candidates):
            for window, first_ids in enumerate(self._first_documents(candidates).T):
                excerpt_masks[rows] |= (first_ids < candidates["doc_id"]).astype(
                    np.uint32
                ) << window
        repeat_masks = _propagate_repeats(excerpt_masks, excerpts, received, inverse)
        return messages.select(["shard", "bucket"]).append_column(
            "repeats", serialize_records(repeat_masks, offsets)
        )

    def cut_repeats(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        ids, data, text_offsets, all_excerpts = self._read(docs)
        starts, candidates, is_hot = self._candidates(
            ids, data, text_offsets, all_excerpts, responses
        )
        excerpts, source_indices, excerpt_inverse = _deduplicate_excerpts(candidates)
        parts, parents, window_offsets = self._split_crowded(
            excerpts, is_hot[source_indices]
        )
        distinct_parts, _, part_inverse = _deduplicate_excerpts(parts)

        part_masks = _propagate_repeats(
            _deserialize_responses(responses, "repeats", np.uint32),
            distinct_parts,
            parts,
            part_inverse,
        )
        excerpt_masks = np.zeros(len(excerpts), np.uint32)
        np.bitwise_or.at(
            excerpt_masks, parents, part_masks << window_offsets.astype(np.uint32)
        )
        repeat_masks = _propagate_repeats(
            excerpt_masks, excerpts, candidates, excerpt_inverse
        )
        set_bits = np.flatnonzero(
            np.unpackbits(repeat_masks.astype("<u4").view(np.uint8), bitorder="little")
        )
        return _remove_windows(
            ids,
            data,
            text_offsets,
            starts[set_bits >> 5] + (set_bits & 31),
            self.length,
        )

    def _read(
        self, docs: pa.Table
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, Excerpts]:
        """Return a shard's ids, bytes, text offsets and excerpts, sorted to be independent of input row order."""
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        data, text_offsets = to_byte_buffers(docs["text"].combine_chunks())
        return (
            docs["doc_id"].combine_chunks(),
            data,
            text_offsets,
            split_excerpts(data, text_offsets, self.length),
        )

    def _routes(self, hashes: np.ndarray) -> np.ndarray:
        """Build routing keys: the high 32 bits hold the bucket, and the low 32 distinguish anchors within it."""
        return (hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF

    def _candidates(
        self,
        ids: pa.Array,
        data: np.ndarray,
        text_offsets: np.ndarray,
        excerpts: Excerpts,
        responses: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offsets, records and hot-anchor mask of the excerpts whose anchor is not unique."""
        routes = self._routes(excerpts.anchors)
        statuses = _deserialize_responses(responses, "standings", np.uint8)[
            np.unique(routes, return_inverse=True)[1]
        ]
        selected = np.flatnonzero(statuses != _ALONE)
        starts = excerpts.starts[selected]
        window_counts = excerpts.windows[selected]
        records = self._records(data, starts, window_counts)
        records["doc_id"] = ids.fill_null(_MAX_DOC_ID).to_numpy()[
            excerpts.texts[selected]
        ]
        records["route"] = routes[selected]
        return starts, records, statuses[selected] == _CROWDED

    def _records(
        self, data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        records = np.zeros(len(starts), self.record)
        width = records["bytes"].shape[1]
        byte_mask = np.tri(width + 1, width, -1, np.uint8)[
            window_counts + self.length - 1
        ]
        records["bytes"] = (
            sliding_window_view(np.pad(data, (0, width)), width)[starts] * byte_mask
        )
        records["windows"] = window_counts
        return records

    def _split_crowded(
        self, excerpts: np.ndarray, is_hot: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split excerpts with a hot anchor into single windows, leaving the others intact.

        Returns the resulting parts, each part's parent excerpt index and its offset within that parent.
        """
        parents, window_offsets = ragged_indices(
            np.where(is_hot, excerpts["windows"], 1)
        )
        parts = _take(excerpts, parents)
        hot_rows = np.flatnonzero(is_hot[parents])
        data = excerpts.view(np.uint8)
        starts = (
            parents[hot_rows] * excerpts.itemsize
            + self.record.fields["bytes"][1]
            + window_offsets[hot_rows]
        )
        windows = self._records(data, starts, np.ones(len(hot_rows), np.int64))
        windows["doc_id"] = parts["doc_id"][hot_rows]
        windows["route"] = self._routes(hash_slices(data, starts, starts + self.length))
        parts[hot_rows] = windows
        return parts, parents, window_offsets

    def _may_share_window(self, excerpts: np.ndarray) -> np.ndarray:
        """Return a mask of the excerpts that share a window hash with another document. Input must be sorted by route.

        The larger the corpus, the more anchors repeat by chance in phrases shorter than a window.
        """
        is_candidate = np.zeros(len(excerpts), bool)
        offsets = run_offsets(excerpts["route"])
        for start, end in itertools.pairwise(
            offsets[run_offsets(offsets[:-1] // _EXCERPTS_PER_BATCH)]
        ):
            batch = excerpts[start:end]
            rows, window_offsets = ragged_indices(batch["windows"].astype(np.int64))
            hashes = rolling_hashes(
                batch["bytes"].T.astype(np.uint64, order="C"), self.length
            )[window_offsets, rows]
            order = np.argsort(hashes)
            rows = rows[order]
            runs = run_offsets(hashes[order])
            ids = batch["doc_id"][rows]
            in_multiple_docs = np.minimum.reduceat(
                ids, runs[:-1]
            ) < np.maximum.reduceat(ids, runs[:-1])
            is_candidate[start + rows[np.repeat(in_multiple_docs, np.diff(runs))]] = (
                True
            )
        return is_candidate

    def _first_documents(self, excerpts: np.ndarray) -> np.ndarray:
        """Return, for each window of each excerpt, the smallest id of a document containing the same bytes."""
        first_ids = np.full(
            (len(excerpts), max_windows(self.length)), _MAX_DOC_ID, order="F"
        )
        collections = _split_into_collections(excerpts)
        window_counts = [
            excerpts["windows"][rows].astype(np.int64) for rows in collections
        ]
        strings = [
            excerpts["bytes"][rows, : counts.max() + self.length - 1]
            for rows, counts in zip(collections, window_counts)
        ]
        for index, bwt in build_transforms(strings, self.folder):
            classes = bwt.window_classes(self.length)
            rows, starts = np.nonzero(
                np.arange(classes.shape[1]) < window_counts[index][:, None]
            )
            classes, rows = classes[rows, starts], collections[index][rows]
            min_doc_ids = np.full(classes.max() + 1, _MAX_DOC_ID)
            np.minimum.at(min_doc_ids, classes, excerpts["doc_id"][rows])
            first_ids[rows, starts] = min_doc_ids[classes]
        return first_ids


def _split_into_collections(excerpts: np.ndarray) -> list[np.ndarray]:
    """Group route-sorted excerpts of similar length into collections of row indices, never splitting a route."""
    offsets = run_offsets(excerpts["route"])
    length_order = np.argsort(
        np.maximum.reduceat(excerpts["windows"], offsets[:-1]), kind="stable"
    )
    route_sizes = np.diff(offsets)[length_order]
    route_indices, positions = ragged_indices(route_sizes)
    rows = offsets[length_order][route_indices] + positions
    collection_offsets = run_offsets(
        lengths_to_offsets(route_sizes)[route_indices] // _STRINGS_PER_COLLECTION
    )
    return [rows[start:end] for start, end in itertools.pairwise(collection_offsets)]


def _deduplicate_excerpts(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate excerpt records by content, keeping the smallest document id.

    Returns the distinct excerpts sorted by route, the index of one source record for each, and the inverse indices
    mapping each record to its distinct excerpt.
    """
    contents = records.view(np.uint8).reshape(-1, records.itemsize)[
        :, records.dtype.fields["windows"][1] :
    ]
    encoded = binary_array(
        contents.ravel(), np.arange(len(records) + 1) * contents.shape[1]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    source_indices = np.empty(len(encoded.dictionary), np.int64)
    source_indices[codes] = np.arange(len(codes))
    order = np.argsort(records["route"][source_indices], kind="stable")
    source_indices = source_indices[order]
    inverse = np.argsort(order)[codes]
    min_doc_ids = np.full(len(source_indices), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, inverse, np.ascontiguousarray(records["doc_id"]))
    distinct = _take(records, source_indices)
    distinct["doc_id"] = min_doc_ids
    return distinct, source_indices, inverse


def _take(records: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Copy the selected records as raw bytes, which is many times faster than copying field by field."""
    return records.view(f"V{records.itemsize}").take(rows).view(records.dtype)


def _propagate_repeats(
    masks: np.ndarray, distinct: np.ndarray, records: np.ndarray, inverse: np.ndarray
) -> np.ndarray:
    """Map repeated-window bitmasks from distinct excerpts back to their source records.

    If an earlier document contains the same excerpt, all of the record's windows are marked as repeats.
    """
    full_masks = ((1 << records["windows"].astype(np.int64)) - 1).astype(np.uint32)
    return np.where(
        records["doc_id"] > distinct["doc_id"][inverse], full_masks, masks[inverse]
    )


def _route_to_buckets(
    docs: pa.Table, name: str, records: np.ndarray, routes: np.ndarray
) -> pa.Table:
    buckets = (routes >> 32).astype(np.int32)
    offsets = run_offsets(buckets)
    shard_ids = pa.repeat(docs["shard"][0], len(offsets) - 1)
    return pa.table(
        {
            "shard": shard_ids,
            "bucket": buckets[offsets[:-1]],
            name: serialize_records(records, offsets),
        }
    )


def _deserialize_responses(responses: pa.Table, name: str, dtype: type) -> np.ndarray:
    return deserialize_records(
        responses.sort_by("bucket")[name].drop_null(), np.dtype(dtype)
    )[0]


def _remove_windows(
    ids: pa.Array,
    data: np.ndarray,
    text_offsets: np.ndarray,
    window_starts: np.ndarray,
    length: int,
) -> pa.Table:
    """Remove the windows at the ascending byte offsets ``window_starts``, returning removed spans and kept bytes."""
    rows = np.searchsorted(text_offsets[1:-1], window_starts, "right")
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(window_starts) > length) | (np.diff(rows) > 0)
    rows = rows[is_boundary[:-1]]
    starts = window_starts[is_boundary[:-1]]
    ends = window_starts[is_boundary[1:]] + length
    span_offsets = np.searchsorted(rows, np.arange(len(text_offsets)))

    segment_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    kept = data[np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)]
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": np.diff(text_offsets),
            "spans": list_array(
                span_offsets,
                {
                    "start": starts - text_offsets[rows],
                    "end": ends - text_offsets[rows],
                },
            ),
            "kept": binary_array(
                kept, text_offsets - lengths_to_offsets(ends - starts)[span_offsets]
            ).cast(pa.binary()),
        }
    )
