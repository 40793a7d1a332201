"""Pack documents into training sequences, splitting only those that are longer than a sequence.

Packing is global. Spark builds a histogram of piece lengths with at most ``capacity`` entries, the sequences are
planned from that histogram, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aislewise.algorithms.running import with_running_aggregate
from aislewise.algorithms.sizing import get_shuffle_partitions
from aislewise.llm.arrays import (
    binary_array,
    to_byte_buffers,
    ragged_indices,
    lengths_to_offsets,
)
from aislewise.llm.bin_patterns import best_fit_patterns, find_dominant_patterns
from aislewise.llm.documents import Columns, select_id_and_text, map_blocks
from aislewise.llm.pretokens import (
    TOKEN_ID_DTYPE,
    encode,
    load_tokenizer,
    broadcast_tokenizer,
    split_pretokens,
)
from aislewise.sources.scratch import materialize

CAPACITY = 2_048

_BLOCK_BYTES = 6 << 20

# Size limit of the per-task pre-token cache. It keeps the first pre-tokens seen, which include the common ones.
_ENCODER_CACHE_BYTES = 32 << 20

_SLOT_FIELDS = (
    "size",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
    "dominant",
)


def split_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only ``eos_token_id``.
    Duplicate rows and rows with a null id each produce their own pieces, other columns are not read, and empty
    input returns no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for block in blocks:
            encoder = encoder or _CachingEncoder(
                load_tokenizer(tokenizer_broadcast.value)
            )
            ids, offsets = encoder.encode(block["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            token_counts = np.diff(offsets) + 1
            row_indices, piece_indices = ragged_indices(-(-token_counts // capacity))
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield {
                "doc_id": block["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": binary_array(
                    ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                ),
            }

    schema_ddl = "doc_id long, piece int, start long, length long, ids binary"
    return map_blocks(
        select_id_and_text(docs), tokenize_and_split, schema_ddl, _BLOCK_BYTES
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of at most ``capacity`` tokens.

    Adds or replaces ``sequence_id`` (zero-based), ``offset`` (contiguous from 0) and ``dominant`` (true for sequences
    fixed by the dominance reduction, false for best fit). Ties and duplicate rows each get their own position.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset", "dominant"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Most pieces may share one length, so rank them in hash buckets to avoid skew.
    hashed_rows = materialized.select(
        F.struct("*").alias("row"),
        "length",
        F.xxhash64("*").alias("draw"),
        F.lit(1).alias("one"),
    )
    hash_bucket = F.pmod("draw", F.lit(get_shuffle_partitions(hashed_rows)))
    ranked = with_running_aggregate(
        hashed_rows,
        "rank",
        F.sum,
        "one",
        groups=["length"],
        slices=hash_bucket,
        order=["draw"],
    )

    # Safe to broadcast: the plan has a few patterns per length, so the capacity bounds its size.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_plan_slots(histogram, capacity))
    )
    rank = F.coalesce("rank", F.lit(0))
    in_slot = (
        (F.col("length") == F.col("size"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    return (
        ranked.join(slots, in_slot)
        .withColumn("place", rank - F.col("first_rank"))
        .select(
            "row.*",
            F.expr("first_sequence + place DIV per_sequence").alias("sequence_id"),
            F.expr("first_offset + place % per_sequence * size").alias("offset"),
            F.col("dominant").cast("boolean"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and the ``lengths`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


class _CachingEncoder:
    """Per-task encoder for blocks of texts that calls the tokenizer only for uncached pre-tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pretokens, codes, offsets = split_pretokens(texts)
        cache_indices = (
            pc.index_in(pretokens, self._known).fill_null(-1).to_numpy().copy()
        )
        is_miss = cache_indices < 0
        misses = pretokens.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(misses))
        cache_keys = pa.concat_arrays([self._known, misses])
        ids = pa.concat_arrays([self._ids, encode(self._tokenizer, misses)])
        if cache_keys.nbytes + ids.nbytes <= _ENCODER_CACHE_BYTES:
            self._known, self._ids = cache_keys, ids
        data, byte_offsets = to_byte_buffers(ids.take(cache_indices[codes]))
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[offsets] // TOKEN_ID_DTYPE.itemsize,
        )


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one slot per pattern and piece size, with its rank range, pieces per sequence and start position."""
    dominant_patterns, remainder = find_dominant_patterns(histogram, capacity)
    slots, next_rank, sequence_id = [], Counter(), 0
    for is_dominant, patterns in (
        (True, dominant_patterns),
        (False, best_fit_patterns(remainder, capacity)),
    ):
        for pattern, num_sequences in sorted(patterns.items()):
            offset = 0
            for size, count in pattern:
                slots.append(
                    (
                        size,
                        next_rank[size],
                        next_rank[size] + num_sequences * count,
                        count,
                        sequence_id,
                        offset,
                        is_dominant,
                    )
                )
                next_rank[size] += num_sequences * count
                offset += size * count
            sequence_id += num_sequences
    return pa.table(
        dict(
            zip(
                _SLOT_FIELDS, np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
            )
        )
    )
