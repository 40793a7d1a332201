"""Tests for token counts and packing against full-text encoding, and the packing plan against exhaustive search."""

import functools
import itertools
import json
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from aislewise.llm import jobs
from aislewise.llm.bin_patterns import best_fit_patterns, find_dominant_patterns
from aislewise.llm.packing import assemble_sequences, pack_pieces, split_documents
from aislewise.llm.token_counts import count_tokens
from tests.llm.corpus import (
    collect_multiset,
    prose,
    read_sample_rows,
    table,
    with_edge_case_rows,
)
from tests.support import sample_tables_path

PIECES = [
    "the",
    "Word",
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "\u0301",
    "12",
    "'s",
    "'",
    "'ll",
    ".",
    "...",
    ",",
    "!?",
    "-",
    "😀",
    "語",
]
PIECES += [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x00",
    "\u0085",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\u180e",
]
PIECES += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "»", "é", "ß"]


@functools.cache
def library(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def encode_full_text(file: str, text: str | None) -> list[int]:
    return library(file).encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def awkward_rows(draw):
    random_texts = (
        "".join(draw.choices(PIECES, k=draw.randrange(60))) for _ in range(600)
    )
    return with_edge_case_rows([prose(draw, 5_000), *random_texts])


@pytest.mark.parametrize("max_common", [0, 30, 500_000])
def test_token_counts_match_full_text_encoding(spark, awkward_rows, max_common):
    expected = [
        (
            i,
            len((text or "").encode()),
            len(encode_full_text(jobs.COUNTING_TOKENIZER, text)),
        )
        for i, text in awkward_rows
    ]
    assert collect_multiset(
        count_tokens(table(spark, awkward_rows), jobs.COUNTING_TOKENIZER, max_common)
    ) == Counter(expected)


def test_job_flags_sample_documents_over_token_limit(spark):
    counts = [
        (i, len(encode_full_text(jobs.COUNTING_TOKENIZER, text)))
        for i, text in read_sample_rows("sf0.001")
    ]
    actual = collect_multiset(
        jobs.token_counts(spark, sample_tables_path("sf0.001")),
        "doc_id",
        "n_tokens",
        "over_limit",
    )
    assert actual == Counter((i, count, count > 1_024) for i, count in counts)


def test_rejects_tokenizer_incompatible_with_text_splitting(spark, tmp_path):
    tokenizer_config = json.loads(library(jobs.COUNTING_TOKENIZER).to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="does not split"):
        count_tokens(table(spark, []), tmp_path / "prefixed.json")


def test_packed_sequences_round_trip_every_document(spark, awkward_rows):
    packed_df = pack_pieces(
        split_documents(table(spark, awkward_rows), jobs.PACKING_TOKENIZER, 64), 64
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) <= 64
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )
    encoded_docs = [
        (i, [*encode_full_text(jobs.PACKING_TOKENIZER, text), 0])
        for i, text in awkward_rows
    ]
    assert actual == Counter(
        (i, n, 64 * n, piece)
        for i, ids in encoded_docs
        for n, piece in enumerate(itertools.batched(ids, 64))
    )


def test_job_packs_sample_data_without_gaps_and_near_lower_bound(spark):
    token_ids = {
        i: [*encode_full_text(jobs.PACKING_TOKENIZER, text), 0]
        for i, text in read_sample_rows("sf0.001")
    }
    sequence_lengths = defaultdict(int)
    for row in (
        jobs.best_fit_packing(spark, sample_tables_path("sf0.001"))
        .orderBy("offset")
        .collect()
    ):
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start :][: row.length], "<u4")
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2_048
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        >= 2_048 * (len(sequence_lengths) - 2)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(spark.createDataFrame([(length,)], "length long"), capacity=10)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    best = {0: (0, capacity)}
    for subset in range(1, 1 << len(sizes)):
        candidates = (
            (*best[subset ^ 1 << index], size)
            for index, size in enumerate(sizes)
            if subset >> index & 1
        )
        best[subset] = min(
            (n, load + size) if load + size <= capacity else (n + 1, size)
            for n, load, size in candidates
        )
    return best[(1 << len(sizes)) - 1][0]


def test_dominance_reduction_preserves_optimal_bin_count(draw):
    items_per_pattern = set()
    for _ in range(400):
        sizes = [
            draw.randint(draw.choice([1, 6, 8]), draw.choice([14, 30]))
            for _ in range(draw.randint(1, 9))
        ]
        dominant_patterns, remaining = find_dominant_patterns(Counter(sizes), 30)
        assert dominant_patterns.total() + optimal_bin_count(
            list(Counter(remaining).elements()), 30
        ) == optimal_bin_count(sizes, 30)
        items_per_pattern |= {
            sum(count for _, count in pattern) for pattern in dominant_patterns
        }
    assert items_per_pattern == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit(draw):
    for _ in range(100):
        sizes, loads = draw.choices(draw.sample(range(1, 51), 8), k=120), []
        for size in sorted(sizes, reverse=True):
            best_load = max((load for load in loads if load + size <= 50), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        patterns = best_fit_patterns(Counter(sizes), 50).elements()
        assert sorted(
            sum(size * count for size, count in pattern) for pattern in patterns
        ) == sorted(loads)


def test_packing_plan_stays_small_for_trillions_of_pieces(draw):
    histogram = {size: draw.randrange(10**10) for size in range(1, 2_049)}
    dominant_patterns, remaining = find_dominant_patterns(histogram, 2_048)
    patterns = dominant_patterns + best_fit_patterns(remaining, 2_048)
    packed_counts = Counter()
    for pattern, num_bins in patterns.items():
        packed_counts.update({size: count * num_bins for size, count in pattern})
    assert packed_counts == histogram
    assert len(patterns) < 4 * 2_048
