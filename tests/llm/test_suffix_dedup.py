"""Tests for the column-wise BWT against a naive suffix sort, and repeat removal against an index of all windows."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm import jobs, suffix_dedup
from aislewise.llm.collection_bwt import _rank_symbols, build_transforms
from aislewise.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import (
    collect_multiset,
    prose,
    read_sample_rows,
    table,
    with_edge_case_rows,
)
from tests.support import sample_tables_path


def reference_dedup(rows: list[tuple], window_size: int = 50) -> Counter:
    ranked_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(ranked_docs, key=lambda row: -row[1]):
        min_rank_by_window.update(
            (text[start : start + window_size], rank)
            for start in range(len(text) - window_size + 1)
        )
    expected = Counter()
    for doc_id, rank, text in ranked_docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if min_rank_by_window[text[start : start + window_size]] < rank:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        expected[
            doc_id,
            len(text),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(text, duplicate_mask)
                if not is_duplicate
            ),
        ] += 1
    return expected


@pytest.mark.parametrize("alphabet", [[7], [0, 255], range(4), range(256)])
def test_bwt_matches_naive_suffix_sort(tmp_path, alphabet):
    rng = np.random.default_rng(3)
    collections = [
        rng.choice(alphabet, shape).astype(np.uint8)
        for shape in [(30, 12), (1, 1), (5, 255), (1, 9)]
    ]
    transforms = dict(build_transforms(collections, str(tmp_path)))
    assert not list(tmp_path.iterdir())
    for index, strings in enumerate(collections):
        suffixes = sorted(
            (bytes(row[start:]), n, start)
            for n, row in enumerate(strings)
            for start in range(len(row) + 1)
        )
        assert transforms[index].bwt.tolist() == [
            strings[n, start - 1] if start else 0 for _, n, start in suffixes
        ]
        expected_lcp = [
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ]
        assert transforms[index].lcp.tolist() == [0, *expected_lcp]

    classes = transforms[0].window_classes(4)
    pairs = {
        (bytes(row[start : start + 4]), classes[n, start])
        for n, row in enumerate(collections[0])
        for start in range(9)
    }
    assert len(pairs) == len(dict(pairs)) == len(np.unique(classes))


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, {}),
        (50, {"shard_bytes": 20_000}),
        (50, {"shard_bytes": 20_000, "crowd": 5}),
        (7, {}),
        (120, {"crowd": 9}),
    ],
)
def test_remove_repeats_matches_reference(spark, draw, length, sizes):
    shared_text = prose(draw, 150)

    def sample_substring() -> str:
        start = draw.randrange(len(shared_text))
        return shared_text[start : start + draw.choice([30, 48, 49, 50, 51, 200])]

    def make_text() -> str:
        return "".join(
            draw.choice([sample_substring(), prose(draw, 4)])
            for _ in range(draw.randrange(1, 7))
        )

    texts = [make_text() for _ in range(150)]
    texts += [
        "ab" * 200,
        "ba" * 30,
        "x" * 49,
        "x" * 50,
        "\x00" * 60,
        "\x00" * 51,
        *texts[:10],
    ]
    rows = [
        *with_edge_case_rows([shared_text[:400], *texts]),
        (-5, shared_text[600:700]),
        (3, shared_text[700:]),
        (None, prose(draw, 30)),
    ]
    draw.shuffle(rows)
    assert collect_multiset(
        remove_repeats(table(spark, rows), length, **sizes)
    ) == reference_dedup(rows, length)


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_partitions(spark, draw, doc_id):
    hot_text = prose(draw, 40)
    rows = [
        (1, hot_text[:90]),
        (9, hot_text[-90:]),
        *((n, prose(draw, 40)) for n in range(10, 40)),
        *[(doc_id, hot_text)] * 300,
    ]
    result_df = remove_repeats(table(spark, rows), shard_bytes=20_000).selectExpr(
        "*", "spark_partition_id()"
    )
    rows_with_partition_id = list(collect_multiset(result_df).elements())
    assert Counter(row[:-1] for row in rows_with_partition_id) == reference_dedup(rows)
    assert max(Counter(row[-1] for row in rows_with_partition_id).values()) < 100


def dedup_single_shard(rows: list[tuple], temp_dir: str) -> Counter:
    doc_ids, texts = zip(*rows)
    docs = pa.table(
        {
            "doc_id": doc_ids,
            "text": [text.encode() for text in texts],
            "shard": [0] * len(rows),
        }
    )
    stages = suffix_dedup._DedupStages(50, 1, 4_096, temp_dir)
    anchor_stats = stages.count_anchors(stages.send_anchors(docs))
    repeats = stages.find_repeats(stages.send_excerpts(docs, anchor_stats))
    deduped = stages.cut_repeats(
        docs, pa.concat_tables([anchor_stats, repeats], promote_options="default")
    )
    return Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple(tuple(span.values()) for span in row["spans"]),
            row["kept"],
        )
        for row in deduped.to_pylist()
    )


@pytest.fixture
def phrase_sharers(draw) -> list[tuple]:
    """Return synthetic rows: 300 with the same 40-byte phrase between random digits, and two sharing a longer passage."""

    def random_digits(count: int) -> str:
        return "".join(draw.choices("0123456789", k=count))

    phrase = "as the old saying about the weather goes"
    passage = random_digits(70)
    texts = [
        f"{random_digits(30)}{n:03}{phrase}{n:03}{random_digits(30)}"
        for n in range(300)
    ]
    return list(
        enumerate(
            [*texts, f"{random_digits(40)}a{passage}a{random_digits(40)}", passage]
        )
    )


def test_phrase_shorter_than_window_skips_bwt(phrase_sharers, tmp_path, monkeypatch):
    collection_sizes = []

    def build_transforms_spy(collections, folder):
        collection_sizes.extend(map(len, collections))
        return build_transforms(collections, folder)

    monkeypatch.setattr(suffix_dedup, "build_transforms", build_transforms_spy)
    assert dedup_single_shard(phrase_sharers, str(tmp_path)) == reference_dedup(
        phrase_sharers
    )
    assert 0 < sum(collection_sizes) < 10
    assert dedup_single_shard(phrase_sharers[:300], str(tmp_path)) == reference_dedup(
        phrase_sharers[:300]
    )


def test_hash_collisions_do_not_cause_false_matches(
    phrase_sharers, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        suffix_dedup,
        "rolling_hashes",
        lambda values, width: np.zeros_like(values[width - 1 :]),
    )
    assert dedup_single_shard(phrase_sharers, str(tmp_path)) == reference_dedup(
        phrase_sharers
    )


@pytest.mark.parametrize("size", [9, 1 << 24, (1 << 24) + 1])
def test_rank_symbols_handles_small_and_large_transforms(size):
    entries = np.full(size, 0x0701, "<u2")
    last = size - 1
    entries[[0, 4, last]] = 0xFFFF
    ranks, above, below = (
        array.tolist() for array in _rank_symbols(entries, np.array([last, 4, 1, 0]))
    )
    assert (ranks, above, below) == (
        [last, last - 1, 0, last - 2],
        [4, 0, 1, 0],
        [last, last, 2, 4],
    )


def test_matches_never_cross_document_boundaries(spark, draw):
    text = prose(draw, 20).replace("é", "e")[:80]
    assert collect_multiset(
        remove_repeats(table(spark, enumerate([text[:40], text[40:], text]))), "spans"
    ) == {((),): 3}


def test_job_matches_reference_on_sample_data(spark):
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, kept_bytes in reference_dedup(
            read_sample_rows("sf0.001")
        )
    ]
    assert collect_multiset(
        jobs.suffix_dedup(spark, sample_tables_path("sf0.001"))
    ) == Counter(expected)
