"""Tests for MinHash signatures, similarities and clusters, checked against the exact probability Jaccard index."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm import jobs
from aislewise.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from aislewise.llm.shingles import prob_min_hash, weighted_shingles
from tests.llm.corpus import (
    collect_multiset,
    prose,
    read_sample_rows,
    table,
    with_edge_case_rows,
)
from tests.support import sample_tables_path


def weights(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_similarity(a: Counter, b: Counter) -> float:
    weight_pairs = (
        Counter((a[key], b[key]) for key in a.keys() | b.keys())
        if a.keys() & b.keys()
        else {}
    )
    shared_pairs = ((x, y, n) for (x, y), n in weight_pairs.items() if x and y)
    return sum(
        n / sum(m * max(u / x, v / y) for (u, v), m in weight_pairs.items())
        for x, y, n in shared_pairs
    )


def brute_force_clusters(rows: list[tuple]) -> Counter:
    shingle_counts = [weights(text) for _, text in rows]
    labels = np.arange(len(rows))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (
            labels[i] != labels[j]
            and reference_similarity(shingle_counts[i], shingle_counts[j])
            >= 0.8 - 1e-12
        ):
            labels[labels == labels[j]] = labels[i]
    member_ids = {
        label: [rows[index][0] for index in np.flatnonzero(labels == label)]
        for label in labels
    }
    return Counter(
        (doc_id, min(set(member_ids[label]) - {None}, default=None))
        for (doc_id, _), label in zip(rows, labels)
    )


def apply_random_edits(rng, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def test_signature_match_rate_approximates_exact_similarity(draw):
    text = prose(draw, 200)
    texts = [text, apply_random_edits(draw, text, 3), f"{text} {text[:300] * 4}", ""]
    texts += [" ".join(draw.choices("ab", k=n)) for n in (9, 60, 900)]
    shingles = weighted_shingles(pa.array(texts), 5)
    signatures = prob_min_hash(shingles, 4_096)
    for i, j in itertools.combinations_with_replacement(range(len(texts)), 2):
        similarity = reference_similarity(weights(texts[i]), weights(texts[j]))
        assert shingles.similarity(i, j) == pytest.approx(similarity)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            similarity, abs=0.03
        )
    assert np.array_equal(
        prob_min_hash(weighted_shingles(pa.array(texts[2:3]), 5), 4_096)[0],
        signatures[2],
    )


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(bands=8, rows=1, block=7)]
)
def test_clusters_match_brute_force(spark, draw, likeness):
    base_text = prose(draw, 150)
    passage = prose(draw, 80)
    edit_chain = list(
        itertools.accumulate(
            range(12),
            lambda text, _: apply_random_edits(draw, text, 3),
            initial=prose(draw, 160),
        )
    )
    texts = [
        base_text.upper(),
        *(apply_random_edits(draw, base_text, draw.randint(1, 5)) for _ in range(40)),
        *edit_chain,
    ]
    variants = [f"{passage} {prose(draw, 14)}" for _ in range(25)]
    texts += [
        *variants,
        *(f"{variant} {prose(draw, 9)}" for variant in variants[5:]),
        "a b " * 50,
        "A  b\n" * 70,
        "a b",
    ]
    rows = [*with_edge_case_rows(texts), (None, prose(draw, 30)), (3, prose(draw, 30))]
    clusters_df = cluster_near_duplicates(table(spark, rows), likeness)
    assert collect_multiset(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        rows
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark, draw):
    at_threshold = prose(draw, 104).split()
    below_threshold = prose(draw, 104).split()
    long_text = prose(draw, 40_000)
    rows = [
        (2, " ".join(at_threshold)),
        (1, " ".join(at_threshold[:84])),
        (3, " ".join(below_threshold)),
        (4, " ".join(below_threshold[:83])),
    ]
    rows += [
        (5, long_text),
        (5, long_text),
        (None, long_text),
        (6, apply_random_edits(draw, long_text, 50)),
        (8, None),
        (7, ""),
        (None, "alone"),
    ]
    docs_df = table(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 3, 4, 5, 7, None)
    )


def test_job_matches_brute_force_on_sample_data(spark):
    actual = collect_multiset(
        jobs.minhash_near_dedup(spark, sample_tables_path("sf0.001"))
    )
    assert actual == Counter(
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in brute_force_clusters(read_sample_rows("sf0.001"))
    )
