"""Tests for the factorization machine against explicit pairwise interactions, and the classifier on held-out labels."""

import itertools
import zlib

import numpy as np
import pytest

from aislewise.llm import jobs
from aislewise.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from aislewise.llm.quality_model import QualityModel, fit_quality_model
from tests.llm.corpus import (
    collect_multiset,
    prose,
    read_sample_rows,
    table,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import sample_tables_path


def test_sum_of_squares_identity_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=20), rng.normal(size=(4, 20)))
    rows = SparseRows(rng.permutation(20), rng.normal(size=20), np.array([0, 1, 8, 20]))
    interaction_weights = model.factors.T @ model.factors
    for logit, (start, end) in zip(
        model.logits(rows)[0], itertools.pairwise(rows.offsets)
    ):
        row = list(zip(rows.features[start:end], rows.values[start:end]))
        pairwise_sum = sum(
            interaction_weights[i, j] * x * y
            for (i, x), (j, y) in itertools.combinations(row, 2)
        )
        assert logit == pytest.approx(
            0.3 + sum(model.weights[i] * x for i, x in row) + pairwise_sum
        )


def test_factorization_machine_learns_xor():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    xor_labels = np.array([0.0, 1, 1, 0])
    assert fit_factorization_machine(rows, xor_labels, 4).probabilities(
        rows
    ) == pytest.approx(xor_labels, abs=0.1)


def test_job_predicts_held_out_labels_for_both_classes(spark):
    labels = dict(read_sample_rows("sf0.1", "labels", "doc_id", "quality"))
    predictions = jobs.quality_classifier(spark, sample_tables_path("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in predictions
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            > 0.97
        )


def test_scores_ignore_held_out_labels_language_and_source(spark, tmp_path):
    docs = [
        (i, text, "xx", None, n)
        for i, text, n in read_sample_rows(
            "sf0.001", "documents", "doc_id", "text", "n_chars"
        )
    ]
    labels = read_sample_rows("sf0.001", "labels", "doc_id", "quality")
    flipped_labels = [
        (i, label ^ (zlib.crc32(str(i).encode()) % 3 == 1)) for i, label in labels
    ]
    scores_before, scores_after = (
        dict(jobs.quality_classifier(spark, source).select("doc_id", "score").collect())
        for source in (
            sample_tables_path("sf0.001"),
            write_corpus(tmp_path, documents=docs[::-1], labels=flipped_labels),
        )
    )
    assert scores_after == pytest.approx(scores_before)


def test_model_handles_edge_case_rows_and_labels(spark, draw):
    rows = with_edge_case_rows([prose(draw, 30_000), "spam " * 50, prose(draw, 40)])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (999, 0),
    ]
    docs_df = table(spark, rows)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    scores = list(
        collect_multiset(
            fit_quality_model(docs_df, labels_df, metadata=["lang", "row"]).score(
                docs_df
            )
        ).elements()
    )
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] < 0.5 < dict(scores)[0] == pytest.approx(dict(scores)[None])
    assert collect_multiset(
        fit_quality_model(docs_df, labels_df.limit(0)).score(docs_df), "score"
    ) == {(0.5,): len(rows)}


def test_save_and_load_preserves_scores(spark, tmp_path, draw):
    docs_df = table(spark, enumerate([prose(draw, 40), "spam " * 50, None]))
    model_dir = str(tmp_path / "model")
    model = fit_quality_model(
        docs_df,
        spark.range(2).selectExpr("id AS doc_id", "1 - id AS label"),
        metadata=["lang"],
    )
    model.save(spark, model_dir)
    assert collect_multiset(
        QualityModel.load(spark, model_dir, ["lang"]).score(docs_df)
    ) == collect_multiset(model.score(docs_df))
    with pytest.raises(ValueError, match="1 metadata"):
        QualityModel.load(spark, model_dir)
