"""Tests for the end-to-end pipeline, and for every job on empty and edge-case tables."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from aislewise.llm import jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    prose,
    table,
    with_edge_case_rows,
    write_corpus,
)


def test_pipeline_applies_every_stage(spark, tmp_path, draw):
    benchmark_item = prose(draw, 20)
    footer = prose(draw, 30)
    texts = [prose(draw, 60) for _ in range(12)]
    docs = [(n, f"{text}\n{footer}", "en", f"site{n}") for n, text in enumerate(texts)]
    # Document 20 is a near duplicate of document 5 only after the footer is removed from document 5.
    docs += [
        (20, f"{texts[5]} more"),
        docs[3],
        (21, f"{prose(draw, 90)} {benchmark_item}"),
        (22, "spam " * 90),
    ]
    source = write_corpus(
        tmp_path,
        documents=[*docs, *enumerate(EDGE_CASE_TEXTS, 30)],
        benchmark=[(1, benchmark_item)],
    )

    clean_df = spark.createDataFrame(
        [docs[0][:2], *list(enumerate(texts))[1:]], "doc_id long, text string"
    )
    assert collect_multiset(corpus_pipeline.run(spark, source)) == collect_multiset(
        jobs.packing_layout(clean_df)
    )


def test_failed_run_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    source = write_corpus(tmp_path, documents=[(n, "text") for n in range(4)])
    output_dir = str(tmp_path / "results")

    def run_pipeline(**predicates: str):
        stages = [
            (name, lambda _, df, __, predicate=predicate: df.filter(predicate))
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, source, folder=output_dir)

    failing_predicate = "assert_true(doc_id < 3) IS NULL"
    with pytest.raises(PySparkException):
        run_pipeline(first="doc_id > 0", second=failing_predicate)
    assert collect_multiset(
        run_pipeline(first=failing_predicate, second="doc_id < 3"), "doc_id"
    ) == {(1,): 1, (2,): 1}


def test_rejects_saved_results_when_input_changes(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("all", lambda _, df, __: df)])
    docs = [(1, "text"), (2, "more")]
    output_dir = str(tmp_path / "results")
    corpus_pipeline.main([write_corpus(tmp_path, documents=docs), output_dir])
    assert capsys.readouterr().out == "all 2\n"
    for tables in ({"documents": docs[:1]}, {"documents": docs, "benchmark": docs}):
        with pytest.raises(ValueError, match="other input"):
            corpus_pipeline.run(
                spark, write_corpus(tmp_path, **tables), folder=output_dir
            )


@pytest.mark.parametrize(
    "job",
    [
        jobs.line_dedup,
        jobs.suffix_dedup,
        jobs.secret_scan,
        jobs.benchmark_decontamination,
        jobs.quality_rules,
        jobs.warc_round_trip,
        jobs.quality_classifier,
        jobs.best_fit_packing,
        jobs.minhash_near_dedup,
        jobs.token_counts,
        corpus_pipeline.run,
    ],
)
def test_job_handles_empty_tables_and_null_values(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
    null_tables = {name: [(None,), (1,), (2,)] for name in jobs.TABLE_SCHEMAS}
    assert len(job(spark, write_corpus(tmp_path, **null_tables)).collect()) == (
        0 if job is corpus_pipeline.run else 3
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 3),
        ("line_dedup", 13),
        ("near_dedup", 7),
        ("decontamination", 13),
    ],
)
def test_filter_stage_passes_through_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, draw, name, kept
):
    docs_df = table(spark, with_edge_case_rows([prose(draw, 30)]))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_corpus(tmp_path)
    )
    rows = collect_multiset(result_df)
    assert (
        result_df.dtypes == docs_df.dtypes
        and rows.total() == kept
        and rows <= collect_multiset(docs_df)
    )
