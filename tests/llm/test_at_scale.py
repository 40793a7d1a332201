"""Tests for properties that matter only on a cluster: task retries, data skew and query plan shape."""

import re
from functools import partial

import pytest
from pyspark import TaskContext

from aislewise.llm import jobs
from aislewise.llm.near_dedup import cluster_near_duplicates
from aislewise.llm.suffix_dedup import remove_repeats
from aislewise.llm.token_counts import count_tokens
from tests.llm.corpus import collect_multiset, prose, read_sample_rows, table
from tests.support import executed_plans, physical_plan, sample_tables_path


@pytest.mark.parametrize(
    "operator",
    [remove_repeats, partial(count_tokens, tokenizer_file=jobs.COUNTING_TOKENIZER)],
)
def test_task_retries_with_reordered_rows_give_same_result(spark, operator):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise ConnectionError
        yield from (batch[::-1] for batch in batches)

    docs_df = table(spark, read_sample_rows("sf0.001")).select("doc_id", "text")
    assert collect_multiset(
        operator(docs_df.mapInArrow(fail_first_attempt, docs_df.schema))
    ) == collect_multiset(operator(docs_df))


def test_large_cluster_and_common_passage_avoid_pairwise_comparison(
    spark, draw, monkeypatch
):
    def fail_if_called(tile, likeness):
        raise AssertionError("a hot group was compared pairwise")

    monkeypatch.setattr("aislewise.llm.near_dedup._link_tile", fail_if_called)
    original = prose(draw, 100)
    passage = prose(draw, 70)
    texts = [
        f"{original} {prose(draw, 2)}" if n % 2 else f"{passage} {prose(draw, 25)}"
        for n in range(4_000)
    ]
    cluster_sizes = collect_multiset(
        cluster_near_duplicates(table(spark, enumerate(texts))), "class_id"
    )
    assert cluster_sizes == {(1,): 2_000} | {(n,): 1 for n in range(0, 4_000, 2)}


def test_decontamination_runs_no_python_on_executors(spark):
    with executed_plans(spark) as plans:
        jobs.benchmark_decontamination(spark, sample_tables_path("sf0.001")).collect()
    assert plans and not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )


def test_suffix_dedup_shuffles_texts_once(spark):
    result_df = jobs.suffix_dedup(spark, sample_tables_path("sf0.01"))
    result_df.collect()
    assert (
        physical_plan(result_df).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
