"""Tests for the command-line interface of the corpus jobs."""

import pytest

from aislewise.llm import cli
from tests.llm.corpus import collect_multiset, prose, write_corpus


def test_job_writes_result_to_output_directory(spark, tmp_path, draw):
    source = write_corpus(tmp_path, documents=[(1, prose(draw, 30)), (2, None)])
    output_dir = str(tmp_path / "result")
    cli.main(["quality_rules", source, "--output", output_dir])
    assert collect_multiset(spark.read.parquet(output_dir), "doc_id", "kept") == {
        (1, True): 1,
        (2, False): 1,
    }


@pytest.mark.parametrize("arguments", ["", "quality_rules", "read_corpus tables"])
def test_rejects_missing_and_unknown_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
