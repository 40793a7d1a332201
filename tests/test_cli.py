"""Test the command-line interface."""

from pathlib import Path

import pytest

from aislewise import cli
from aislewise.plans.quality import FailedCheckError
from aislewise.sources.warehouse import Warehouse
from tests.support import (
    ago,
    write_source_file,
    write_catalog,
    event,
    collect_sorted_rows,
    sample_tables_path,
)


def test_job_uses_as_of_warehouse_and_output_options(spark, tmp_path):
    write_catalog(tmp_path)
    write_source_file(tmp_path, "clickstream_events", event())
    path_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "result"),
    ]
    cli.main(
        [
            "refresh_current_interests",
            str(tmp_path),
            "--as-of",
            "2024-02-02T12:00",
            *path_args,
        ]
    )
    expected = [("c", "Denim", 0.5, 1, ago(days=-2))]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == expected
    assert (
        collect_sorted_rows(
            Warehouse(spark, str(tmp_path / "warehouse")).read(
                "customer_current_interests"
            )
        )
        == expected
    )


def test_failed_validation_raises_by_default(spark, tmp_path):
    with pytest.raises(FailedCheckError):
        cli.main(
            [
                "validate_foundation",
                sample_tables_path("sf0.001"),
                "--warehouse",
                str(tmp_path),
            ]
        )


@pytest.mark.parametrize(
    "arguments",
    [
        "publish_offers tables",
        "lifetime_value tables --as-of now",
        "search_customers_by_name tables",
    ],
)
def test_rejects_missing_and_unsupported_options(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
