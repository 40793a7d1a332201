"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output. All but the last preserve their input columns, including
extra ones, and return an empty DataFrame for empty input. Pass this file to ``spark-submit`` to run all stages.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm.decontamination import drop_contaminated
from aislewise.llm.jobs import packing_layout, read_corpus
from aislewise.llm.line_dedup import drop_boilerplate
from aislewise.llm.near_dedup import drop_near_duplicates
from aislewise.llm.repetition import drop_repetitive
from aislewise.session import build_session
from aislewise.sources.files import SharedPath
from aislewise.sources.scratch import create_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, including null and empty ones. Duplicate rows are treated identically."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten sources from all but their first document, and drop documents left without content.

    Null sources are not counted, null and blank texts pass through unchanged, and duplicate rows are treated
    identically.
    """
    return drop_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact matches, near matches and repeated rows, keeping one row with the lowest ID per cluster.

    Texts with no words form a single cluster, and null IDs sort last.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's chunks into 2,048-token sequences. A null or empty text contributes only its end token."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, *, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to ``folder/<stage>``.

    Each output is staged and renamed once complete. Stages with existing output are skipped, so an interrupted
    run resumes where it stopped. Raises ``ValueError`` if ``folder`` was initialized for input with a different
    path or size. Without ``folder``, outputs go to the shared scratch space and last for the lifetime of the
    application. Each stage's own scratch files are deleted when it finishes.
    """
    results_dir = (
        _prepare_results_folder(spark, sf_dir, folder)
        if folder
        else create_scratch_folder(spark)
    )
    df = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        output_path = results_dir / name
        staging_path = results_dir.draft()
        if not output_path.exists():
            with scratch_scope(spark):
                stage(spark, df, sf_dir).write.parquet(str(staging_path))
            staging_path.rename(output_path)
        df = spark.read.parquet(str(output_path))
    return df


def _prepare_results_folder(
    spark: SparkSession, sf_dir: str, folder: str
) -> SharedPath:
    """Return the results folder after creating or validating its manifest of input paths and sizes."""
    results_dir = SharedPath(spark, folder)
    source_dir = SharedPath(spark, sf_dir).absolute()
    input_paths = (
        source_dir / f"{name}.parquet" for name in ("documents", "benchmark")
    )
    manifest_path = results_dir / "_input.txt"
    expected_manifest = "".join(
        f"{path}: {path.size()} bytes\n" for path in input_paths
    )
    if not manifest_path.exists():
        staging_path = results_dir.draft()
        staging_path.write_text(expected_manifest)
        staging_path.rename(manifest_path)
    if manifest_path.read_text() != expected_manifest:
        raise ValueError(
            f"{folder} holds results for other input:\n{manifest_path.read_text()}"
        )
    return results_dir


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the stages, and print how many rows each one left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("folder", help="where each stage's result is stored")
    args = parser.parse_args(arguments)
    spark = build_session()
    run(spark, args.source, folder=args.folder)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.folder}/{name}").count())


if __name__ == "__main__":
    main()
