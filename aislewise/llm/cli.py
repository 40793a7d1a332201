"""Command-line interface: ``python -m aislewise.llm JOB SOURCE --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from aislewise.llm import jobs
from aislewise.session import build_session

JOBS = (
    jobs.quality_rules,
    jobs.line_dedup,
    jobs.minhash_near_dedup,
    jobs.suffix_dedup,
    jobs.benchmark_decontamination,
    jobs.secret_scan,
    jobs.quality_classifier,
    jobs.token_counts,
    jobs.best_fit_packing,
    jobs.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m aislewise.llm", description="Run one job over a corpus."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source",
            metavar="SOURCE",
            help="the folder that holds each table as <name>.parquet",
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )

    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
