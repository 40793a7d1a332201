"""Command-line interface: ``aislewise JOB INPUT --warehouse FOLDER``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame

from aislewise import clock, plans, streaming
from aislewise.session import build_session
from aislewise.sources.jdbc import Database
from aislewise.sources.tables import Source
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.triggers import Pace

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in ``plans`` and ``streaming``, keyed by name.

    A job is a public function that takes a Spark session and one input and returns a DataFrame.
    """
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _is_job(function: Callable) -> bool:
    positional_args = inspect.getfullargspec(function).args
    return_type = inspect.get_annotations(function, eval_str=True).get("return")
    return (
        len(positional_args) == 2
        and positional_args[0] == "spark"
        and return_type is DataFrame
    )


def _instant(text: str) -> datetime:
    timestamp = clock.now() if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# The job parameters that can be set from the command line.
_OPTIONS = {
    "as_of": {
        "type": _instant,
        "help": "the job's clock: an ISO-8601 time, in UTC unless it says otherwise, or 'now'",
    },
    "cutoff": {"type": _instant, "help": "learn only from what was known at this time"},
    "expiring_after": {
        "type": _instant,
        "help": "only offers that expire after this time",
    },
    "customer_id": {"help": "only this customer"},
    "category": {"help": "the category browsed"},
    "text": {"help": "the text to search for"},
    "roles": {"nargs": "*", "required": True, "help": "the reader's roles"},
    "landing": {"help": "read events from this landing folder's CSV files"},
    "candidates": {"type": int, "help": "how many products the model may choose from"},
    "strict": {
        "action": argparse.BooleanOptionalAction,
        "help": "fail on a faulty line or a failed check",
    },
    "single_file": {
        "action": "store_true",
        "help": "write one file per table; only for small tables",
    },
    "database": {
        "type": Database,
        "help": "the JDBC URL of the state store's offer table",
    },
    "word_vectors": {"help": "the Parquet table of word vectors to store for searches"},
    "reach": {
        "type": float,
        "help": "how far a search looks into other cells; 1 is exact",
    },
    "sync": {
        "action": argparse.BooleanOptionalAction,
        "help": "also take in the catalog's change feed",
    },
    "embedder": {
        "type": pkgutil.resolve_name,
        "help": "your own Embedder, as module:name",
    },
    "generator": {
        "type": pkgutil.resolve_name,
        "help": "your own TextGenerator, as module:name",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aislewise", description="Run one of the retail analytics jobs."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job, eval_str=True).parameters
        _, source_param, *job_params = signature
        subparser.add_argument("input", metavar=source_param.upper())
        if signature[source_param].annotation == Source:
            subparser.add_argument(
                "--stored", action="store_true", help="the source is a warehouse folder"
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for option in filter(_OPTIONS.get, job_params):
            settings = {
                "required": signature[option].default is inspect.Parameter.empty,
                **_OPTIONS[option],
            }
            subparser.add_argument(
                f"--{option.replace('_', '-')}", default=argparse.SUPPRESS, **settings
            )
        if "warehouse" in job_params:
            subparser.add_argument(
                "--warehouse",
                required=True,
                help="the folder in which tables are stored",
            )
            subparser.add_argument(
                "--namespace", help="the catalog namespace for published tables"
            )
        if "pace" in job_params:
            subparser.add_argument(
                "--every",
                type=float,
                default=0,
                help="keep running, this many seconds apart",
            )
            subparser.add_argument(
                "--max-files", type=int, help="the most files to take in one trigger"
            )
    # Default to strict mode, since schedulers can only detect a failed check from the exit code.
    subparsers.choices["validate_foundation"].set_defaults(strict=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if "warehouse" in args:
        options["warehouse"] = Warehouse(spark, args.warehouse, args.namespace)
    if "every" in args:
        options["pace"] = Pace(timedelta(seconds=args.every) or None, args.max_files)

    source = (
        Warehouse(spark, args.input) if getattr(args, "stored", False) else args.input
    )
    result_df = args.job(spark, source, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
