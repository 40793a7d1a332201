"""Load CSV files from the landing directory (one subdirectory per dataset) into the warehouse."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.clock import SNAPSHOT_TIME
from aislewise.operators import cohorts, parsing, quality
from aislewise.operators.governance import MASKED_ROLE, tagged_columns
from aislewise.plans.profiles import PROFILES_TABLE, read_as, store_governed
from aislewise.schemas import CLUSTER_KEYS, CORE_TABLES, LANDING_SCHEMAS, TABLE_SCHEMAS
from aislewise.session import run_concurrently
from aislewise.sources.landing import data_lines, read_lines
from aislewise.sources.warehouse import WarehouseTarget, Warehouse, open_warehouse


class RejectedLineError(ValueError):
    """Raised in strict mode when a line does not match the landing format."""


@dataclass(frozen=True)
class LoadResult:
    """The input lines, loaded records and quarantined lines from a dataset load."""

    dataset: str
    data_lines: DataFrame
    loaded: DataFrame
    quarantined: DataFrame


def load_products(
    spark: SparkSession,
    landing: str,
    *,
    warehouse: WarehouseTarget = None,
    strict: bool = False,
) -> DataFrame:
    """Load the product catalog CSV files into a typed table."""
    return load_dataset(
        open_warehouse(spark, warehouse), landing, "products", strict=strict
    ).loaded


def load_customer_profiles(
    spark: SparkSession,
    landing: str,
    *,
    warehouse: WarehouseTarget = None,
    strict: bool = False,
) -> DataFrame:
    """Load the customer profile CSV files into a typed table."""
    return load_dataset(
        open_warehouse(spark, warehouse), landing, "customer_profiles", strict=strict
    ).loaded


def load_purchase_history(
    spark: SparkSession,
    landing: str,
    *,
    warehouse: WarehouseTarget = None,
    strict: bool = False,
) -> DataFrame:
    """Load the purchase history CSV files into a typed table."""
    return load_dataset(
        open_warehouse(spark, warehouse), landing, "purchase_history", strict=strict
    ).loaded


def load_clickstream_events(
    spark: SparkSession,
    landing: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    strict: bool = False,
) -> DataFrame:
    """Load the clickstream CSV files into a typed table, using ``as_of`` as the ingestion timestamp."""
    result = load_dataset(
        open_warehouse(spark, warehouse),
        landing,
        "clickstream_events",
        as_of=as_of,
        strict=strict,
    )
    return result.loaded.drop("landed_at")


def foundation_setup(
    spark: SparkSession,
    landing: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    strict: bool = False,
    word_vectors: str | None = None,
) -> DataFrame:
    """Set up a warehouse: load the four core tables, apply profile governance and validate the output.

    If given, the Parquet table at ``word_vectors`` is also loaded for search. Failed checks are reported in the result.
    Every step overwrites its own output, so the job is safe to rerun after a failure at any point.
    """
    warehouse = open_warehouse(spark, warehouse)
    if word_vectors:
        warehouse.replace(
            "token_vectors",
            spark.read.schema(TABLE_SCHEMAS["token_vectors"]).parquet(word_vectors),
        )
    results = _load_governed(warehouse, landing, CORE_TABLES, as_of, strict)
    return warehouse.replace(
        "foundation_report", union_all(_build_load_report(result) for result in results)
    )


def landing_to_marketing_cohort(
    spark: SparkSession,
    landing: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
) -> DataFrame:
    """Load the CSV files and return lapsed high-value customers who browse denim, with PII masked for marketing."""
    warehouse = open_warehouse(spark, warehouse)
    _, events_result = _load_governed(
        warehouse, landing, (PROFILES_TABLE, "clickstream_events"), as_of, strict=False
    )
    return cohorts.lapsed_top_browsers(
        read_as(warehouse, MASKED_ROLE), events_result.loaded, as_of
    )


def load_dataset(
    warehouse: Warehouse,
    landing: str,
    dataset: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    strict: bool = False,
    govern: bool = False,
    line_end: str = "\n",
) -> LoadResult:
    """Overwrite the ``dataset`` table with valid records and ``<dataset>_rejects`` with malformed lines.

    With ``strict``, a malformed line raises ``RejectedLineError`` before anything is written. With ``govern``,
    profiles get PII tags and the high-value flag. Lines are not trimmed, so ``line_end`` must match the files.
    """
    spark = warehouse.spark
    lines = data_lines(
        read_lines(spark.read, f"{landing}/{dataset}", line_end),
        partial(parsing.parse_keeping_faults, schema=LANDING_SCHEMAS[dataset]),
    )
    rejects = parsing.get_malformed_lines(lines).select(
        "file_name", "line_no", "reason", "column_name", "line_text"
    )
    if strict and (first_reject := rejects.orderBy("file_name", "line_no").first()):
        detail = f" in {first_reject.column_name}" if first_reject.column_name else ""
        raise RejectedLineError(
            f"{first_reject.file_name}, line {first_reject.line_no}: {first_reject.reason}{detail}"
        )

    def write_valid_records() -> DataFrame:
        records = parsing.get_valid_records(lines)
        if "landed_at" in TABLE_SCHEMAS[dataset].names:
            records = records.withColumn("landed_at", F.lit(as_of))
        if govern:
            return store_governed(warehouse, records)
        return warehouse.replace_published(dataset, records, CLUSTER_KEYS[dataset])

    loaded, quarantined = run_concurrently(
        spark,
        write_valid_records,
        partial(warehouse.replace, f"{dataset}_rejects", rejects),
    )
    return LoadResult(dataset, lines, loaded, quarantined)


def _load_governed(
    warehouse: Warehouse,
    landing: str,
    datasets: tuple[str, ...],
    as_of: datetime,
    strict: bool,
) -> list[LoadResult]:
    load_tasks = (
        partial(
            load_dataset,
            warehouse,
            landing,
            dataset,
            as_of=as_of,
            strict=strict,
            govern=dataset == PROFILES_TABLE,
        )
        for dataset in datasets
    )
    return run_concurrently(warehouse.spark, *load_tasks)


def _build_load_report(result: LoadResult) -> DataFrame:
    """Reconcile loaded and quarantined row counts with the input, and check the high-value share if flagged."""
    has_high_value_column = "is_high_value" in result.loaded.columns
    is_high_value = F.col("is_high_value") if has_high_value_column else F.lit(False)
    row_indicators = union_all(
        [
            result.data_lines.select(F.lit(1).alias("data_lines")),
            result.loaded.select(
                F.lit(1).alias("loaded_rows"), is_high_value.alias("is_high_value")
            ),
            result.quarantined.select(F.lit(1).alias("rejected_rows")),
        ]
    )
    counts_match = F.count("loaded_rows") + F.count("rejected_rows") == F.count(
        "data_lines"
    )
    high_value_pct = quality.high_value_percent(F.count("loaded_rows"))
    is_share_plausible = (
        quality.is_plausible_share(high_value_pct)
        if has_high_value_column
        else F.lit(True)
    )
    return row_indicators.agg(
        F.lit(result.dataset).alias("dataset"),
        *(
            F.count(name).alias(name)
            for name in ("data_lines", "loaded_rows", "rejected_rows")
        ),
        F.lit(len(tagged_columns(result.loaded))).alias("tagged_columns"),
        F.when(F.lit(has_high_value_column), F.count_if("is_high_value")).alias(
            "high_value_rows"
        ),
        (counts_match & is_share_plausible).alias("passed"),
    )
