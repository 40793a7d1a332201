"""Data quality checks for the core tables."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.operators import quality
from aislewise.operators.governance import MASKED_ROLE
from aislewise.plans.profiles import (
    PROFILES_TABLE,
    publish_masked,
    read_as,
    store_governed,
)
from aislewise.schemas import PERSONAL_COLUMNS
from aislewise.sources.tables import Source, read_table
from aislewise.sources.warehouse import WarehouseTarget, Warehouse, open_warehouse

# Expected row count of each table after the retailer's initial load.
INITIAL_ROW_COUNTS = {
    "products": 5_000,
    "customer_profiles": 10_000,
    "purchase_history": 5_000,
    "clickstream_events": 10_000,
}


class FailedCheckError(RuntimeError):
    """Raised in strict mode when a data quality check fails."""


def validate_foundation(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: WarehouseTarget = None,
    expected_rows: Mapping[str, int] = INITIAL_ROW_COUNTS,
    strict: bool = False,
) -> DataFrame:
    """Validate row counts, PII tags, masking and the share of high-value customers.

    Governance is applied first only if the profiles lack it. Already governed profiles and views are checked as is.
    With ``strict`` (e.g. in scheduled runs), a failed check raises ``FailedCheckError``. Warnings never raise.
    """
    warehouse = open_warehouse(spark, warehouse)
    governed_profiles = _load_governed_profiles(warehouse, source)
    tables = {name: read_table(spark, source, name) for name in expected_rows} | {
        PROFILES_TABLE: governed_profiles
    }
    check_results = union_all(
        [
            quality.check_row_counts(tables, expected_rows),
            quality.audit_pii(governed_profiles, _read_masked_profiles(warehouse)),
            quality.check_segment_share(governed_profiles),
        ]
    )
    if strict and (
        failures := check_results.filter(F.col("status") == "fail").collect()
    ):
        raise FailedCheckError(
            "; ".join(
                f"{row.check_name} of {row.table_name} is {row.observed}"
                for row in failures
            )
        )
    return check_results


def _load_governed_profiles(warehouse: Warehouse, source: Source) -> DataFrame:
    table_exists = warehouse.has(PROFILES_TABLE)
    profiles = read_table(
        warehouse.spark, warehouse if table_exists else source, PROFILES_TABLE
    )
    if not (table_exists and "is_high_value" in profiles.columns):
        return store_governed(warehouse, profiles, exact=True)
    # An in-memory catalog does not persist views across Spark applications.
    if not warehouse.is_published(PROFILES_TABLE):
        publish_masked(warehouse)
    return profiles


def _read_masked_profiles(warehouse: Warehouse) -> DataFrame | None:
    try:
        return read_as(warehouse, MASKED_ROLE).select(*PERSONAL_COLUMNS)
    except AnalysisException:
        return None


def check_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing, duplicate and orphaned values in the documented key columns."""
    return quality.check_keys(
        {name: read_table(spark, source, name) for name in quality.PRIMARY_KEYS}
    )


def check_documented_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Count values outside each column's documented range or set of allowed values."""
    return union_all(
        quality.check_ranges(read_table(spark, source, name), name, rules)
        for name, rules in quality.get_range_rules().items()
    )


def ingest_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Measure daily event ingestion latency against the 60-second target."""
    return quality.measure_ingest_freshness(
        read_table(spark, source, "clickstream_events")
    )
