"""Governance and maintenance jobs for the customer profiles table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.clock import SNAPSHOT_TIME
from aislewise.operators import governance, profiles
from aislewise.operators.governance import MASK, MASKED_ROLE
from aislewise.schemas import CLUSTER_KEYS, PERSONAL_COLUMNS
from aislewise.sources.tables import Source, read_table, read_tables
from aislewise.sources.warehouse import (
    Table,
    WarehouseTarget,
    Warehouse,
    open_warehouse,
)

PROFILES_TABLE = "customer_profiles"
READER_ROLES = (MASKED_ROLE, "support_role")


def govern_customer_profiles(
    spark: SparkSession, source: Source, *, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Write the profiles with PII tags and the high-value flag, and return each role's view of them."""
    warehouse = open_warehouse(spark, warehouse)
    store_governed(warehouse, read_table(spark, source, PROFILES_TABLE))
    output_columns = (*PERSONAL_COLUMNS, "ltv_score", "is_high_value")
    return union_all(
        read_as(warehouse, role).select(
            "customer_id", F.lit(role).alias("reader_role"), *output_columns
        )
        for role in READER_ROLES
    )


def flag_high_value(spark: SparkSession, source: Source) -> DataFrame:
    """Flag customers whose LTV score is at or above the exact 90th percentile."""
    flagged = governance.flag_high_value(
        read_table(spark, source, PROFILES_TABLE), exact=True
    )
    return flagged.select("customer_id", "ltv_score", "is_high_value")


def sync_last_purchase_dates(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
) -> DataFrame:
    """Update last purchase dates in the stored profiles so that recent buyers are not classified as lapsed.

    If the warehouse has no profiles table yet, it is initialized from the source.
    """
    warehouse = open_warehouse(spark, warehouse)
    source_profiles, purchases = read_tables(
        spark, source, PROFILES_TABLE, "purchase_history"
    )
    table = _profile_table(warehouse)
    existing_profiles = table.read() if table.exists() else source_profiles
    updated_profiles = table.replace(
        profiles.advance_last_purchase_dates(existing_profiles, purchases)
    )
    return profiles.diff_last_purchase_dates(existing_profiles, updated_profiles, as_of)


def golden_customer_records(spark: SparkSession, source: Source) -> DataFrame:
    """Build golden records by linking accounts that belong to the same customer and summing their loyalty points."""
    return profiles.build_golden_records(read_table(spark, source, PROFILES_TABLE))


def store_governed(
    warehouse: Warehouse,
    rows: DataFrame,
    roles: Sequence[str] = READER_ROLES,
    *,
    exact: bool = False,
) -> DataFrame:
    """Write the profiles with PII tags and the high-value flag, and publish views with role-based masking."""
    stored_profiles = _profile_table(warehouse).replace(
        governance.govern_profiles(rows, exact=exact)
    )
    publish_masked(warehouse, roles)
    return stored_profiles


def publish_masked(warehouse: Warehouse, roles: Sequence[str] = READER_ROLES) -> None:
    """Register the profiles table, the ``mask_pii`` function and one view per role in the SQL catalog."""
    stored_profiles = warehouse.read(PROFILES_TABLE)
    table_name = warehouse.publish(PROFILES_TABLE)
    mask_function = f"{warehouse.namespace}.mask_pii"
    warehouse.spark.sql(
        f"CREATE OR REPLACE FUNCTION {mask_function}(value STRING, roles ARRAY<STRING>) RETURNS STRING "
        f"RETURN if(array_contains(roles, '{MASKED_ROLE}'), '{MASK}', value)"
    )
    pii_columns = governance.get_pii_columns(stored_profiles)
    for role in roles:
        select_list = ", ".join(
            (
                f"{mask_function}(`{name}`, array('{role}')) AS `{name}`"
                if name in pii_columns
                else f"`{name}`"
            )
            for name in stored_profiles.columns
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {_role_view_name(warehouse, role)} AS SELECT {select_list} FROM {table_name}"
        )


def read_as(warehouse: Warehouse, role: str) -> DataFrame:
    """Read the governed profiles through the view for ``role``."""
    return warehouse.spark.table(_role_view_name(warehouse, role))


def _role_view_name(warehouse: Warehouse, role: str) -> str:
    if not (role.isascii() and role.isidentifier()):
        raise ValueError(f"a role is letters, digits and underscores, not {role!r}")
    return f"{warehouse.namespace}.{PROFILES_TABLE}_for_{role}"


def _profile_table(warehouse: Warehouse) -> Table:
    return warehouse.table(PROFILES_TABLE, cluster_by=CLUSTER_KEYS[PROFILES_TABLE])
