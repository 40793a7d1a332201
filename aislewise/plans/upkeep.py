"""Maintenance jobs that export and cluster the core tables and inspect archived landing lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.algorithms.joins import union_all
from aislewise.operators import parsing
from aislewise.schemas import CLUSTER_KEYS, CORE_TABLES, LANDING_SCHEMAS
from aislewise.session import run_concurrently
from aislewise.sources.landing import read_csv_text, write_csv
from aislewise.sources.tables import Source, read_table
from aislewise.sources.warehouse import WarehouseTarget, Warehouse, open_warehouse

_INFERRED_SCHEMAS = "inferred_schemas"

# Fields read back to verify each export: the record ID, a free-text field, a list field and a date or timestamp.
_VERIFICATION_COLUMNS = ("record_id", "text_field", "list_field", "time_field")
_VERIFICATION_FIELDS = {
    "products": ("product_id", "description", "tags", "created_at"),
    "customer_profiles": (
        "customer_id",
        "last_name",
        "preferred_categories",
        "created_at",
    ),
    "purchase_history": ("transaction_id", "channel", None, "purchase_date"),
    "clickstream_events": ("event_id", "search_term", None, "event_time"),
}


def export_landing_csv(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: WarehouseTarget = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the core tables to the warehouse's ``export`` directory, and read back selected fields for verification."""
    export_dir = open_warehouse(spark, warehouse).folder / "export"

    def export_table(name: str) -> DataFrame:
        columns = LANDING_SCHEMAS[name].names
        write_csv(
            read_table(spark, source, name).select(columns),
            f"{export_dir}/{name}",
            single_file=single_file,
        )
        fields = (
            F.col(field) if field else F.lit(None).cast("string")
            for field in _VERIFICATION_FIELDS[name]
        )
        exported = read_csv_text(spark, f"{export_dir}/{name}", columns)
        return exported.select(F.lit(name), *fields).toDF(
            "dataset", *_VERIFICATION_COLUMNS
        )

    return union_all(
        run_concurrently(spark, *(partial(export_table, name) for name in CORE_TABLES))
    )


def cluster_tables(
    spark: SparkSession, source: Source, *, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Write copies of the core tables clustered by their lookup keys, and summarize the key distribution."""
    warehouse = open_warehouse(spark, warehouse)

    def cluster_table(name: str) -> DataFrame:
        first_key, second_key = CLUSTER_KEYS[name]
        clustered = warehouse.replace(
            f"{name}_clustered", read_table(spark, source, name), CLUSTER_KEYS[name]
        )
        return clustered.groupBy(
            F.lit(name).alias("table_name"), F.col(first_key).alias("first_key")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(second_key).alias("second_keys"),
        )

    return union_all(
        run_concurrently(spark, *(partial(cluster_table, name) for name in CORE_TABLES))
    )


def landing_rejects(
    spark: SparkSession, source: Source, *, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Write every archived landing line that a load would reject, with its location and rejection reason."""
    rejects = parsing.find_archived_rejects(read_table(spark, source, "landing_lines"))
    return open_warehouse(spark, warehouse).replace("landing_rejects", rejects)


def infer_landing_schema(
    spark: SparkSession, source: Source, *, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Infer and store the column types of each landing dataset from all of its archived lines."""
    lines = parsing.get_archived_data_lines(
        read_table(spark, source, "landing_lines"), *CORE_TABLES
    )
    column_types = parsing.infer_column_types(lines)
    return (
        open_warehouse(spark, warehouse)
        .replace(_INFERRED_SCHEMAS, column_types)
        .drop("position")
    )


def read_inferred_schema(warehouse: Warehouse, dataset: str) -> StructType:
    """Return the schema that ``infer_landing_schema`` stored for a dataset."""
    return parsing.build_inferred_schema(warehouse.read(_INFERRED_SCHEMAS), dataset)
