"""Maintain the product catalog and its SCD Type 2 history from the change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import catalog
from aislewise.schemas import CLUSTER_KEYS
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import read_table
from aislewise.sources.warehouse import WarehouseTarget, open_warehouse
from aislewise.streaming.triggers import AVAILABLE_NOW, Pace, run_stream, stream_table


def maintain_catalog_history(
    spark: SparkSession,
    source: str,
    *,
    warehouse: WarehouseTarget = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Apply the change feed to the product catalog and record each product version with its validity period.

    The first run seeds the tables from the source's products. Each micro-batch replays the full change log of
    only the affected products, so late-arriving changes are ordered correctly in the history.
    """
    warehouse = open_warehouse(spark, warehouse)
    history_table = warehouse.table(
        "product_history", key=["product_id", "version"], cluster_by=["product_id"]
    )
    products_table = warehouse.table(
        "products", key=["product_id"], cluster_by=CLUSTER_KEYS["products"]
    )
    steps_table = warehouse.table("product_history_steps", cluster_by=["product_id"])
    if not steps_table.exists():
        snapshot_df = read_table(spark, source, "products")
        run_concurrently(
            spark,
            partial(products_table.replace, snapshot_df),
            partial(history_table.replace, catalog.build_initial_history(snapshot_df)),
        )
        steps_table.replace(catalog.snapshot_to_steps(snapshot_df))

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        new_steps_df = materialize(catalog.changes_to_steps(batch_df))
        steps_table.append(new_steps_df, batch_id)
        affected_ids_df = new_steps_df.select("product_id").distinct()
        versions_df = materialize(
            catalog.build_scd2_history(
                steps_table.read().join(affected_ids_df, "product_id", "semi")
            )
        )
        current_df = versions_df.filter(F.col("is_open")).select(
            catalog.PRODUCT_COLUMNS
        )
        stale_versions_df = (
            history_table.read()
            .join(affected_ids_df, "product_id", "semi")
            .join(versions_df, list(history_table.key), "anti")
        )
        run_concurrently(
            spark,
            partial(
                history_table.upsert,
                versions_df.drop("is_open"),
                batch_id,
                stale_versions_df,
            ),
            partial(
                products_table.upsert,
                current_df,
                batch_id,
                affected_ids_df.join(current_df, "product_id", "anti"),
            ),
        )

    return run_stream(
        history_table,
        stream_table(spark, source, "product_changes", pace),
        process_batch,
        pace,
    )
