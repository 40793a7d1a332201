"""Apply the catalog's change data capture (CDC) feed and build SCD Type 2 product history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.algorithms.running import with_running_aggregate
from aislewise.operators.events import filled
from aislewise.schemas import TABLE_SCHEMAS
from aislewise.sources.scratch import materialize

PRODUCT_COLUMNS = TABLE_SCHEMAS["products"].names
_VALUE_COLUMNS = PRODUCT_COLUMNS[1:]

# Each product's changes are processed in change id ranges of this size, regardless of how many ids belong to it.
_CHANGES_PER_SLICE = 100_000


def drop_preimages(changes: DataFrame) -> DataFrame:
    """Filter the change feed to inserts, update post-images and deletes."""
    return changes.filter(
        F.col("change_type").isin("insert", "update_postimage", "delete")
    )


def get_active_products(latest_changes: DataFrame) -> DataFrame:
    """Return the products whose latest change is not a delete."""
    return latest_changes.filter(F.col("change_type") != "delete").select(
        PRODUCT_COLUMNS
    )


def apply_product_changes(products: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply each product's latest change to the catalog as an upsert or delete."""
    unchanged = products.select(PRODUCT_COLUMNS).join(
        latest_changes, "product_id", "anti"
    )
    return unchanged.unionByName(get_active_products(latest_changes))


def build_initial_history(products: DataFrame) -> DataFrame:
    """Build the initial history: version 1 of each product, with null validity bounds."""
    validity_cols = (
        F.lit(None).cast("timestamp").alias(name) for name in ("valid_from", "valid_to")
    )
    return products.select(
        "product_id", F.lit(1).alias("version"), *_VALUE_COLUMNS, *validity_cols
    )


def snapshot_to_steps(products: DataFrame) -> DataFrame:
    """Convert the initial snapshot to steps for ``build_scd2_history``; their null ``change_id`` sorts first."""
    null_cols = {
        "change_id": F.lit(None).cast("long"),
        "changed_at": F.lit(None).cast("timestamp"),
    }
    return changes_to_steps(
        products.withColumns({**null_cols, "change_type": F.lit("insert")})
    )


def changes_to_steps(changes: DataFrame) -> DataFrame:
    """Convert each change to a step holding the product's resulting ``state``, which is null after a delete."""
    state = F.when(F.col("change_type") != "delete", F.struct(*_VALUE_COLUMNS))
    return drop_preimages(changes).select(
        "product_id", "change_id", "changed_at", state.alias("state")
    )


def build_scd2_history(steps: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from each product's steps in ``change_id`` order, numbering versions from 1.

    Steps are deduplicated, and no-op changes do not create a new version.
    """
    slice_id = F.expr(f"change_id DIV {_CHANGES_PER_SLICE}")
    window_kwargs = {
        "groups": ["product_id"],
        "slices": slice_id,
        "order": ["change_id"],
    }
    deduplicated = steps.distinct().withColumn("step", F.struct("change_id", "state"))
    with_previous = with_running_aggregate(
        deduplicated, "previous", F.max, "step", **window_kwargs
    )
    transitions = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("previous.state"))
    ).select(
        *steps.columns,
        F.col("state").isNotNull().cast("int").alias("opens"),
        F.col("previous.state").isNotNull().alias("closes"),
    )
    versioned = with_running_aggregate(
        materialize(transitions), "opened", F.sum, "opens", **window_kwargs
    )
    previous_version = F.coalesce("opened", F.lit(0)).cast("int")
    version_starts = filled(versioned, "state").select(
        "product_id",
        (previous_version + 1).alias("version"),
        "state",
        F.col("changed_at").alias("valid_from"),
    )
    version_ends = versioned.filter("closes").select(
        "product_id",
        previous_version.alias("version"),
        F.col("changed_at").alias("valid_to"),
    )
    agg_exprs = (
        F.max(name).alias(name) for name in ("state", "valid_from", "valid_to")
    )
    return (
        union_all([version_starts, version_ends])
        .groupBy("product_id", "version")
        .agg(*agg_exprs, (F.count("*") == 1).alias("is_open"))
        .select("product_id", "version", "state.*", "valid_from", "valid_to", "is_open")
    )
