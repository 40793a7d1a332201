"""Tables maintained incrementally from the purchase stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.functions.times import DAY_SECONDS
from aislewise.operators.events import filled, filter_identified
from aislewise.operators.journeys import cart_conversions
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize
from aislewise.sources.warehouse import WarehouseTarget, open_warehouse
from aislewise.streaming.triggers import (
    AVAILABLE_NOW,
    Pace,
    read_weeks,
    run_stream,
    stream_table,
    week_of,
    collect_weeks_in_range,
)

_CART = ("customer_id", "product_id", "event_time")


def stream_lifetime_value(
    spark: SparkSession,
    source: str,
    *,
    warehouse: WarehouseTarget = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each customer's order count, total spend and last purchase time from deduplicated transactions."""
    warehouse = open_warehouse(spark, warehouse)
    table = warehouse.table(
        "customer_totals", key=["customer_id"], cluster_by=["customer_id"]
    )
    purchases = filter_identified(
        stream_table(spark, source, "purchase_history", pace)
    ).select(
        "transaction_id",
        "customer_id",
        "total_amount",
        "purchase_date",
        F.spark_partition_id().alias("origin"),
    )
    totals = (
        # Streams have no map-side deduplication, so deduplicate per input partition first to spread hot keys over tasks.
        purchases.dropDuplicates(["transaction_id", "origin"])
        .dropDuplicates(["transaction_id"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("total_amount").alias("lifetime_value"),
            F.max("purchase_date").alias("last_purchase_at"),
        )
    )
    return run_stream(table, totals, table.upsert, pace)


def stream_cart_conversions(
    spark: SparkSession,
    source: str,
    *,
    warehouse: WarehouseTarget = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a table of add-to-cart events followed by a purchase within a day, regardless of arrival order.

    Streaming state selects each event's earliest delivery and deduplicates transactions. Both sides are
    then persisted to tables, because a stream-stream join could not retract a match when an earlier
    delivery of its event arrives late with different values.
    """
    weekly_table = partial(
        open_warehouse(spark, warehouse).table, partition_by=["week"]
    )
    carts_table = weekly_table(
        "cart_conversions_carts", key=["week", "event_id", *_CART]
    )
    sales_table = weekly_table("cart_conversions_sales", key=["week", "transaction_id"])
    conversions_table = weekly_table(
        "cart_conversions", key=["week", "event_id", "transaction_id"]
    )

    def filter_and_add_week(df: DataFrame, time_col: str = "event_time") -> DataFrame:
        return filled(df, "customer_id", "product_id", time_col).withColumn(
            "week", week_of(time_col)
        )

    def join_stored_sales(carts: DataFrame) -> DataFrame:
        return cart_conversions(
            carts,
            read_weeks(
                sales_table, collect_weeks_in_range(carts, "event_time", 0, DAY_SECONDS)
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        batch_df = materialize(batch_df, spark)
        new_carts = filter_and_add_week(batch_df.select("event_id", "cart.*"))
        stale_carts = filter_and_add_week(
            batch_df.select(
                "event_id", F.inline(F.array_except("versions", F.array("cart")))
            )
        )
        new_sales = filter_and_add_week(
            batch_df.select("transaction_id", "sale.*"), "purchase_date"
        )
        run_concurrently(
            spark,
            partial(carts_table.upsert, new_carts, batch_id, stale_carts),
            partial(sales_table.upsert, new_sales, batch_id),
        )
        if not conversions_table.exists():
            conversions_table.upsert(
                filter_and_add_week(cart_conversions(new_carts, new_sales)), batch_id
            )
            return
        candidate_carts = read_weeks(
            carts_table, collect_weeks_in_range(new_sales, "purchase_date", DAY_SECONDS)
        )
        existing_carts = candidate_carts.join(new_carts, "event_id", "anti")
        conversions = join_stored_sales(new_carts).unionByName(
            cart_conversions(existing_carts, new_sales)
        )
        conversions_table.upsert(
            filter_and_add_week(conversions),
            batch_id,
            (
                None
                if stale_carts.isEmpty()
                else filter_and_add_week(join_stored_sales(stale_carts))
            ),
        )

    events, purchases = (
        stream_table(spark, source, name, pace)
        for name in ("clickstream_events", "purchase_history")
    )
    return run_stream(
        conversions_table,
        _deduplicate_carts_and_sales(events, purchases),
        process_batch,
        pace,
    ).drop("week")


def _deduplicate_carts_and_sales(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one deduplicated stream of transactions (``sale``) and events with any add-to-cart delivery.

    ``versions`` holds an event's distinct add-to-cart payloads. ``cart`` holds the payload of its earliest
    delivery, or null if that delivery is not an add-to-cart.
    """
    cart = F.when(F.col("event_type") == "add_to_cart", F.struct(*_CART))
    sale = F.struct("customer_id", "product_id", "purchase_date", "total_amount")
    deliveries = events.select("event_id", "landed_at", cart.alias("cart"))
    return (
        union_all([deliveries, purchases.select("transaction_id", sale.alias("sale"))])
        .groupBy("event_id", "transaction_id")
        .agg(
            F.min_by("cart", "landed_at").alias("cart"),
            F.collect_set("cart").alias("versions"),
            F.first("sale").alias("sale"),
        )
        .filter((F.size("versions") > 0) | F.col("sale").isNotNull())
    )
