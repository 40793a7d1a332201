"""Point-in-time customer features for training models without data leakage."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.times import DAY_SECONDS, seconds_between, utc_date
from aislewise.operators.events import deduplicate_events, filter_identified
from aislewise.operators.spending import deduplicate_purchases


def customer_features(
    profiles: DataFrame,
    purchases: DataFrame,
    events: DataFrame,
    feature_times: Sequence[datetime],
) -> DataFrame:
    """Compute one row per customer and feature time, using only the data available at that time."""
    keys = ["customer_id", "feature_time"]

    def explode_feature_times(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "feature_time", F.explode(F.lit(sorted(set(feature_times))))
        )

    def in_lookback(days: int, time_column: str) -> Column:
        return seconds_between(time_column, "feature_time") < days * DAY_SECONDS

    purchase_features = (
        explode_feature_times(
            deduplicate_purchases(
                filter_identified(purchases),
                "customer_id",
                "purchase_date",
                "total_amount",
            )
        )
        .filter(F.col("purchase_date") <= F.col("feature_time"))
        .groupBy(keys)
        .agg(
            F.datediff(
                utc_date("feature_time"), utc_date(F.max("purchase_date"))
            ).alias("days_since_purchase"),
            F.count_if(in_lookback(90, "purchase_date")).alias("orders_90d"),
            F.sum(
                F.when(in_lookback(90, "purchase_date"), F.col("total_amount"))
            ).alias("spend_90d"),
        )
    )
    event_features = (
        explode_feature_times(
            filter_identified(
                deduplicate_events(
                    events.filter(F.col("landed_at") <= max(feature_times))
                )
            )
        )
        .filter(
            (F.greatest("event_time", "landed_at") <= F.col("feature_time"))
            & in_lookback(30, "event_time")
        )
        .groupBy(keys)
        .agg(
            F.count("*").alias("events_30d"),
            F.count_distinct("session_id").alias("sessions_30d"),
            F.count_if(
                (F.col("event_type") == "add_to_cart") & in_lookback(7, "event_time")
            ).alias("carts_7d"),
        )
    )
    features = (
        explode_feature_times(profiles.select("customer_id"))
        .join(purchase_features, keys, "left")
        .join(event_features, keys, "left")
    )
    return features.fillna(
        0, ["orders_90d", "spend_90d", "events_30d", "sessions_30d", "carts_7d"]
    )
