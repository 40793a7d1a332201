"""Data quality checks. Each returns its results as rows; the calling job decides whether to fail."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.functions.aggregates import sum_or_zero
from aislewise.functions.times import seconds_between, utc_date
from aislewise.operators.events import filled, deduplicate_events
from aislewise.operators.governance import MASK, tagged_columns
from aislewise.schemas import (
    CATEGORIES,
    CHANNELS,
    DEVICE_TYPES,
    EVENT_TYPES,
    LOYALTY_TIERS,
    PERSONAL_COLUMNS,
)
from aislewise.sources.scratch import materialize

# Documented key constraints. The tables do not enforce them.
PRIMARY_KEYS = {
    "products": "product_id",
    "customer_profiles": "customer_id",
    "purchase_history": "transaction_id",
    "clickstream_events": "event_id",
    "personalized_offers": "offer_id",
}
PARENT_TABLES = {"customer_id": "customer_profiles", "product_id": "products"}
CHILD_TABLES = ("purchase_history", "clickstream_events", "personalized_offers")


def check_row_counts(
    tables: Mapping[str, DataFrame], expected_counts: Mapping[str, int]
) -> DataFrame:
    """Check that each table has exactly the expected row count."""
    return union_all(
        _build_check_result(
            tables[name],
            "row_count",
            name,
            F.count("*"),
            F.col("observed") == expected_count,
        )
        for name, expected_count in expected_counts.items()
    )


def split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Drop exact duplicates, then split into rows with a unique ``key`` and rows with a null or duplicate key."""
    distinct_rows = materialize(df.distinct())
    unique_keys = distinct_rows.groupBy(key).count().filter(F.col("count") == 1)
    return distinct_rows.join(unique_keys, key, "semi"), distinct_rows.join(
        unique_keys, key, "anti"
    )


def audit_pii(
    unmasked: DataFrame,
    masked: DataFrame | None,
    pii_columns: Sequence[str] = PERSONAL_COLUMNS,
) -> DataFrame:
    """Check that exactly ``pii_columns`` are tagged (a mismatch only warns) and that all their values are masked.

    ``masked`` is the profile table as read with masking applied. If it is unreadable (``None``), the mask check fails.
    """
    tagged = tagged_columns(unmasked)
    empty_df = unmasked.limit(0)
    tags_match = F.lit(set(tagged) == set(pii_columns))
    tag_result = _build_check_result(
        empty_df,
        "pii_tags",
        "customer_profiles",
        F.lit(len(tagged)),
        tags_match,
        "warn",
    )
    if masked is None:
        return tag_result.unionByName(
            _build_check_result(
                empty_df, "mask", "customer_profiles", F.lit(None), F.lit(False)
            )
        )
    leak_count = sum(
        F.count_if(~F.col(column).eqNullSafe(MASK)) for column in pii_columns
    )
    return tag_result.unionByName(
        _build_check_result(
            masked, "mask", "customer_profiles", leak_count, F.col("observed") == 0
        )
    )


def high_value_percent(profile_count: Column) -> Column:
    """Return an aggregate of high-value rows as a percentage of ``profile_count``, or null if that count is 0."""
    return F.try_divide(100 * F.count_if("is_high_value"), profile_count)


def is_plausible_share(
    percent: Column, min_percent: float = 9, max_percent: float = 12
) -> Column:
    """Check that the high-value segment is close to its 10% target. Tied scores can inflate it."""
    return F.coalesce(percent.between(min_percent, max_percent), F.lit(False))


def check_segment_share(profiles: DataFrame) -> DataFrame:
    """Check that the share of high-value customers is within the expected range."""
    in_range = is_plausible_share(F.col("observed"))
    return _build_check_result(
        profiles,
        "high_value_share",
        "customer_profiles",
        high_value_percent(F.count("*")),
        in_range,
    )


def _build_check_result(
    df: DataFrame,
    check_name: str,
    table: str,
    observed: Column,
    pass_condition: Column,
    failure_status: str = "fail",
) -> DataFrame:
    return df.agg(observed.cast("double").alias("observed")).select(
        F.lit(check_name).alias("check_name"),
        F.lit(table).alias("table_name"),
        "observed",
        F.when(pass_condition, "pass").otherwise(failure_status).alias("status"),
    )


def check_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null keys, duplicate primary keys and orphaned foreign keys."""
    results = []
    for table, column in PRIMARY_KEYS.items():
        key_counts = _value_counts(tables[table], column)
        results.append(
            _build_key_check_result(
                key_counts, F.col("count") > 1, table, column, "primary"
            )
        )
    for table in CHILD_TABLES:
        for column, parent_table in PARENT_TABLES.items():
            parent_keys = (
                tables[parent_table].select(F.col(column).alias("parent")).distinct()
            )
            key_counts = _value_counts(tables[table], column).join(
                parent_keys, F.col("value") == F.col("parent"), "left"
            )
            results.append(
                _build_key_check_result(
                    key_counts, F.col("parent").isNull(), table, column, "foreign"
                )
            )
    return union_all(results)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).count()


def _build_key_check_result(
    key_counts: DataFrame, is_invalid: Column, table: str, column: str, key_type: str
) -> DataFrame:
    invalid_row_count = F.when(F.col("value").isNotNull() & is_invalid, F.col("count"))
    return key_counts.agg(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(key_type).alias("key_kind"),
        sum_or_zero("count").alias("total_rows"),
        sum_or_zero(F.when(F.col("value").isNull(), F.col("count"))).alias("null_rows"),
        F.count(invalid_row_count).alias("bad_values"),
        sum_or_zero(invalid_row_count).alias("bad_rows"),
    )


def get_range_rules() -> dict[str, dict[str, Column]]:
    """Return the validation rule for each documented column, keyed by table."""
    expected_total = F.col("quantity") * F.col("unit_price")
    return {
        "products": {
            "price": F.col("price").between(9.99, 299.99),
            "category": F.col("category").isin(*CATEGORIES),
        },
        "customer_profiles": {
            "loyalty_points": F.col("loyalty_points").between(0, 50_000),
            "ltv_score": F.col("ltv_score").between(0, 100),
            "loyalty_tier": F.col("loyalty_tier").isin(*LOYALTY_TIERS),
        },
        "purchase_history": {
            "quantity": F.col("quantity").between(1, 5),
            "channel": F.col("channel").isin(*CHANNELS),
            "total_amount": F.abs(F.col("total_amount") - expected_total) <= 0.005,
        },
        "clickstream_events": {
            "event_type": F.col("event_type").isin(*EVENT_TYPES),
            "device_type": F.col("device_type").isin(*DEVICE_TYPES),
        },
    }


def check_ranges(df: DataFrame, table: str, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows for which each rule passes, fails or evaluates to null, in a single scan."""
    results = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count_if(is_valid).alias("good_rows"),
            F.count_if(~is_valid).alias("bad_rows"),
            F.count_if(is_valid.isNull()).alias("null_rows"),
        )
        for column, is_valid in rules.items()
    )
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def measure_ingest_freshness(
    events: DataFrame, target_seconds: float = 60
) -> DataFrame:
    """Compute p50 and p95 ingestion latency per landing date, and count the events that met the target."""
    latency_seconds = seconds_between("event_time", "landed_at")
    return (
        filled(deduplicate_events(events), "event_time")
        .groupBy(utc_date("landed_at").alias("landed_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(latency_seconds.between(0, target_seconds)).alias(
                "fresh_events"
            ),
            F.count_if(latency_seconds < 0).alias("future_events"),
            F.percentile_approx(latency_seconds, [0.5, 0.95], 2_000).alias("delays"),
        )
        .withColumns({"p50_delay": F.col("delays")[0], "p95_delay": F.col("delays")[1]})
        .drop("delays")
    )
