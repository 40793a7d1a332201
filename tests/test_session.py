"""Tests for the effects of the Spark session configuration used by jobs."""

from aislewise.operators.events import with_loyalty_tier
from tests.support import NO_BROADCAST, collect_sorted_rows, settings


def test_skewed_join_key_is_split_across_tasks(spark):
    # Use incompressible synthetic referrers so the skewed customer's events total about 75 MB.
    hash_exprs = ", ".join(
        f"sha2(string(id * 4 + {offset}), 512)" for offset in range(4)
    )
    events = spark.range(0, 160_000, numPartitions=16).selectExpr(
        "string(if(id % 16 = 0, id, 1)) AS customer_id",
        f"concat({hash_exprs}) AS referrer",
    )
    profiles = spark.range(160_000).selectExpr(
        "string(id) AS customer_id", "'Gold' AS loyalty_tier"
    )
    with settings(
        spark,
        {**NO_BROADCAST, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"},
    ):
        joined = with_loyalty_tier(events, profiles).selectExpr(
            "spark_partition_id() AS task", "referrer"
        )
        rows_per_task = [
            count
            for _, count in collect_sorted_rows(
                joined.filter("referrer != ''").groupBy("task").count()
            )
        ]
    assert sum(rows_per_task) == 160_000 and max(rows_per_task) < 80_000
