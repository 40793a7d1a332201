"""``DataFrame`` size estimation and heuristics for broadcasting and partitioning."""

import re

from pyspark.sql import DataFrame

# Approximate input split size when Spark reads small files.
_SPLIT_BYTES = 4 << 20

# Minimum stored input size that justifies a separate task for CPU-bound work.
_CPU_BOUND_BYTES_PER_TASK = 128 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored data but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the optimized plan contains only scans, filters and projections."""
    operators = re.findall(
        r"(?m)^\W*(\w+)", df._jdf.queryExecution().optimizedPlan().toString()
    )
    return set(operators) <= {"Project", "Filter", "Relation", "LocalRelation", "Range"}


def is_skew_join_enabled(df: DataFrame) -> bool:
    """Return whether AQE skew join optimization is both enabled and forced for the session."""
    config_keys = ("enabled", "skewJoin.enabled", "forceOptimizeSkewedJoin")
    return all(
        df.sparkSession.conf.get(f"spark.sql.adaptive.{key}").lower() == "true"
        for key in config_keys
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files to parallelize CPU-bound work. Other inputs have enough splits."""
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _CPU_BOUND_BYTES_PER_TASK)
    needs_repartition = size_bytes < num_cores * _SPLIT_BYTES and num_partitions > max(
        1, len(df.inputFiles())
    )
    return df.repartition(num_partitions) if needs_repartition else df
