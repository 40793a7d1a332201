"""Top-k, row numbers, percent ranks and percentiles without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup
from aislewise.algorithms.running import Columns, with_running_aggregate
from aislewise.sources.scratch import materialize


def top_k(
    df: DataFrame, groups: Columns, order: Columns, k: int, *, ties: bool = False
) -> DataFrame:
    """Return the top ``k`` rows per group with a ``rank`` column. With ``ties``, tied rows share a rank.

    Spark also applies the rank limit before the shuffle, so each task emits only its local top rows.
    """
    rank = (F.rank() if ties else F.row_number()).over(
        Window.partitionBy(*groups).orderBy(*order)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(df: DataFrame, groups: Sequence[str], order: Columns) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, groups, order, 1).drop("rank")


def last_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, treating nulls as lowest."""
    return first_per_group(df, groups, [F.desc(column) for column in order])


def number_rows(df: DataFrame, groups: Sequence[str], order: Columns) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group. Large groups are range-partitioned across tasks."""
    partitioned = df.repartitionByRange(*groups, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both downstream steps the same partitions.
    with_ones = materialize(partitioned).withColumn("_one", F.lit(1))
    numbered = with_running_aggregate(
        with_ones,
        "rank",
        F.sum,
        "_one",
        groups=groups,
        slices=F.col("_range"),
        order=order,
    )
    return numbered.withColumn("rank", F.coalesce("rank", F.lit(0)) + 1).drop(
        "_range", "_one"
    )


def with_percent_rank(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the fraction of other rows with a lower value in numeric ``column``. Nulls rank lowest."""
    percent_ranks = materialize(
        _percent_ranks_by_value(df, column).withColumnRenamed("standing", output_col)
    )
    return lookup(df, percent_ranks, column).select(
        *df.columns, F.coalesce(output_col, F.lit(0.0)).alias(output_col)
    )


def percent_rank_at_least(
    df: DataFrame, column: str, min_percent_rank: float
) -> Column:
    """Build a predicate for a percent rank of at least ``min_percent_rank``, without joining back to ``df``."""
    if min_percent_rank <= 0:
        return F.lit(True)
    threshold = (
        _percent_ranks_by_value(df, column)
        .filter(F.col("standing") >= min_percent_rank)
        .agg(F.min(column))
    )
    return F.col(column) >= threshold.scalar()


def exact_percentile(df: DataFrame, column: str, fraction: float) -> Column:
    """Return a scalar subquery for the smallest value with at least ``fraction`` of non-null values at or below it."""
    values = df.select(column).dropna()
    reaches_percentile = (F.col("below") + F.col("ties")) / _row_count(
        values
    ) >= fraction
    return (
        _histogram(values, column)
        .filter(reaches_percentile)
        .agg(F.min(column))
        .scalar()
    )


def _percent_ranks_by_value(df: DataFrame, column: str) -> DataFrame:
    other_row_count = F.greatest(_row_count(df) - 1, F.lit(1))
    return _histogram(df, column).select(
        column, (F.col("below") / other_row_count).alias("standing")
    )


def _histogram(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value with its frequency (``ties``) and the number of rows ``below`` it."""
    # Log-scale buckets group values within about 1% of each other. Only the bucket totals go to a single
    # task: fewer than 600 for scores from 0 to 100, and fewer than 200,000 for arbitrary doubles.
    bucket = F.floor(F.signum(column) * F.log1p(F.abs(column)) * 128)
    counts = df.groupBy(column).agg(F.count("*").alias("ties"))
    cumulative = with_running_aggregate(
        counts, "below", F.sum, "ties", groups=[], slices=bucket, order=[column]
    )
    return cumulative.fillna({"below": 0})


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
