"""Running aggregates over groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all

Columns = Sequence[Column | str]


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: str,
    *,
    groups: Sequence[str],
    slices: Column,
    order: Columns,
) -> DataFrame:
    """Add column ``name``: ``agg_func`` (sum, min or max) of ``value`` over the group's preceding rows, or null.

    A plain window would shuffle a whole group to one task. Instead, ``slices`` splits each group into ranges
    consistent with ``order``, such as the hours of a customer's history. A first window runs over the per-slice
    aggregates to compute each slice's carry-in value. That value is prepended to the slice as an extra
    row, and a second window runs within each slice.
    """
    sliced = rows.withColumn("_slice", slices)
    partition_cols = [*groups, "_slice"]
    carry_in = (
        sliced.groupBy(partition_cols)
        .agg(agg_func(value).alias(value))
        .withColumn(
            value, agg_func(value).over(_preceding_rows_window(groups, ["_slice"]))
        )
        .filter(F.col(value).isNotNull())
        .withColumn("_inherited", F.lit(True))
    )
    # Sorting by a hash first is much faster than comparing IDs, which tend to share a long prefix.
    slice_window = _preceding_rows_window(
        [F.xxhash64(*partition_cols), *partition_cols], [F.desc("_inherited"), *order]
    )
    return (
        union_all([sliced, carry_in])
        .withColumn(name, agg_func(value).over(slice_window))
        .filter(F.col("_inherited").isNull())
        .drop("_slice", "_inherited")
    )


def _preceding_rows_window(groups: Columns, order: Columns) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
