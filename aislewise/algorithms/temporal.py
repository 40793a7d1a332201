"""As-of and interval joins that select one match per row without a per-key Cartesian product."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup, union_all
from aislewise.algorithms.running import with_running_aggregate
from aislewise.functions.times import HOUR_SECONDS, period_number
from aislewise.sources.scratch import materialize


def asof_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``mark`` to each left row: the latest right row with the same join key at or before ``time_col``.

    ``right`` has the join keys, ``time`` and ``value``; timestamp ties are broken by largest value.
    ``mark`` is a struct of ``time`` and ``value``, or null if unmatched. Null keys and timestamps never match.

    Both sides are merged into one timeline per key, which is scanned in parallel in hourly slices.
    ``left`` is read several times, so it should be materialized.
    """
    is_joinable = reduce(
        and_, (F.col(column).isNotNull() for column in [*on, time_col])
    )
    probes = left.filter(is_joinable).select(
        *on, F.col(time_col).alias("time"), F.struct("*").alias("_row")
    )
    hour = period_number("time", HOUR_SECONDS)
    first_probe_times = probes.groupBy(*on, hour.alias("_hour")).agg(
        F.min("time").alias("_first")
    )

    # Among right rows up to an hour's first probe (or the whole hour if it has none), only the latest can match.
    dedup_key = F.when(F.col("time") > F.col("_first"), F.col("time"))
    candidates = (
        lookup(
            right.dropna(subset=[*on, "time"]).withColumn("_hour", hour),
            materialize(first_probe_times),
            [*on, "_hour"],
        )
        .groupBy(*on, "_hour", dedup_key)
        .agg(F.max(F.struct("time", "value")).alias("_mark"))
        .select(*on, "_mark.time", "_mark")
    )
    is_probe = F.col("_row").isNotNull()
    timeline = union_all([candidates, probes])
    scanned = with_running_aggregate(
        timeline,
        "mark",
        F.max,
        "_mark",
        groups=on,
        slices=hour,
        order=["time", is_probe],
    )
    return union_all(
        [scanned.filter(is_probe).select("_row.*", "mark"), left.filter(~is_joinable)]
    )


def interval_join(
    points: DataFrame, intervals: DataFrame, on: Sequence[str], time_col: str
) -> DataFrame:
    """Join distinct ``points`` to the minimum ``value`` among same-key intervals that contain ``time_col``.

    ``intervals`` has the join keys, ``start`` (inclusive), ``end`` (exclusive) and ``value``. Unmatched
    points are dropped.

    Time is recursively bisected, as in a centered interval tree. Each interval is assigned to the smallest span
    that contains it, so it touches that span's midpoint. It covers a point in the first half if it has started
    by then, and a point in the second half if it has not yet ended. Both cases reduce to a running minimum
    toward the midpoint, so the cost scales with points plus intervals rather than with their product.
    """
    first_micros = _to_positive_micros(F.col("start"))
    last_micros = _to_positive_micros(F.col("end")) - 1
    spans = intervals.filter(F.col("start") < F.col("end")).withColumn(
        "_level", F.length(F.bin(first_micros.bitwiseXOR(last_micros))) - 1
    )
    endpoints = (
        spans.select(
            *on,
            "_level",
            "value",
            F.explode(F.array(first_micros, last_micros)).alias("_tick")
        )
        .groupBy(*on, "_level", "_tick")
        .agg(F.min("value").alias("value"))
    )
    probes = lookup(points, spans.select(*on, "_level").distinct(), on, "inner").select(
        *on,
        "_level",
        _to_positive_micros(F.col(time_col)).alias("_tick"),
        F.struct(*points.columns).alias("_point")
    )
    timeline = materialize(union_all([endpoints, probes])).withColumn(
        "_half", F.expr("shiftright(_tick, _level)")
    )
    sweep_order = F.when(F.col("_half") % 2 == 0, F.col("_tick")).otherwise(
        -F.col("_tick")
    )
    is_point = F.col("_point").isNotNull()
    scanned = with_running_aggregate(
        timeline,
        "_best",
        F.min,
        "value",
        groups=[*on, "_level", "_half"],
        slices=F.shiftright(sweep_order, 32),
        order=[sweep_order, is_point],
    )
    matched = scanned.filter(is_point & F.col("_best").isNotNull())
    return (
        matched.groupBy("_point")
        .agg(F.min("_best").alias("value"))
        .select("_point.*", "value")
    )


def _to_positive_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds, offset so the result is always positive."""
    return F.unix_micros(timestamp) + 2**61
