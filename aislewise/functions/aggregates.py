"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning zero instead of null if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def collect_ranked_list(*columns: Column | str) -> Column:
    """Collect each group into an array of structs of ``rank`` and ``columns``, sorted by rank.

    Use only on input already filtered to the top N rows per group, for a small N.
    """
    return F.sort_array(F.collect_list(F.struct("rank", *columns)))
