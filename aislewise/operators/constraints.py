"""Relational-style column defaults and constraints for writes that bypass a database."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_defaults(writes: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Apply defaults to the columns listed in each row's ``unset_columns``. Explicit nulls are preserved."""
    return writes.withColumns(
        {
            name: F.coalesce(
                name, F.when(F.array_contains("unset_columns", name), default)
            )
            for name, default in defaults.items()
        }
    )


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if all are false or null."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(None).cast("string")
    )


def any_null(*columns: str) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, (F.col(column).isNull() for column in columns))


def any_exceeds_length(max_lengths: Mapping[str, int]) -> Column:
    """Return whether any of the columns exceeds its maximum length in characters."""
    return reduce(
        or_,
        (F.length(column) > max_length for column, max_length in max_lengths.items()),
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed all validation rules."""
    return validated.filter(F.col("failed_rule").isNull()).drop("failed_rule")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with the violated rule in ``failed_rule``."""
    return validated.filter(F.col("failed_rule").isNotNull())
