"""Vector operations on ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product, which equals cosine similarity for unit vectors."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance."""
    return _array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit L2 norm. Zero vectors are returned unchanged."""

    def divide_by_norm(squared_norm: Column) -> Column:
        return F.when(squared_norm == 0, vector).otherwise(
            F.transform(vector, lambda x: x / F.sqrt(squared_norm))
        )

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)


def is_nonzero(vector: Column | str) -> Column:
    """Check whether the vector has any nonzero component."""
    return F.exists(vector, lambda x: x != 0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
