"""Joins that handle key skew on the larger side."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.sizing import (
    fits_broadcast,
    is_plain_scan,
    get_shuffle_partitions,
    is_skew_join_enabled,
)
from aislewise.sources.scratch import materialize

# Maximum number of hot keys per join. Any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    often_null: bool = False,
) -> DataFrame:
    """Join ``facts``, which may be a stateless stream, to a ``dimension`` that has few rows per key.

    The dimension is broadcast if it fits the threshold. Otherwise adaptive query execution (AQE) splits the
    partitions of hot keys, including null. AQE only does this for a side that is shuffled for the join, so a
    derived dimension is materialized first, which also gives an accurate size. The facts are evaluated once
    unless skew join optimization is disabled, in which case an extra pass finds the hot keys to salt.

    With ``often_null``, a left join skips the shuffle for null-key facts at the cost of reading the facts twice.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a lookup keeps no unmatched dimension rows, so it cannot be a {how} join"
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    if not (fits_broadcast(dimension) or is_plain_scan(dimension)):
        dimension = materialize(dimension)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)
    if often_null and how == "left":
        has_key = reduce(and_, (F.col(key).isNotNull() for key in join_keys))
        return union_all(
            [
                lookup(facts.filter(has_key), dimension, join_keys),
                facts.filter(~has_key),
            ]
        )
    if facts.isStreaming or is_skew_join_enabled(facts):
        return facts.join(dimension, join_keys, how)

    num_partitions = get_shuffle_partitions(facts)
    key_hash = F.xxhash64(*join_keys)
    hot_key_hashes = (
        facts.select(key_hash.alias("key"))
        .freqItems(["key"], 1 / min(2 * num_partitions, MAX_HOT_KEYS))
        .first()[0]
    )
    num_salts = F.when(key_hash.isin(hot_key_hashes), num_partitions).otherwise(1)
    # Salt by source partition ID because, unlike a random salt, it is stable across task retries.
    salted = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    row_id_col: str,
    block_rows: int = 200,
) -> DataFrame:
    """Inner join on skewed many-to-many keys when the inputs are too small for Spark to detect the skew.

    A hot key's left rows are salted into blocks by ``row_id_col``, and its right rows are replicated to each block.
    """
    hot_keys = (
        left.groupBy(join_keys)
        .agg(F.ceil(F.count("*") / block_rows).alias("_blocks"))
        .filter(F.col("_blocks") > 1)
    )
    hot_keys = materialize(hot_keys)
    num_blocks = F.coalesce("_blocks", F.lit(1))
    salted = lookup(left, hot_keys, join_keys).withColumn(
        "_block", F.pmod(F.xxhash64(row_id_col), num_blocks)
    )
    replicated = lookup(right, hot_keys, join_keys).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return (
        salted.drop("_blocks")
        .join(replicated.drop("_blocks"), [*join_keys, "_block"])
        .drop("_block")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
