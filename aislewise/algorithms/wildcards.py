"""Match many wildcard patterns against many strings using an inverted index of character n-grams."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup
from aislewise.functions.text import char_ngrams, wildcard_to_regex
from aislewise.sources.scratch import materialize

# Maximum length of an indexed character n-gram.
GRAM_LENGTH = 3


def wildcard_join(
    df: DataFrame, columns: Sequence[str], patterns: DataFrame
) -> DataFrame:
    """Join each row to the distinct ``patterns`` found in all of its ``columns``, adding a ``pattern`` column.

    A match must contain every literal n-gram of the pattern, so each pattern is joined to and tested against
    only the rows containing its rarest n-gram. Wildcard-only patterns return no rows: they constrain
    only the length, so callers can count their matches without a join.
    """
    common_ngrams = reduce(
        F.array_intersect, (_grams(F.col(column)) for column in columns)
    )
    indexed = materialize(df.withColumn("_grams", F.array_distinct(common_ngrams)))
    postings = indexed.withColumn("_gram", F.explode("_grams")).drop("_grams")

    literals = F.array_remove(F.split("pattern", "[%_]"), "")
    required_ngrams = F.transform(
        literals,
        lambda literal: char_ngrams(
            literal, F.least(F.length(literal), F.lit(GRAM_LENGTH))
        ),
    )
    rarest_ngrams = (
        patterns.select("pattern", F.explode(F.flatten(required_ngrams)).alias("_gram"))
        .join(postings.groupBy("_gram").count(), "_gram", "left")
        .groupBy("pattern")
        .agg(F.min(F.struct("count", "_gram"))["_gram"].alias("_gram"))
        .withColumn(
            "_regex",
            F.when(F.col("pattern").rlike("[%_]"), wildcard_to_regex(F.col("pattern"))),
        )
    )

    matches = lookup(postings, materialize(rarest_ngrams), "_gram", "inner")
    for column in columns:
        matches = matches.filter(
            F.coalesce(F.rlike(column, "_regex"), F.contains(column, "pattern"))
        )
    return matches.drop("_gram", "_regex")


def _grams(text: Column) -> Column:
    return F.concat(
        *(char_ngrams(text, F.lit(length)) for length in range(1, GRAM_LENGTH + 1))
    )
