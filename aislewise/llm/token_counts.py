"""Per-document token counts, computed without encoding whole documents.

Each distinct pre-token in the corpus is tokenized once. The resulting token counts are joined to each document's
pre-token frequencies and summed. The most common pre-tokens would be hot keys in that join, so they are broadcast
and joined map-side. Only the rare ones are shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.sizing import repartition_small_input
from aislewise.llm.arrays import list_array, row_sums
from aislewise.llm.documents import Columns, select_id_and_text, map_blocks
from aislewise.llm.pretokens import (
    TOKEN_ID_DTYPE,
    encode,
    load_tokenizer,
    broadcast_tokenizer,
    split_pretokens,
)
from aislewise.sources.scratch import materialize

# Large blocks amortize the cost of building the hash table of common pre-tokens.
_BLOCK_BYTES = 12 << 20

# Maximum length of a broadcast pre-token. Together with ``max_common``, this bounds the broadcast size.
_MAX_COMMON_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, max_common: int = 500_000
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``. Counts match encoding the full text.

    No special tokens are added, and special token strings within a text get the tokenizer library's default
    handling. Null or empty text has zero tokens. At most ``max_common`` pre-tokens are broadcast; this limit does
    not affect the counts. Duplicate rows and rows with a null id each get a count. Other columns are not read.
    Empty input returns no rows.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    texts = select_id_and_text(docs)
    common_lookup = spark.sparkContext.broadcast(
        _with_token_counts(
            _find_common_pretokens(texts, max_common), tokenizer
        ).toArrow()
    )
    partial_counts = materialize(
        _join_common(texts, common_lookup).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    rare_pretokens = partial_counts.select("row", F.inline("rare"))
    rare_lookup = materialize(
        _with_token_counts(rare_pretokens.select("pretoken").distinct(), tokenizer)
    )
    rare_counts = (
        rare_pretokens.join(rare_lookup, "pretoken")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rest", F.lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _find_common_pretokens(texts: DataFrame, max_common: int) -> DataFrame:
    """Return up to ``max_common`` short pre-tokens, choosing those that repeat most often within blocks."""

    def count_repeated_pretokens(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            distinct, codes, _ = split_pretokens(block["text"])
            frequencies = np.bincount(codes, minlength=len(distinct))
            is_candidate = (frequencies > 1) & (
                pc.binary_length(distinct).to_numpy() <= _MAX_COMMON_BYTES
            )
            yield {
                "pretoken": distinct.filter(is_candidate),
                "times": frequencies[is_candidate],
            }

    counts = map_blocks(
        texts.select("text"),
        count_repeated_pretokens,
        "pretoken string, times long",
        _BLOCK_BYTES,
    )
    levels = materialize(
        counts.groupBy("pretoken").agg(
            F.floor(4 * F.log2(F.sum("times"))).alias("level")
        )
    )
    # A log-scale histogram (four levels per doubling, at most 256 rows) gives the cutoff without a global sort.
    histogram = dict(levels.groupBy("level").count().collect())
    top_levels = [
        cutoff
        for cutoff in histogram
        if sum(size for level, size in histogram.items() if level >= cutoff)
        <= max_common
    ]
    return repartition_small_input(
        levels.filter(F.col("level").isin(top_levels)).select("pretoken")
    )


def _with_token_counts(pretokens: DataFrame, tokenizer: Broadcast) -> DataFrame:
    @F.arrow_udf("long")
    def count_subword_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded_tokenizer = None
        for batch in batches:
            loaded_tokenizer = loaded_tokenizer or load_tokenizer(tokenizer.value)
            yield pc.divide(
                pc.binary_length(encode(loaded_tokenizer, batch)),
                TOKEN_ID_DTYPE.itemsize,
            )

    return pretokens.withColumn("pieces", count_subword_tokens("pretoken"))


def _join_common(texts: DataFrame, common_lookup: Broadcast) -> DataFrame:
    """Return each text's token count from common pre-tokens and the frequencies of its ``rare`` pre-tokens."""

    def join_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lookup_keys = common_lookup.value["pretoken"].combine_chunks()
        token_counts = np.append(common_lookup.value["pieces"], 0)
        for block in blocks:
            pretokens = split_pretokens(block["text"])
            rows, codes, frequencies = pretokens.frequencies()
            lookup_indices = (
                pc.index_in(pretokens.distinct, lookup_keys)
                .fill_null(len(lookup_keys))
                .to_numpy()[codes]
            )
            rare_indices = np.flatnonzero(lookup_indices == len(lookup_keys))
            yield {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]),
                "common_tokens": row_sums(
                    rows, frequencies * token_counts[lookup_indices], len(block)
                ),
                "rare": list_array(
                    np.searchsorted(rows[rare_indices], np.arange(len(block) + 1)),
                    {
                        "pretoken": pretokens.distinct.take(codes[rare_indices]),
                        "times": frequencies[rare_indices],
                    },
                ),
            }

    schema = "doc_id long, n_bytes long, common_tokens long, rare array<struct<pretoken string, times long>>"
    return map_blocks(texts, join_blocks, schema, _BLOCK_BYTES)
