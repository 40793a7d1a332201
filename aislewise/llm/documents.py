"""What the operators share: a document's identity, and running NumPy code over bounded blocks of texts."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.algorithms.sizing import repartition_small_input
from aislewise.llm.arrays import lengths_to_offsets, run_offsets

# Texts are worked on in blocks of about this size, whose temporary arrays stay near the processor's cache.
BLOCK_BYTES = 1 << 20

# What a row counts for besides its text, so that a block of tiny texts is bounded too.
_ROW_BYTES = 1 << 10

Columns = Mapping[str, np.ndarray | pa.Array | list]


def text_or_empty(column: Column | str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def select_id_and_text(docs: DataFrame, *more: Column | str) -> DataFrame:
    """Just ``doc_id``, a non-null ``text`` and ``more``, ready for costly work on each row."""
    return repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"), *more)
    )


def document_key() -> Column:
    """A join key that, unlike ``doc_id``, is never null and tells different texts with one id apart."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("hash"),
    ).alias("document")


def nest_row_with_keys(docs: DataFrame, *keys: Column) -> DataFrame:
    """The ``keys`` beside the whole input row as the struct ``row``, where no name can clash with them."""
    return docs.select(F.struct("*").alias("row"), *keys)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut a batch between rows into blocks of at most ``block_bytes`` and one more text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    return itertools.starmap(
        slice,
        itertools.pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // block_bytes)),
    )


def apply_block_udf(
    function: Callable[..., Columns], fields: str, text: Column | str, *more: Column
) -> Column:
    """A struct of ``fields`` for each row, computed by ``function`` from a block of texts and of ``more``."""
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [
            function(*(column[block] for column in columns))
            for block in blocks(columns[0])
        ]
        return pa.concat_arrays(
            [pa.record_batch(part, schema).to_struct_array() for part in parts]
        )

    return F.arrow_udf(apply, struct)(text_or_empty(text), *more)


def map_blocks(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    fields: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Any number of rows with ``fields``, made by ``function`` from each task's blocks of rows with a ``text``."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = function(
            batch[block]
            for batch in batches
            for block in blocks(batch["text"], block_bytes)
        )
        return (pa.record_batch(part, schema) for part in parts)

    return rows.mapInArrow(apply, fields)
