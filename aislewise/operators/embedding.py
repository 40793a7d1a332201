"""Text embedding with word vectors or a user-supplied model."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from aislewise.algorithms.joins import lookup
from aislewise.algorithms.sizing import fits_broadcast
from aislewise.functions.text import tokens
from aislewise.functions.vectors import l2_normalize
from aislewise.schemas import DOUBLE, INT

# Lowercases ASCII letters, keeps digits and maps every other byte to a space, matching ``tokens``.
_WORD_TRANSLATION_TABLE = b"".join(
    byte.lower() if (byte := bytes([code])).isalnum() else b" " for code in range(256)
)


class Embedder(Protocol):
    """Interface for embedding a text column."""

    @property
    def name(self) -> str:
        """Embedding space identifier. Two embedders share a name only if their vectors are comparable."""

    def embed(
        self, df: DataFrame, text_column: str, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``key_columns``, which identify a row, with ``known_tokens`` and a unit or zero ``vector``."""


@dataclass(frozen=True)
class TokenEmbedder:
    """Embeds text as the sum of its word vectors, using a table of ``token`` and ``embedding``.

    If the table is small enough, it is broadcast and texts are embedded without a shuffle. Otherwise it
    is joined to the tokenized texts.
    """

    token_vectors: DataFrame

    @cached_property
    def name(self) -> str:
        """Fingerprint of the table's tokens and vectors, independent of row order."""
        return f"word vectors {self.token_vectors.agg(F.hex(F.bit_xor(F.xxhash64('token', 'embedding')))).first()[0]}"

    def embed(
        self, df: DataFrame, text_column: str, key_columns: Sequence[str]
    ) -> DataFrame:
        if self._vocabulary is None:
            return self._embed_by_join(df, text_column, key_columns)
        vocabulary = self._vocabulary

        def embed_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, vectors = _sum_word_vectors(batch["_text"], *vocabulary.value)
                yield batch.drop_columns("_text").append_column(
                    "known_tokens", counts
                ).append_column("vector", vectors)

        texts = df.select(
            *key_columns, F.coalesce(text_column, F.lit("")).alias("_text")
        )
        schema = (
            texts.schema[:-1].add("known_tokens", INT).add("vector", ArrayType(DOUBLE))
        )
        return texts.mapInArrow(embed_batches, schema)

    @cached_property
    def _vocabulary(self) -> Broadcast | None:
        """Broadcast tokens and embedding matrix (one column per token), or ``None`` if the table is too large."""
        if not fits_broadcast(self.token_vectors):
            return None
        table = self.token_vectors.toArrow()
        flat_embeddings = table["embedding"].combine_chunks().flatten().to_numpy()
        matrix = flat_embeddings.reshape(len(table), -1 if len(table) else 1).T.astype(
            np.float64, order="C"
        )
        return self.token_vectors.sparkSession.sparkContext.broadcast(
            (table["token"].combine_chunks(), matrix)
        )

    def _embed_by_join(
        self, df: DataFrame, text_column: str, key_columns: Sequence[str]
    ) -> DataFrame:
        (dimensions,) = self.token_vectors.select(F.size("embedding")).first() or (1,)
        sum_exprs = ", ".join(
            f"coalesce(sum(embedding[{dim}]), 0)" for dim in range(dimensions)
        )
        words = df.select(
            *key_columns, F.explode_outer(tokens(text_column)).alias("token")
        )
        return (
            lookup(words, self.token_vectors, "token")
            .groupBy(*key_columns)
            .agg(
                F.count("embedding").cast("int").alias("known_tokens"),
                F.expr(f"array({sum_exprs})").alias("vector"),
            )
            .withColumn("vector", l2_normalize(F.col("vector")))
        )


def _sum_word_vectors(
    texts: pa.Array, vocabulary: pa.Array, matrix: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each text's count of in-vocabulary tokens and the L2-normalized sum of their vectors."""
    validity, offsets, data = texts.buffers()
    normalized_data = pa.py_buffer(
        bytes(data or b"").translate(_WORD_TRANSLATION_TABLE)
    )
    words = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            texts.type,
            len(texts),
            [validity, offsets, normalized_data],
            offset=texts.offset,
        )
    )
    token_ids = pc.index_in(words.flatten(), vocabulary)
    text_indices = pc.list_parent_indices(words).filter(token_ids.is_valid()).to_numpy()
    token_ids = token_ids.drop_null().to_numpy().astype(np.intp)
    sums = np.column_stack(
        [
            np.bincount(text_indices, dim_values[token_ids], len(texts))
            for dim_values in matrix
        ]
    )
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    unit_vectors = sums / np.where(norms > 0, norms, 1)
    vectors = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(matrix), unit_vectors.ravel()
    )
    return (
        pa.array(np.bincount(text_indices, minlength=len(texts)), pa.int32()),
        vectors,
    )


@dataclass(frozen=True)
class ModelEmbedder:
    """Embeds text with a user-supplied model.

    ``load_model`` runs once per task and returns a function that maps a list of texts to one vector per text.
    Null text is passed as an empty string. ``known_tokens`` is null because the model's vocabulary is not exposed.
    Use a unique ``name`` per model and version so that a stored index can reject any model it was not built with.
    """

    load_model: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]]
    texts_per_call: int = 256
    name: str = "unnamed model"

    def embed(
        self, df: DataFrame, text_column: str, key_columns: Sequence[str]
    ) -> DataFrame:
        load_model = self.load_model
        chunk_size = self.texts_per_call

        @F.pandas_udf("array<double>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for batch in batches:
                texts = batch.fillna("").tolist()
                chunks = (
                    model(texts[start : start + chunk_size])
                    for start in range(0, len(texts), chunk_size)
                )
                yield pd.Series(
                    [
                        np.asarray(vector, np.float64)
                        for chunk in chunks
                        for vector in chunk
                    ]
                )

        # Mark the UDF nondeterministic so the optimizer does not call the model twice for the same row.
        vector = encode.asNondeterministic()(text_column)
        encoded = df.select(
            *key_columns,
            F.lit(None).cast("int").alias("known_tokens"),
            vector.alias("vector"),
        )
        return encoded.withColumn("vector", l2_normalize(F.col("vector")))
