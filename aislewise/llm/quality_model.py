"""Text quality classifier: a factorization machine over hashed words, text statistics and metadata."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.sizing import repartition_small_input
from aislewise.llm.arrays import (
    byte_lookup_table,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from aislewise.llm.documents import Columns, apply_block_udf, select_id_and_text
from aislewise.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from aislewise.llm.words import Words, split_words

# Character classes whose fractions of a text's bytes are used as features.
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    ".,",
    "!?",
    "#*$%&",
    "|<>",
    " ",
    "\n",
)
_BYTE_KIND_TABLE = np.stack(
    [byte_lookup_table(chars.encode()) for chars in _BYTE_KINDS], axis=1
).astype(float)

# Feature index layout: text statistics, then metadata buckets, then word buckets.
_NUM_STATISTICS = len(_BYTE_KINDS) + 6
_METADATA_BUCKETS = 1 << 10
_WORD_BUCKETS = 1 << 14
_NUM_FEATURES = _NUM_STATISTICS + _METADATA_BUCKETS + _WORD_BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the column expressions used as its metadata features."""

    machine: FactorizationMachine
    metadata: Sequence[Column | str] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1, computed on the full text without a shuffle.

        Null text is treated as empty. Duplicate rows and rows with a null id are each scored. Extra columns are
        read only if the metadata references them. Empty input returns no rows.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(tuple(self.machine))

        def score_block(texts: pa.Array, metadata: pa.Array) -> Columns:
            return {
                "score": FactorizationMachine(*broadcast_params.value).probabilities(
                    _extract_features(texts, metadata)
                )
            }

        score_col = apply_block_udf(
            score_block, "score double", "text", F.col("metadata")
        )["score"]
        return select_id_and_text(docs, _hash_metadata(self.metadata)).select(
            "doc_id", score_col.alias("score")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model parameters as Parquet for reuse on other corpora. ``folder`` must not already exist."""
        bias, weights, factors = self.machine
        row = {
            "bias": bias,
            "weights": weights.tolist(),
            "factors": factors.tolist(),
            "metadata": len(self.metadata),
        }
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, metadata: Sequence[Column | str] = ()
    ) -> "QualityModel":
        """Load a saved model, given the ``metadata`` expressions it was fitted with.

        Raises ``ValueError`` if the number of expressions does not match the saved model.
        """
        saved = spark.read.parquet(folder).first()
        if saved.metadata != len(metadata):
            raise ValueError(
                f"the model in {folder} was fitted with {saved.metadata} metadata expressions"
            )
        return cls(
            FactorizationMachine(
                saved.bias, np.array(saved.weights), np.array(saved.factors)
            ),
            metadata,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_examples: int = 10_000,
) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label`` of 0 or 1) on up to ``max_examples`` hash-sampled documents.

    Each ``metadata`` expression is a categorical feature, with null as its own category. Labels that are null,
    not 0 or 1, or have no matching document are ignored; multiple labels for an id are averaged. With no training
    examples, every text scores 0.5. Features are extracted on the executors and collected only for the sample.
    """
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text", _hash_metadata(metadata)).join(
        F.broadcast(sample), "doc_id"
    )

    def featurize_block(texts: pa.Array, metadata_buckets: pa.Array) -> Columns:
        features, values, offsets = _extract_features(texts, metadata_buckets)
        return {
            "features": list_array(offsets, features),
            "values": list_array(offsets, values.astype(np.float32)),
        }

    features_col = apply_block_udf(
        featurize_block,
        "features array<short>, values array<float>",
        "text",
        F.col("metadata"),
    )
    featurized = repartition_small_input(examples).select(
        F.xxhash64("doc_id", "text").alias("draw"), "label", features_col.alias("row")
    )
    # Many rows may share an id, so apply the limit to the rows as well.
    table = (
        featurized.distinct()
        .orderBy("draw")
        .limit(max_examples)
        .select("label", "row.*")
        .toArrow()
    )
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    rows = SparseRows(
        features,
        values,
        lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy()),
    )
    return QualityModel(
        fit_factorization_machine(rows, table["label"].to_numpy(), _NUM_FEATURES),
        metadata,
    )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    buckets = [
        F.pmod(F.xxhash64(F.lit(index), expr), F.lit(_METADATA_BUCKETS))
        for index, expr in enumerate(metadata)
    ]
    return F.array(*buckets).cast("array<long>").alias("metadata")


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a sparse row per text: statistics, one-hot metadata buckets and L2-normalized hashed word weights."""
    n_texts = len(texts)
    words = split_words(pc.ascii_lower(texts))
    buckets = (words.hashes % _WORD_BUCKETS).view(np.int64)
    row_bucket_keys, term_counts = np.unique(
        words.texts * _WORD_BUCKETS + buckets, return_counts=True
    )
    rows, buckets = np.divmod(row_bucket_keys, _WORD_BUCKETS)
    weights = 1 + np.log(term_counts)
    weights /= np.sqrt(np.bincount(rows, weights**2, n_texts))[rows]

    categories = metadata.flatten().to_numpy().reshape(n_texts, -1)
    fixed_features = np.hstack(
        [
            np.tile(np.arange(_NUM_STATISTICS), (n_texts, 1)),
            _NUM_STATISTICS + categories,
        ]
    )
    fixed_values = np.hstack(
        [
            _compute_text_statistics(texts, words, rows, term_counts),
            np.ones(categories.shape),
        ]
    )
    offsets = np.searchsorted(rows, np.arange(n_texts + 1))
    fixed_offsets = np.arange(n_texts + 1) * fixed_features.shape[1]
    insert_positions = offsets[offsets_to_row_indices(fixed_offsets)]
    return SparseRows(
        np.insert(
            _NUM_STATISTICS + _METADATA_BUCKETS + buckets,
            insert_positions,
            fixed_features.ravel(),
        ),
        np.insert(weights, insert_positions, fixed_values.ravel()),
        offsets + fixed_offsets,
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, rows: np.ndarray, term_counts: np.ndarray
) -> np.ndarray:
    """Compute byte and word statistics per text, at roughly unit scale. Square roots amplify small ratios."""
    data, text_offsets = to_byte_buffers(texts)
    histograms = np.stack(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, text_offsets[1:-1])
        ]
    )
    byte_ratios = (
        histograms @ _BYTE_KIND_TABLE / np.maximum(np.diff(text_offsets), 1)[:, None]
    )

    n_words = np.maximum(np.diff(words.offsets), 1)
    lengths = words.ends - words.starts
    same_as_previous = (np.diff(words.hashes) == 0) & (np.diff(words.texts) == 0)

    def mean_per_word(
        text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / n_words

    distinct_ratio = mean_per_word(rows)
    short_ratio = mean_per_word(words.texts, lengths <= 3)
    concentration = mean_per_word(rows, term_counts**2) / n_words
    repeat_ratio = mean_per_word(words.texts[1:], same_as_previous)
    ratios = np.column_stack(
        [byte_ratios, distinct_ratio, short_ratio, concentration, repeat_ratio]
    )
    return np.column_stack(
        [
            2 * np.sqrt(ratios),
            np.log(n_words) / 8,
            np.log1p(mean_per_word(words.texts, lengths)) / 2,
        ]
    )
