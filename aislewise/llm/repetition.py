"""Repetition quality filters, based on the fraction of a text covered by repeated word n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from aislewise.algorithms.sizing import repartition_small_input
from aislewise.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_lookup_table,
    to_byte_buffers,
    hash_slices,
    mix64,
    lengths_to_offsets,
    rolling_hashes,
    row_sums,
)
from aislewise.llm.documents import Columns, apply_block_udf, select_id_and_text
from aislewise.llm.words import Words, split_words

# Maximum fraction of characters that repeated n-grams may cover, by n-gram length. Follows Rae et al., "Scaling
# Language Models" (2021). The thresholds are higher because first occurrences also count here, and so that a short
# page with an identical header and footer passes.
NGRAM_COVERAGE_LIMITS = {5: 0.40, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.30}

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the base rules, which count words, and the coverage rules, which count word characters."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=NGRAM_COVERAGE_LIMITS.copy
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each row's ``doc_id`` and repetition metrics without a shuffle. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line. ``line_coverage``: their fraction of
      ``word_chars``.
    - ``n_repeat_words``: words in a window of ``repeat_window`` words that occurs more than once.
    - ``coverage_<n>``: the fraction of ``word_chars`` inside n-grams that occur more than once.
    - ``base_failed``: too few words, or too many repeated words. ``kept``: all base and coverage rules pass.
      A metric exactly at its threshold passes.

    Null or empty text has all-zero metrics and fails the minimum word count. Texts are not truncated. Duplicate
    rows and rows with a null id each get a result. Other columns are not read. Empty input returns no rows.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", _repetition_metrics(rules).alias("found"))
        .select("doc_id", "found.*")
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows that ``measure_repetition`` marks as ``kept``, preserving all columns.

    Duplicate rows are either all kept or all dropped.
    """
    return repartition_small_input(docs).filter(_repetition_metrics(rules)["kept"])


def _repetition_metrics(rules: RepetitionRules) -> Column:
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    coverage_fields = "".join(
        f", coverage_{length} double" for length in sorted(rules.max_ngram_coverage)
    )
    schema = f"{count_fields}, base_failed boolean, kept boolean, line_coverage double{coverage_fields}"
    return apply_block_udf(partial(_measure_block, rules=rules), schema, "text")


def _measure_block(texts: pa.Array, rules: RepetitionRules) -> Columns:
    data, text_offsets = to_byte_buffers(texts)
    words = split_words(texts)
    continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)
    extra_bytes = np.bincount(
        np.searchsorted(words.ends, continuation_bytes, "right"),
        minlength=len(words.ends),
    )
    char_offsets = lengths_to_offsets(words.ends - words.starts - extra_bytes)
    n_words = np.diff(words.offsets)
    word_chars = np.diff(char_offsets[words.offsets])

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        covered_chars = row_sums(
            words.texts[starts], char_offsets[ends] - char_offsets[starts], len(texts)
        )
        return covered_chars / np.maximum(word_chars, 1)

    starts, ends = _find_repeated_lines(data, text_offsets, words)
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_SYMBOLS[data]), text_offsets)
        ),
        "n_dup_lines": np.bincount(words.texts[starts], minlength=len(texts)),
        "line_coverage": compute_coverage(starts, ends),
    }
    within_limits = metrics["line_coverage"] <= rules.max_line_coverage
    for length, starts in _find_repeated_ngrams(
        words, {rules.repeat_window, *rules.max_ngram_coverage}
    ):
        # Clip each n-gram at the start of the next one to avoid double-counting overlapping words.
        ends = starts + length
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        if length == rules.repeat_window:
            metrics["n_repeat_words"] = row_sums(
                words.texts[starts], ends - starts, len(texts)
            )
        if length in rules.max_ngram_coverage:
            metrics[f"coverage_{length}"] = compute_coverage(starts, ends)
            within_limits &= (
                metrics[f"coverage_{length}"] <= rules.max_ngram_coverage[length]
            )

    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    return {**metrics, "base_failed": base_failed, "kept": within_limits & ~base_failed}


def _find_repeated_lines(
    data: np.ndarray, text_offsets: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index ranges of lines that duplicate an earlier line in the same text."""
    newlines = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.append(newlines + 1, text_offsets[:-1]))
    ends = np.sort(np.append(newlines, text_offsets[1:]))
    start_words = np.searchsorted(words.starts, starts)
    end_words = np.searchsorted(words.starts, ends)
    non_blank = np.flatnonzero(start_words < end_words)
    hashes = hash_slices(data, starts[non_blank], ends[non_blank]) + _text_salt(
        words.texts[start_words[non_blank]]
    )
    duplicate_lines = np.delete(non_blank, np.unique(hashes, return_index=True)[1])
    return start_words[duplicate_lines], end_words[duplicate_lines]


def _find_repeated_ngrams(
    words: Words, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the starting word indices of the n-grams that repeat within their text.

    An n-gram can repeat only if both of its (n-1)-grams do, so the rolling hash is extended only at those positions.
    """
    min_length = min(lengths)
    hashes = rolling_hashes(words.hashes, min_length)
    starts = np.arange(len(hashes))
    hashes = hashes + _text_salt(words.texts[: len(hashes)])
    for length in range(min_length, max(lengths) + 1):
        if length > min_length:
            extendable = np.flatnonzero(np.diff(starts) == 1)
            starts = starts[extendable]
            hashes = (
                hashes[extendable] * GOLDEN_RATIO_64 + words.hashes[starts + length - 1]
            )
        within_text = np.flatnonzero(
            words.texts[starts] == words.texts[starts + length - 1]
        )
        repeated = within_text[_duplicate_mask(hashes[within_text])]
        starts = starts[repeated]
        hashes = hashes[repeated]
        yield length, starts


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    same_as_next = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[same_as_next]] = is_duplicate[order[same_as_next + 1]] = True
    return is_duplicate


def _text_salt(texts: np.ndarray) -> np.ndarray:
    """Return a salt per text index that keeps hashes distinct across texts, so a block needs only one sort."""
    return mix64(texts.view(np.uint64))
