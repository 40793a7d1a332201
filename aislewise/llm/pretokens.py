"""Split texts into pre-tokens, across which a BPE tokenizer never merges, and encode each independently.

Texts are split only where the bytes guarantee a boundary: before whitespace that follows non-whitespace, and
before common punctuation that follows an ASCII letter or digit. Finer splits are left to the tokenizer's
own pre-tokenizer, so the token ids match the library's exactly, regardless of its Unicode version.
"""

import functools
import itertools
import json
import operator
import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aislewise.llm.arrays import (
    binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from aislewise.llm.words import is_space

TOKEN_ID_DTYPE = np.dtype("<u4")

_PUNCTUATION = b".,;:!?#$%&*"

_SEPARATOR = " ~"
_CHAINABLE_PATTERN = r"\A[ \n][^~]*[\pL\pN.,]\z"
_WORDS_PER_CHAIN = 48

# A compatible tokenizer must produce the same ids for this text with and without pre-token splitting.
_PROBE_TEXT = "It's 12.5 km,  isn't it?\n\nYes; café \t no!"

# The library's Encoding objects are large, so limit how many are created per call.
_ENCODE_BATCH_SIZE = 64


class PreTokens(NamedTuple):
    """A block's dictionary-encoded pre-tokens: ``distinct`` values, one code per occurrence and per-text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, code and count of each distinct (text, code) pair, sorted by text and then code."""
        pairs, counts = np.unique(
            offsets_to_row_indices(self.offsets) << 32 | self.codes, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def split_pretokens(texts: pa.Array) -> PreTokens:
    """Split a block of texts into dictionary-encoded pre-tokens."""
    data, text_offsets = to_byte_buffers(texts)
    is_whitespace = is_space(data)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    may_end_space = is_whitespace.copy()
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= data[:-2] - np.uint8(0xE1) < 3
    is_alphanumeric = ((data | 32) - np.uint8(ord("a")) < 26) | (
        data - np.uint8(ord("0")) < 10
    )
    is_punctuation = functools.reduce(
        operator.ior, (data == mark for mark in _PUNCTUATION)
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~may_end_space[:-1]) | (
        is_punctuation[1:] & is_alphanumeric[:-1]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(data, boundaries).dictionary_encode()
    return PreTokens(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | Path) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file to the executors. Relative paths resolve against ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if splitting into pre-tokens would change the tokenizer's output.
    """
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    probe = " ".join(
        [
            _PROBE_TEXT,
            *(token["content"] for token in json.loads(tokenizer_json)["added_tokens"]),
            _PROBE_TEXT,
        ]
    )
    pretokens = split_pretokens(pa.array([probe]))
    encoded_pretokens = encode(tokenizer, pretokens.distinct).take(pretokens.codes)
    if (
        b"".join(encoded_pretokens.to_pylist())
        != _encode_strings(tokenizer, [probe])[0].tobytes()
    ):
        raise ValueError(
            f"{tokenizer_file} does not split texts at white space and punctuation before it merges"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default since Spark runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(tokenizer: Tokenizer, pretokens: pa.Array) -> pa.Array:
    """Return each pre-token's ids as ``TOKEN_ID_DTYPE`` bytes, without adding special tokens.

    The library's per-call overhead is about the cost of encoding a word, so words are concatenated into chains.
    The separator falls between two pre-token boundaries and is therefore always its own token.
    """
    is_word = pc.match_substring_regex(pretokens, _CHAINABLE_PATTERN).to_numpy(
        zero_copy_only=False
    )
    words = pretokens.filter(is_word).to_numpy(zero_copy_only=False)
    chains = (
        _SEPARATOR.join(chain) + _SEPARATOR
        for chain in _iter_batches(words, _WORDS_PER_CHAIN)
    )
    ids, _ = _encode_strings(tokenizer, [_SEPARATOR, *chains])
    separator_indices = np.flatnonzero(ids == ids[0])
    if len(separator_indices) != len(words) + 1:
        raise ValueError(
            "the tokenizer does not split texts at white space before it merges"
        )
    encoded_words = np.delete(ids, separator_indices), separator_indices - np.arange(
        len(separator_indices)
    )
    encoded_non_words = _encode_strings(
        tokenizer, pretokens.filter(~is_word).to_pylist()
    )
    encoded = pa.concat_arrays(
        [
            binary_array(ids, offsets * TOKEN_ID_DTYPE.itemsize)
            for ids, offsets in (encoded_words, encoded_non_words)
        ]
    )
    return encoded.take(
        np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
    )


def _encode_strings(
    tokenizer: Tokenizer, strings: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in _iter_batches(strings, _ENCODE_BATCH_SIZE)
    )
    id_lists = [encoding.ids for encodings in encoded_batches for encoding in encodings]
    return np.fromiter(
        itertools.chain.from_iterable(id_lists), TOKEN_ID_DTYPE
    ), lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))


def _iter_batches(values: Sequence, batch_size: int) -> Iterator[Sequence]:
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )
