"""Byte-level tokenization of a batch of texts on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aislewise.llm.arrays import to_byte_buffers, hash_slices, offsets_to_row_indices


class Words(NamedTuple):
    """The byte range, hash and text index of each word in a batch, plus each text's offsets into those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word."""
    data, byte_offsets = to_byte_buffers(texts)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_offsets = np.searchsorted(starts, byte_offsets)
    return Words(
        starts,
        ends,
        hash_slices(data, starts, ends),
        offsets_to_row_indices(word_offsets),
        word_offsets,
    )
