"""ProbMinHash signatures and exact similarity for texts modeled as probability distributions over word shingles.

The similarity is the probability Jaccard index (Moulton and Jiang, "Maximally consistent sampling and the
Jaccard index of probability distributions", 2018). It reduces to the set Jaccard index when no shingle repeats.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    rolling_hashes,
)
from aislewise.llm.words import split_words

# Hash bits used as the shingle id. The remaining bits hold the text index, so a block needs only one sort.
_ID_BITS = 48


class Shingles(NamedTuple):
    """The distinct shingles of each text, sorted by id, with their relative frequencies in that text."""

    ids: np.ndarray
    shares: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard index of the texts at two indices, rounded to 12 decimal places."""
        slice_a, slice_b = (
            slice(self.offsets[row], self.offsets[row + 1]) for row in (left, right)
        )
        _, idx_a, idx_b = np.intersect1d(
            self.ids[slice_a],
            self.ids[slice_b],
            assume_unique=True,
            return_indices=True,
        )
        a = self.shares[slice_a][idx_a]
        b = self.shares[slice_b][idx_b]
        # Each common shingle i adds 1 / sum_j max(a_j / a_i, b_j / b_i). After sorting by a / b, the maximum is the
        # second term up to i and the first after it, so two cumulative sums replace the inner sum.
        order = np.argsort(a / b)
        a, b = a[order], b[order]
        return round(
            float(np.sum(1 / ((1 - a.cumsum()) / a + (1 - b.sum() + b.cumsum()) / b))),
            12,
        )


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build weighted shingles of ``width`` lowercased words. A shorter text, even an empty one, yields one shingle."""
    if len(texts) > 1 << (64 - _ID_BITS):
        raise ValueError(f"{len(texts)} texts are too many for one block")
    words = split_words(pc.utf8_lower(texts))
    offsets = lengths_to_offsets(np.maximum(np.diff(words.offsets), width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[np.arange(len(words.texts)) + (offsets - words.offsets)[words.texts]] = (
        words.hashes
    )

    word_rows = offsets_to_row_indices(offsets).view(np.uint64)
    hashes = mix64(rolling_hashes(padded, width))
    start_rows = word_rows[: len(hashes)]
    keys = (start_rows << _ID_BITS | hashes >> (64 - _ID_BITS))[
        start_rows == word_rows[width - 1 :]
    ]
    keys, counts = np.unique(keys, return_counts=True)
    rows = (keys >> _ID_BITS).view(np.int64)
    weights = counts / (np.diff(offsets) - width + 1)[rows]
    return Shingles(
        keys & (1 << _ID_BITS) - 1,
        weights,
        rows,
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def prob_min_hash(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute the ProbMinHash signature of each text, as a row with one shingle id per register.

    The probability that two signatures match in a register equals the similarity of their texts.

    Each shingle generates a Poisson process whose rate is its weight and whose only seed is its id. Each arrival
    is assigned to a random register, which keeps the earliest. A shingle is dropped once its arrival time is past
    those in all of its text's registers (Ertl, "ProbMinHash", 2020). A text with n shingles therefore costs about
    ``n + n_registers * log(n_registers)`` random draws rather than ``n * n_registers``.
    """
    n_texts = len(shingles.offsets) - 1
    min_arrivals = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    ids, weights, rows, _ = shingles
    last_arrivals, n_draws = np.zeros(len(ids)), 0
    while len(ids):
        # Shingles in short texts need many arrivals each, so later iterations draw them in batches.
        steps = np.arange(n_draws, n_draws + n_draws // 3 + 1, dtype=np.uint64)
        random_bits = mix64(ids + (steps[:, None] + 1) * GOLDEN_RATIO_64)
        wait_times = -np.log(((random_bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
        arrivals = (
            last_arrivals
            + (wait_times if len(steps) == 1 else wait_times.cumsum(axis=0)) / weights
        )
        register_indices = rows * n_registers + (
            (random_bits & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)

        np.minimum.at(min_arrivals, register_indices.ravel(), arrivals.ravel())
        new_minima = np.flatnonzero(min_arrivals.take(register_indices) == arrivals)
        signatures[register_indices.take(new_minima)] = ids.take(new_minima % len(ids))

        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(n_texts, n_registers).max(axis=1)[rows]
        )
        ids = ids[active]
        weights = weights[active]
        rows = rows[active]
        last_arrivals = arrivals[-1][active]
        n_draws += len(steps)
    return signatures.reshape(n_texts, n_registers)
