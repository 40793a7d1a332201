"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) construction for string collections.

Each pass inserts one symbol from every string, from right to left (Bauer, Cox, Rosone and Sciortino,
"Lightweight LCP construction for next-generation sequencing datasets", 2012). Between passes, partial
transforms are spilled to a file using only sequential I/O, so just one is held in memory at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

# Each spill file entry packs a suffix's preceding symbol into the low byte and its LCP length with the
# previous suffix into the high byte.
_ENTRY_DTYPE = np.dtype("<u2")
MAX_WIDTH = 255


class BurrowsWheelerTransform(NamedTuple):
    """BWT and LCP arrays over a collection's sorted suffixes, with empty suffixes first and ties in string order.

    ``bwt`` holds the symbol preceding each suffix, and ``lcp`` its common prefix length with the previous suffix.
    ``places`` holds the sorted position of each full string; ``bwt`` is 0 at those positions.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    places: np.ndarray

    def window_classes(self, window_size: int) -> np.ndarray:
        """Return an equivalence class ID for each string and start offset.

        Two IDs are equal if and only if the next ``window_size`` symbols are equal.
        """
        string_count = len(self.places)
        class_ids = np.cumsum(self.lcp < window_size)
        # A stable sort of the symbols gives the inverse LF mapping, from each suffix to the one a symbol shorter.
        symbol_positions = np.delete(np.arange(len(self.bwt)), self.places)
        inverse_lf = symbol_positions[
            np.argsort(self.bwt[symbol_positions], kind="stable")
        ]
        columns, positions = [], self.places
        for _ in range(len(self.bwt) // string_count - window_size):
            columns.append(class_ids[positions])
            positions = inverse_lf[positions - string_count]
        return np.stack(columns, axis=1)


def build_transforms(
    collections: Sequence[np.ndarray], spill_dir: str
) -> Iterator[tuple[int, BurrowsWheelerTransform]]:
    """Yield each collection's index and transform as it completes.

    A collection is a byte matrix with one string per row and at most ``MAX_WIDTH`` columns. Each pass writes a
    uniquely named spill file to ``spill_dir``, a URI that PyArrow can open. The file is deleted after the next pass.
    """
    fs, root = FileSystem.from_uri(spill_dir)
    positions = {
        index: np.arange(len(strings)) for index, strings in enumerate(collections)
    }
    spill_paths = []

    def create_spill_file():
        path = f"{root}/{uuid.uuid4().hex}"
        stream = fs.open_output_stream(path)
        spill_paths.append(path)
        return stream

    try:
        with create_spill_file() as initial_writer:
            for strings in collections:
                initial_writer.write(strings[:, -1].astype(_ENTRY_DTYPE))
        pass_number = 0
        while positions:
            pass_number += 1
            with fs.open_input_stream(
                spill_paths[0]
            ) as reader, create_spill_file() as writer:
                for index in list(positions):
                    strings = collections[index]
                    entries = np.frombuffer(
                        reader.read(len(strings) * pass_number * _ENTRY_DTYPE.itemsize),
                        _ENTRY_DTYPE,
                    )
                    entries, positions[index] = _insert_column(
                        entries, positions[index]
                    )
                    if pass_number < strings.shape[1]:
                        entries[positions[index]] |= strings[:, -pass_number - 1]
                        writer.write(entries)
                    else:
                        yield index, BurrowsWheelerTransform(
                            *_split(entries), positions.pop(index)
                        )
            fs.delete_file(spill_paths.pop(0))
    finally:
        for path in spill_paths:
            fs.delete_file(path)


def _split(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return entries.astype(np.uint8), (entries >> 8).astype(np.uint8)


def _insert_column(
    entries: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the suffixes at ``positions`` by their preceding symbols; return all entries and the new positions."""
    string_count = len(positions)
    entry_count = len(entries)
    string_order = np.argsort(positions)[::-1]
    current_pos = positions[string_order]

    # LF mapping: an extended suffix's rank among non-empty suffixes equals its symbol's rank in the BWT.
    ranks, prev_pos, next_pos = _rank_symbols(entries, current_pos)

    # A new suffix's neighbors extend the nearest suffixes on either side with the same preceding symbol, so its
    # LCP with each is 1 plus the minimum LCP in between. Descending order makes reduceat scan only those ranges.
    lcp = np.append(entries, _ENTRY_DTYPE.type(0)) >> 8
    min_lcp = np.minimum.reduceat(
        lcp, np.stack([prev_pos, current_pos, next_pos], axis=1).ravel() + 1
    )
    packed_lcp = (min_lcp.reshape(-1, 3) + 1) << 8

    is_existing = np.ones(entry_count + string_count, bool)
    is_existing[string_count + ranks] = False
    merged = np.zeros(entry_count + string_count + 1, _ENTRY_DTYPE)
    merged[:-1][is_existing] = entries
    successor_pos = string_count + ranks + 1
    merged[successor_pos] = merged[successor_pos] & 0xFF | packed_lcp[:, 1] * (
        next_pos > current_pos
    )
    merged[string_count + ranks] = packed_lcp[:, 0] * (prev_pos < current_pos)
    new_positions = np.empty_like(positions)
    new_positions[string_order] = string_count + ranks
    return merged[:-1], new_positions


def _rank_symbols(
    entries: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank the entries at ``positions`` by (symbol, position) and find each symbol's previous and next occurrence.

    Fall back to the entry's own position if there is no such occurrence.
    """
    # Packed (symbol, position) keys can be sorted with SIMD, which is faster than a stable argsort.
    key_dtype, shift = (np.uint32, 24) if len(entries) <= 1 << 24 else (np.uint64, 56)
    keys = entries.astype(key_dtype)
    keys <<= shift
    keys |= np.arange(len(keys), dtype=key_dtype)
    targets = keys[positions]
    keys.sort()
    ranks = keys.searchsorted(targets)
    neighbors = keys.take([ranks - 1, ranks + 1], mode="clip")
    prev_pos, next_pos = (
        np.where(neighbors >> shift == targets >> shift, neighbors, targets)
        & (1 << shift) - 1
    ).astype(np.int64)
    return ranks, prev_pos, next_pos
