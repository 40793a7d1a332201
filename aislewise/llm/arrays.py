"""NumPy helpers for ragged arrays, stored as flat values with ``offsets`` marking the row boundaries."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within that row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(len(row_indices)) - offsets[row_indices]


def row_sums(row_indices: np.ndarray, values: np.ndarray, row_count: int) -> np.ndarray:
    """Sum the integer ``values`` by row."""
    return np.bincount(row_indices, values, row_count).astype(np.int64)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window in O(log ``window_size``) passes."""
    if window_size == 1:
        return values
    half_size = window_size // 2
    half_hashes = rolling_hashes(values, half_size)
    hashes = half_hashes[:-half_size] * np.uint64(
        pow(int(GOLDEN_RATIO_64), half_size, 1 << 64)
    )
    hashes += half_hashes[half_size:]
    return (
        hashes[:-1] * GOLDEN_RATIO_64 + values[window_size - 1 :]
        if window_size % 2
        else hashes
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte slice, reading in 8-byte chunks."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    slice_indices, chunk_indices = ragged_indices(chunk_counts)
    chunk_starts = starts[slice_indices] + (chunk_indices << 3)
    remaining = ends[slice_indices] - chunk_starts
    values = uint64_view[chunk_starts] << (np.maximum(8 - remaining, 0) << 3).view(
        np.uint64
    )
    return np.add.reduceat(
        mix64(values + remaining.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array | dict) -> pa.Array:
    """Build an Arrow list array from offsets and values. A dict of columns produces lists of structs."""
    if isinstance(values, dict):
        values = pa.record_batch(values).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))
