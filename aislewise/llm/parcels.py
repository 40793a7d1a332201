"""Serialize small fixed-width records into one compressed payload per shuffle destination."""

import itertools

import numpy as np
import pyarrow as pa
import zstandard

from aislewise.llm.arrays import lengths_to_offsets


def serialize_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each range of records delimited by ``offsets`` into one binary payload."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [
            compress(records[start:end].tobytes())
            for start, end in itertools.pairwise(offsets)
        ],
        pa.binary(),
    )


def deserialize_records(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress payloads, returning the concatenated records and the offsets that delimit each payload."""
    buffers = list(map(zstandard.ZstdDecompressor().decompress, payloads.to_pylist()))
    records = np.frombuffer(b"".join(buffers), dtype)
    return (
        records,
        lengths_to_offsets(np.fromiter(map(len, buffers), np.int64))
        // records.itemsize,
    )
