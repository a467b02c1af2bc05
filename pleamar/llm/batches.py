"""Helpers for processing Arrow batches and NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds task memory, since tasks allocate a few dozen bytes of arrays per byte of text.
CHUNK_BYTES = 1 << 20


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing about ``budget`` each. Oversized items are never split."""
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // budget)) + 1
    )
    bounds = pairwise([0, *split_indices.tolist(), len(costs)])
    return (slice(start, stop) for start, stop in bounds if start < stop)


def slice_by_text_bytes(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_cost(pc.binary_length(texts).to_numpy(), target_bytes)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each ``text`` column is small enough to process in memory."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_bytes(batch["text"])
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.Array:
    """Build an Arrow list array from consecutive segments of ``values``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers with zstd, byte-shuffling first so small values compress well."""
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by ``pack``."""
    byte_planes = pa.decompress(
        packed[8:], int.from_bytes(packed[:8], "little"), "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
    )
