"""Operations on ragged arrays: flat values with ``offsets`` that mark where each row starts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    runs = run_offsets(values)
    return values[runs[:-1]], np.diff(runs)


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Positions must be below 2**32."""
    if not len(groups):
        return groups, starts, ends
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    group_bases = offsets_to_row_indices(run_offsets(groups)) << 33
    max_ends = np.maximum.accumulate(group_bases + ends)
    is_new_span = np.append(True, (group_bases + starts)[1:] > max_ends[:-1])
    return (
        groups[is_new_span],
        starts[is_new_span],
        (max_ends - group_bases)[np.roll(is_new_span, -1)],
    )


def iter_row_chunks(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most ``max_values`` values; an oversized row gets its own range."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as one binary value, which Spark transfers much faster than an array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def compress(data: bytes | np.ndarray) -> bytes:
    """Compress with Zstandard at level 1, its fastest standard level."""
    return zstandard.compress(data, 1)


def decompress(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress` into a byte array."""
    return np.frombuffer(zstandard.decompress(compressed), np.uint8)


def pack_integers(values: np.ndarray) -> bytes:
    """Split 64-bit integers into byte planes and compress them. Works best for small values."""
    byte_planes = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T
    return compress(byte_planes.tobytes())


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_integers`."""
    return (
        np.ascontiguousarray(decompress(packed).reshape(8, -1).T).view(np.int64).ravel()
    )
