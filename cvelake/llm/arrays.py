"""Convert between variable-length Arrow columns and flat NumPy arrays within a task."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each row of a ragged array. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the integer sum of the values for each key."""
    sort_indices = np.argsort(keys)
    sorted_keys = keys[sort_indices]
    group_starts = np.flatnonzero(np.diff(sorted_keys, prepend=sorted_keys[:1] - 1))
    return sorted_keys[group_starts], row_sums(
        values[sort_indices], np.append(group_starts, len(keys))
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary column. The column must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array of large string or large binary `data_type`. Zero-copy inverse of `flatten_bytes`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a numeric list column. The column must not contain nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of about `target_bytes` each, releasing unused Arrow memory after each slice."""
    row_offsets = flatten_bytes(texts)[1][:-1]
    slice_starts = np.unique(row_offsets // target_bytes, return_index=True)[1]
    for start, end in pairwise([*slice_starts.tolist(), len(texts)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def crc32_of_lists(lists: pa.Array) -> pa.Array:
    """Return the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    values, offsets = flatten_lists(lists)
    uint32_values = values.astype("<u4")
    return pa.array(
        [zlib.crc32(uint32_values[start:end]) for start, end in pairwise(offsets)],
        pa.int64(),
    )
