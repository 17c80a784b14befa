"""NumPy helpers for hashing and for variable-length lists stored as values and offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection whose output bits depend on every input bit."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows in the equal-length `columns`."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists, delimited by `offsets`, into one list."""
    values, inner_offsets = from_list_array(lists)
    return to_list_array(values, inner_offsets[offsets])


def merge_by_mask(
    mask: np.ndarray, where_true: pa.Array, where_false: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by `mask`, restoring the original order."""
    indices = np.where(mask, mask.cumsum() - 1, len(where_true) + (~mask).cumsum() - 1)
    return pa.concat_arrays([where_true, where_false]).take(indices)


def compress(values: np.ndarray) -> bytes:
    """Compress integers with zstd after a byte shuffle, which groups bytes by significance."""
    planes = values.astype(np.int64).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def decompress(compressed: bytes) -> np.ndarray:
    """Decompress the output of `compress` into a flat int64 array."""
    planes = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "little"), "zstd"
    )
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.flatten().view(np.int64)
