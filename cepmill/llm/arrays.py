"""NumPy and Arrow helpers shared by executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text, so this bounds task memory.
CHUNK_BYTES = 2**20
_ROW_BYTES = 64


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about `size` bytes of `column`. Oversized values are never split."""
    for batch in batches:
        yield from _split_batch(batch, np.arange(batch.num_rows), column, size)
        # Workers are reused across tasks, and Arrow's pool would retain memory NumPy could use.
        pa.default_memory_pool().release_unused()


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, column: str
) -> Iterator[pa.RecordBatch]:
    """Chunk rows sorted by `key` like `iter_chunks`, without splitting a group across chunks."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        *complete, last = _split_batch(
            batch, run_starts(batch[key].to_numpy()), column, CHUNK_BYTES
        )
        yield from complete
        pending = [last]
    yield from pending
    pa.default_memory_pool().release_unused()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2] - transitions[::2]


def range_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each of the consecutive ranges that make up `values`. Empty ranges sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as a single binary value."""
    data = np.ascontiguousarray(matrix).reshape(-1).view(np.uint8)
    return from_byte_buffer(
        data, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integers from 0 in order of first appearance, using exact comparison."""
    return values.dictionary_encode().indices.to_numpy()


def lists_by_row(row_indices: np.ndarray, values: pa.Array, row_count: int) -> pa.Array:
    """Group values into one list per row. The input must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _split_batch(
    batch: pa.RecordBatch, allowed_starts: np.ndarray, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    offsets = counts_to_offsets(
        pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
    )
    chunk_starts = allowed_starts[run_starts(offsets[allowed_starts] // size)]
    for start, end in pairwise([*chunk_starts, batch.num_rows]):
        yield batch.slice(start, end - start)
