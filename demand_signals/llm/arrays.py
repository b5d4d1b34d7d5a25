"""Shared executor-side NumPy and Arrow helpers. Ragged arrays are represented as flat values plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES_AT_ONCE = 4 * 2**20

# An odd 64-bit multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash values using a seeded pseudo-random permutation of the 64-bit integers."""
    mixed = (
        values.astype(np.uint64, copy=False)
        + np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % 2**64)
    ) * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> 29
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    if len(values) == 0:
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each row of a ragged array into one binary value."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer((offsets * row_bytes).astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of string or binary values as a ragged byte array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of a few megabytes of text to bound the memory used by derived arrays."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            run_offsets(cumulative_bytes // TEXT_BYTES_AT_ONCE)
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``key`` so that no group spans batches. The caller must bound group sizes."""
    pending = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
