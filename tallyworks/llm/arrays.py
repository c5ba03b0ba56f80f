"""NumPy helpers for vectorized text processing on Arrow batches.

Texts are stored as one flat array with ``offsets``: text ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2**20
SLICE_ROWS = 2**14
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def slices(
    batches: Iterable[pa.RecordBatch],
    column: str,
    size: int = SLICE_BYTES,
    rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``column`` and at most ``rows`` rows.

    This bounds the size of derived arrays. A single text is never split, even if it exceeds ``size``.
    """
    for batch in batches:
        _, offsets = to_byte_buffers(batch[column])
        cumulative_cost = offsets[:-1] + np.arange(len(batch)) * -(-size // rows)
        for start, end in pairwise(
            [*find_run_starts(cumulative_cost // size), len(batch)]
        ):
            yield batch.slice(start, end - start)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(byte_offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def is_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return a whitespace mask for bytes or code points: space, and tab through carriage return."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def reduce_windows(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The combined subwindows may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``window_size`` values."""
    multipliers = iter(
        mix64(np.arange(window_size.bit_length(), dtype=np.uint64)) | np.uint64(1)
    )
    hashes = reduce_windows(
        values.astype(np.uint64), window_size, lambda a, b: a * next(multipliers) + b
    )
    return mix64(hashes)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_first_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep the first ``num_bytes`` bytes of values from :func:`uint64_windows`."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each full word, and each text's offset into the hash array."""
    starts, ends = find_true_runs(~is_whitespace(data), offsets)
    lengths = ends - starts
    chunks = uint64_windows(data)
    hashes = mix64(keep_first_bytes(chunks[starts], lengths))
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_counts)
    chunk_idx = concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = keep_first_bytes(
        chunks[starts[word_idx] + 8 * chunk_idx], lengths[word_idx] - 8 * chunk_idx
    )
    np.add.at(hashes, word_idx, mix64(mix64(tail_chunks) + chunk_idx.view(np.uint64)))
    return mix64(hashes + lengths.view(np.uint64)), np.searchsorted(starts, offsets)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
