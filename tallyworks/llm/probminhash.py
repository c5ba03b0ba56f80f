"""Weighted word shingles, their ProbMinHash signatures (Ertl, 2020) and their exact similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm import arrays

# Reserve the high bits for the row index within a slice, so one sort counts all shingles.
_HASH_BITS = 64 - (arrays.SLICE_ROWS - 1).bit_length()
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(2**32 - 1)
_UINT64_MAX = np.iinfo(np.uint64).max


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts, sorted by hash within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at ``row``."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.hashes[row_slice], self.weights[row_slice]


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Extract lowercase ``width``-word shingles from a slice of texts.

    Shingles are weighted by ``1 + ln(count)``. A text with fewer than ``width`` words, including
    an empty text, yields a single shingle.
    """
    words, word_offsets = arrays.word_hashes(
        *arrays.to_byte_buffers(pc.utf8_lower(texts))
    )
    word_counts = np.diff(word_offsets)
    padded_offsets = arrays.counts_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words
    num_windows = np.diff(padded_offsets) - width + 1
    hashes = arrays.window_hashes(padded, width)[
        arrays.concat_ranges(padded_offsets[:-1], num_windows)
    ]

    bits = np.uint64(_HASH_BITS)
    mask = np.uint64(2**_HASH_BITS - 1)
    packed_keys = (
        arrays.group_indices(num_windows).view(np.uint64) << bits | hashes & mask
    )
    unique_keys, shingle_counts = np.unique(packed_keys, return_counts=True)
    offsets = np.append(arrays.find_run_starts(unique_keys >> bits), len(unique_keys))
    return Shingles(unique_keys & mask, 1 + np.log(shingle_counts), offsets)


def signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``num_slots`` values for each text.

    Two texts collide in a slot with probability equal to their similarity.

    Each shingle drives a Poisson process whose rate is its weight, and each arrival is assigned to
    a random slot. A slot keeps the shingle with the earliest arrival. A shingle stops once its
    arrival time exceeds that of every slot of its text, so in a long text most draw only once.
    """
    num_texts = len(shingles.offsets) - 1
    earliest = np.full(num_texts * num_slots, _UINT64_MAX)
    row = arrays.group_indices(np.diff(shingles.offsets))
    seed = arrays.mix64(shingles.hashes)
    rate = shingles.weights.astype(np.float32)
    elapsed = np.zeros(len(row), np.float32)
    num_draws = 0
    while len(row):
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64
        )
        bits = arrays.mix64(seed + draw_indices[:, None])
        uniform = ((bits >> _HALF).astype(np.float32) + 0.5) / 2**32
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / rate
        slot = ((bits & _LOW_HALF) * np.uint64(num_slots) >> _HALF).view(np.int64)
        # Positive floats sort like their bit patterns, so one minimum over the packed values
        # selects both the earliest time and its shingle.
        arrivals = times.view(np.uint32).astype(np.uint64) << _HALF | seed & _LOW_HALF
        np.minimum.at(earliest, (row * num_slots + slot).ravel(), arrivals.ravel())
        active = np.flatnonzero(
            arrivals[-1] < earliest.reshape(num_texts, num_slots).max(axis=1)[row]
        )
        row = row[active]
        seed = seed[active]
        rate = rate[active]
        elapsed = times[-1, active]
        num_draws += len(draw_indices)
    return earliest.reshape(num_texts, num_slots) & _LOW_HALF


def band_hashes(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return each text's LSH bucket per band, seeded by band index to keep bands distinct."""
    buckets = np.arange(num_bands, dtype=np.uint64) << _HALF
    for values in np.split(signature, signature.shape[1] // num_bands, axis=1):
        buckets = arrays.mix64(buckets ^ values)
    return buckets.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> float:
    """Compute the probability Jaccard similarity of two weighted shingle sets.

    This is the sum over common shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``, and equals
    the standard Jaccard index if no shingle repeats. Sorting the shingles by ``x / y`` determines
    each maximum without a comparison and reduces the inner sums to cumulative sums.
    """
    (x_hashes, x_weights), (y_hashes, y_weights) = left, right
    match_idx = np.minimum(np.searchsorted(y_hashes, x_hashes), len(y_hashes) - 1)
    is_common = y_hashes[match_idx] == x_hashes
    x = x_weights[is_common]
    y = y_weights[match_idx[is_common]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_larger = x_weights.sum() - x.cumsum()
    y_larger = y_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_larger / x + y_larger / y)).sum())
