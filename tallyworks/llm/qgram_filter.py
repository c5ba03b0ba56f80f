"""Approximate matching against known texts using the q-gram lemma (Rasmussen et al., 2006).

If a passage of m characters matches a text with k edits, they share at least ``m + 1 - q(k + 1)``
q-grams, all on k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are therefore
counted in half-overlapping diagonal bands, using a passage-length sliding window along each band.
A passage is aligned only where its window reaches this threshold. No match within the edit budget
is missed, regardless of where it starts in the item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm import arrays

_HITS_AT_ONCE = 2**19
_ALIGNMENT_BATCH_SIZE = 2**12
_MAX_COUNTERS = 2**20
# Separates concatenated texts and never matches a valid code point.
_GAP_SENTINEL = 2**32 - 1


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds that define an approximate match to an item.

    A passage is any ``passage_chars`` consecutive characters of an item, or the whole item if it
    is shorter. An item matches if any passage does, with edits in up to ``edit_share`` of its
    characters. Items under ``min_chars`` are too short to match reliably and are ignored.
    """

    passage_chars: int = 80
    edit_share: float = 0.08
    q: int = 9
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("min_chars must lie from q to passage_chars")

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return a passage's edit budget, capped so that at least one q-gram stays intact."""
        budget = np.floor(np.multiply(length, self.edit_share) + 1e-9).astype(np.int64)
        return np.minimum(budget, length // self.q - 1)

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared q-grams for a match within the edit budget."""
        return length + 1 - self.q * (self.edits(length) + 1)


class Matches(NamedTuple):
    """Verified matches as parallel arrays of text ``row``, ``item`` index and ``edits`` count."""

    row: np.ndarray
    item: np.ndarray
    edits: np.ndarray


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and trim texts, collapse whitespace, and return code points and offsets."""
    lowered = pc.ascii_trim_whitespace(pc.utf8_lower(texts))
    joined = arrays.to_byte_buffers(lowered)[0].tobytes().decode()
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = arrays.counts_to_offsets(pc.utf8_length(lowered).to_numpy())
    is_space = arrays.is_whitespace(codes)
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    codes = np.delete(np.where(is_space, np.uint32(0x20), codes), extra_spaces)
    return codes, offsets - np.searchsorted(extra_spaces, offsets)


class QGramIndex:
    """An inverted q-gram index over reference items, for approximate passage search."""

    def __init__(self, items: pa.Array, tolerance: MatchTolerance) -> None:
        self._tolerance = tolerance
        self._half_band = int(tolerance.edits(tolerance.passage_chars)) + 1
        self._codes, offsets = normalize_texts(items)
        sizes = np.diff(offsets)
        sizes[sizes < tolerance.min_chars] = 0

        self._length = np.minimum(sizes, tolerance.passage_chars)
        self._needed = tolerance.shared_grams(self._length)
        self._first_start, self._last_start = (
            offsets[:-1],
            offsets[:-1] + sizes - self._length,
        )

        gram_counts = np.maximum(sizes - tolerance.q + 1, 0)
        positions = arrays.concat_ranges(offsets[:-1], gram_counts)
        hashes = arrays.window_hashes(self._codes, tolerance.q)[positions]
        order = np.argsort(hashes)
        self._place = positions[order]
        self._item = arrays.group_indices(gram_counts)[order]
        # Index the hash table by the leading hash bits. Collisions can only inflate a count.
        bits = len(positions).bit_length() + 4
        self._shift = np.uint64(64 - bits)
        slot_counts = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=2**bits
        )
        self._slot_start = arrays.counts_to_offsets(slot_counts).astype(np.int32)
        self._is_used = slot_counts > 0

    def search(self, texts: pa.Array) -> Matches:
        """Return the sorted (text, item) pairs sharing a passage, with their minimum edit count."""
        codes, offsets = normalize_texts(texts)
        gap = self._tolerance.passage_chars + 2 * self._half_band
        text = np.insert(codes, np.repeat(offsets, gap), _GAP_SENTINEL)
        row_starts = offsets + gap * np.arange(len(offsets))
        matches = [np.empty((3, 0), np.int64)]
        for item, passage_start, text_start in self._candidates(text, gap):
            edits = self._align(text, passage_start, self._length[item], text_start)
            row = np.searchsorted(row_starts, text_start, "right") - 1
            within_budget = edits <= self._tolerance.edits(self._length[item])
            matches.append(
                _select_best_matches(np.stack([row, item, edits])[:, within_budget])
            )
        return Matches(*_select_best_matches(np.concatenate(matches, axis=1)))

    def _candidates(self, text: np.ndarray, overlap: int) -> Iterator[np.ndarray]:
        """Yield batches of candidate passages that reach the q-gram threshold in a band.

        Each candidate holds its item, its offset in the concatenated items, and the band's offset
        in the text. Texts with many hits are processed in overlapping chunks to bound memory use.
        """
        slots = (arrays.window_hashes(text, self._tolerance.q) >> self._shift).view(
            np.int64
        )
        text_pos = np.flatnonzero(
            self._is_used[slots] & (text[: len(slots)] != _GAP_SENTINEL)
        )
        slot_starts = self._slot_start[slots[text_pos]]
        counts = self._slot_start[slots[text_pos] + 1] - slot_starts
        chunk_starts = arrays.find_run_starts(np.cumsum(counts) // _HITS_AT_ONCE)
        for start, end in pairwise([*chunk_starts, len(text_pos)]):
            chunk = slice(start, end + overlap)
            gram_idx = arrays.concat_ranges(slot_starts[chunk], counts[chunk])
            candidates = self._full_windows(
                gram_idx, np.repeat(text_pos[chunk], counts[chunk])
            )
            for batch_start in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                yield candidates[:, batch_start : batch_start + _ALIGNMENT_BATCH_SIZE]

    def _full_windows(self, gram_idx: np.ndarray, at: np.ndarray) -> np.ndarray:
        gram_pos = self._place[gram_idx]
        item = self._item[gram_idx]
        shift = len(self._codes)
        half_band_idx = (at - gram_pos + shift) // self._half_band
        # Prefilter with hashed per-item counters: they can only overcount, and prune most hits.
        bucket = (half_band_idx + item * 104_729) % _MAX_COUNTERS
        counts = np.bincount(bucket, minlength=_MAX_COUNTERS)
        adjacent_counts = np.maximum(
            counts[bucket - 1], counts[(bucket + 1) % _MAX_COUNTERS]
        )
        candidate_hits = np.flatnonzero(
            counts[bucket] + adjacent_counts >= self._needed[item]
        )

        # Each hit belongs to two bands. Sort the packed keys by band, then by position.
        keys = half_band_idx[candidate_hits] << 32 | gram_pos[candidate_hits]
        keys = np.concatenate([keys, keys - 2**32])
        keys, source_idx = np.unique(keys, return_index=True)
        item = np.tile(item[candidate_hits], 2)[source_idx]
        band = keys >> 32 << 32

        # Windows starting in [low, high] contain a hit and enough later ones to meet the threshold.
        last_hit = np.arange(len(keys)) + self._needed[item] - 1
        low = keys.take(last_hit, mode="clip") + self._tolerance.q - self._length[item]
        low = np.maximum(low, band + self._first_start[item])
        high = np.minimum(keys, band + self._last_start[item])
        meets_threshold = (last_hit < len(keys)) & (low <= high)
        item = item[meets_threshold]
        low = low[meets_threshold]
        high = high[meets_threshold]
        low[1:] = np.maximum(low[1:], high[:-1] + 1)

        band, passage_start = np.divmod(
            arrays.concat_ranges(low, high - low + 1), 2**32
        )
        text_start = passage_start + band * self._half_band - shift
        return np.stack([np.repeat(item, high - low + 1), passage_start, text_start])

    def _align(
        self,
        text: np.ndarray,
        passage_start: np.ndarray,
        length: np.ndarray,
        text_start: np.ndarray,
    ) -> np.ndarray:
        """Compute each passage's edit distance to the text within the band at ``text_start``."""
        width = 2 * self._half_band
        text_chars = text.take(
            text_start + np.arange(length.max() + width)[:, None], mode="clip"
        )
        cost = np.zeros((width, len(passage_start)), np.int32)
        for i in range(length.max()):
            passage_chars = self._codes.take(passage_start + i, mode="clip")
            row = cost + (text_chars[i : i + width] != passage_chars)
            row[:-1] = np.minimum(row[:-1], cost[1:] + 1)
            for previous, current in pairwise(row):
                np.minimum(current, previous + 1, out=current)
            cost = np.where(i < length, row, cost)
        return cost.min(axis=0)


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Deduplicate (row, item, edits) columns, keeping the fewest edits per row and item."""
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, arrays.find_run_starts(matches[0] << 32 | matches[1])]
