"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from tallyworks.llm.arrays import keep_first_bytes, uint64_windows

# Three symbols or ranks are packed into one 63-bit sort key.
_BITS_PER_SYMBOL = 21
MAX_LENGTH = 2**_BITS_PER_SYMBOL - 1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of a byte string, in lexicographic order."""
    if len(data) > MAX_LENGTH:
        raise ValueError(f"cannot sort more than {MAX_LENGTH} suffixes at once")
    return _sort_suffixes(data.astype(np.int32) + 1)


def mark_first_occurrences(
    data: np.ndarray, is_candidate: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the earliest candidate start of each distinct ``length``-byte substring.

    Equal substrings are adjacent in the suffix array, so each is compared with its predecessor.
    """
    order = build_suffix_array(data)
    order = order[is_candidate[order]]
    chunks = uint64_windows(data)
    match_idx = np.arange(1, len(order))
    for offset in range(0, length, 8):
        difference = (
            chunks[order[match_idx] + offset] ^ chunks[order[match_idx - 1] + offset]
        )
        match_idx = match_idx[keep_first_bytes(difference, length - offset) == 0]
    is_first = np.zeros(len(data), bool)
    is_first[
        np.minimum.reduceat(order, np.delete(np.arange(len(order)), match_idx))
    ] = True
    return is_first


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive integer symbols using DC3."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int32)])
    # The mod-1 half always ends in a padded triple, so comparisons never cross into the mod-2 half.
    sample = np.r_[1 : size + 1 : 3, 2:size:3].astype(np.int32)
    order, ranks = _rank_triples(text, sample)
    if ranks.max() < len(sample):
        order = _sort_suffixes(ranks)
    return _merge_unsampled_suffixes(text, sample[order])


def _rank_triples(
    text: np.ndarray, sample: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the sampled triples and the dense rank of each."""
    triples = _pack_sort_key(text[sample], text[1:][sample], text[2:][sample])
    order = np.argsort(triples)
    ranks = np.empty(len(sample), np.int32)
    ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    return order.astype(np.int32), ranks


def _merge_unsampled_suffixes(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Sort the suffixes at multiples of three, and merge them into the sorted ``sample``.

    After advancing one or two symbols, both suffixes in a comparison are at sampled positions, so
    their ranks break any tie.
    """
    size = len(text) - 3
    sample = sample[sample < size]
    rank = np.zeros(len(text), np.int32)
    rank[sample] = np.arange(1, len(sample) + 1)

    def pack_mod1_key(starts: np.ndarray) -> np.ndarray:
        return _pack_sort_key(text[starts], rank[1:][starts])

    def pack_mod2_key(starts: np.ndarray) -> np.ndarray:
        return _pack_sort_key(text[starts], text[1:][starts], rank[2:][starts])

    unsampled = 3 * np.argsort(pack_mod1_key(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    insert_idx = np.searchsorted(
        pack_mod1_key(sample[is_mod1]), pack_mod1_key(unsampled)
    )
    insert_idx += np.searchsorted(
        pack_mod2_key(sample[~is_mod1]), pack_mod2_key(unsampled)
    )
    return np.insert(sample, insert_idx, unsampled)


def _pack_sort_key(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    key = first.astype(np.int64)
    for part in others:
        key <<= _BITS_PER_SYMBOL
        key |= part
    return key
