"""Brute-force reference implementations of the corpus operators, for small inputs."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_spans(texts, min_length):
    """Return the removed spans and remaining bytes of each text. Texts must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(data, mask) if not masked))
        )
    return results


def shingle_weights(text, width=5):
    words = split_words((text or "").lower())
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    weights = Counter((x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys())
    return sum(
        count / sum(n * max(x_j / x_i, y_j / y_i) for (x_j, y_j), n in weights.items())
        for (x_i, y_i), count in weights.items()
        if x_i and y_i
    )


def find_similarity_components(texts_by_id, threshold=0.8):
    """Map each document ID to the smallest ID in its connected component of similar texts."""
    shingles = {doc_id: shingle_weights(text) for doc_id, text in texts_by_id.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingles):
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    roots = {doc_id: doc_id for doc_id in texts_by_id}
    posting_lists = set(map(tuple, inverted_index.values()))
    for left, right in {
        pair for doc_ids in posting_lists for pair in combinations(doc_ids, 2)
    }:
        low, high = sorted((roots[left], roots[right]))
        if (
            low != high
            and probability_jaccard(shingles[left], shingles[right]) >= threshold - 1e-9
        ):
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return roots


def text_measures(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)
