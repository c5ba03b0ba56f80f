from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import repeats
from tallyworks.llm.repeats import remove_repeated_substrings
from tallyworks.llm.suffix_array import build_suffix_array
from tests.llm.corpora import make_edge_case_documents, generate_text
from tests.llm.plain import remove_duplicate_spans
from tests.support import to_multiset


def cuts(result_df):
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    return [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=40), st.integers(1, 6))
def test_suffixes_are_sorted(symbols, num_repeats):
    data = bytes(symbols) * num_repeats
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


def test_repeat_must_reach_min_length_within_one_document(corpus):
    passage = "".join(Random(0).choices("abcdefgh", k=100))
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[:99]})",
        passage[:50],
        passage[50:],
    ]
    assert [
        retained_bytes
        for _, retained_bytes in cuts(remove_repeated_substrings(corpus(texts)))
    ] == [text.encode() for text in (texts[0], "[]", *texts[2:])]


@pytest.mark.parametrize("length", [1, 9, 100])
def test_overlapping_and_periodic_repeats_match_brute_force(corpus, length):
    rng = Random(length)
    fragments = [generate_text(seed, rng.randint(1, 40)) for seed in range(12)] + [
        "ab" * 90,
        "é" * 70,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(150)]
    assert cuts(
        remove_repeated_substrings(corpus(texts), length)
    ) == remove_duplicate_spans(texts, length)


def test_skew_splitting_preserves_results_when_all_documents_share_a_line(
    corpus, monkeypatch
):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 2000)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 1500)
    shared_line = generate_text("line", 11)
    texts = [
        f"{generate_text(seed % 70, 20)} {shared_line} {generate_text(-seed, 20)}"
        for seed in range(200)
    ]
    assert cuts(remove_repeated_substrings(corpus(texts))) == remove_duplicate_spans(
        texts, 100
    )


def test_handles_edge_case_documents(odd_docs):
    def get_expected_bytes(doc_id, text):
        if (doc_id, text) == (None, generate_text(1, 80)):
            return b""
        return b"x" if doc_id == 7 else (text or "").encode()

    actual = [
        (row.doc_id, bytes(row.kept))
        for row in remove_repeated_substrings(odd_docs).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], get_expected_bytes(*row[:2])) for row in make_edge_case_documents()
    )


def test_empty_table(no_docs):
    assert remove_repeated_substrings(no_docs).isEmpty()
