from random import Random

import pyarrow as pa
import pytest

from tallyworks.llm import qgram_filter
from tallyworks.llm.corpus import SCHEMAS
from tallyworks.llm.decontamination import drop_contaminated, find_contamination
from tallyworks.llm.qgram_filter import QGramIndex, MatchTolerance
from tests.llm.corpora import make_edge_case_documents, generate_text
from tests.llm.plain import min_substring_edit_distance
from tests.support import to_multiset

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]


def damaged(text, num_edits, rng):
    """Apply random character deletions, substitutions and insertions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [2**19, 200])
def test_qgram_filter_finds_all_matches_within_edit_tolerance(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(hits_at_once)
    tolerance = MatchTolerance(passage_chars=30, edit_share=0.12, q=5, min_chars=12)

    def random_string(size):
        return "".join(rng.choices("abcd", k=size))

    items = [random_string(size) for size in (12, 25, 30, 47)] + ["ab" * 16]
    texts = [
        random_string(rng.randint(0, 9))
        + damaged(item, rng.randint(0, 6), rng)
        + random_string(n % 3)
        for n, item in enumerate(items * 30)
    ]
    expected = {}
    for item_index, item in enumerate(items):
        for start in range(max(len(item) - 30, 0) + 1):
            passage = item[start : start + 30]
            for row, text in enumerate(texts):
                if (
                    edits := min_substring_edit_distance(passage, text)
                ) <= tolerance.edits(len(passage)):
                    expected[row, item_index] = min(
                        edits, expected.get((row, item_index), edits)
                    )
    matches = QGramIndex(pa.array(items), tolerance).search(pa.array(texts))
    actual = sorted(
        zip(matches.edits, matches.row, matches.item, strict=True), reverse=True
    )
    assert {(row, item): edits for edits, row, item in actual} == expected
    assert 50 < len(expected) < len(texts)


@pytest.mark.parametrize("hits_at_once", [2**19, 50])
def test_partial_quotes_match_brute_force_at_all_offsets(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(hits_at_once)
    tolerance = MatchTolerance(passage_chars=30, edit_share=0.12, q=5, min_chars=12)
    items = ["".join(rng.choices("abcd", k=size)) for size in (70, 55)] + ["abc" * 15]
    # Some excerpts span two items; a matched passage must not cross an item boundary.
    excerpts = ["".join(items)[start : start + 31] for start in range(0, 140, 2)]
    texts = [damaged(excerpt, rng.randint(0, 4), rng) for excerpt in excerpts]
    expected = []
    for row, text in enumerate(texts):
        for item_index, item in enumerate(items):
            edits = min(
                min_substring_edit_distance(item[pos : pos + 30], text)
                for pos in range(len(item) - 29)
            )
            if edits <= tolerance.edits(30):
                expected.append((row, item_index, edits))
    matches = QGramIndex(pa.array(items), tolerance).search(pa.array(texts))
    assert list(zip(matches.row, matches.item, matches.edits, strict=True)) == expected
    assert 20 < len(expected) < len(texts)


def test_detects_quote_at_any_item_offset(corpus, table):
    item = "".join(Random(0).choices("abcdefghijklmnop", k=200))

    def make_quote(start, edits):
        """Return 80 characters of the item, with substitutions that each alter nine q-grams."""
        edit_positions = range(8, 9 * edits, 9)
        return "".join(
            "_" if pos in edit_positions else item[start + pos] for pos in range(80)
        )

    cases = [(start, edits) for start in range(121) for edits in (0, 6, 7)]
    docs = corpus([make_quote(*case) for case in cases])
    benchmark = table([(1, item)], BENCHMARK_SCHEMA)
    expected = [
        (row, edits if edits <= 6 else None) for row, (_, edits) in enumerate(cases)
    ]
    assert to_multiset(
        find_contamination(docs, benchmark).select("doc_id", "edits")
    ) == to_multiset(expected)
    clean_ids = [(row,) for row, edits in expected if edits is None]
    assert to_multiset(
        drop_contaminated(docs, benchmark).select("doc_id")
    ) == to_multiset(clean_ids)


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_detects_full_partial_and_fuzzy_matches(corpus, table, block_chars):
    items = [generate_text(f"item {n}", 40) for n in range(3)]
    texts = [
        f"{generate_text(0, 30_000)} {items[0]}",
        items[1].upper().replace(" ", " \n\t") + items[2],
        f"{generate_text(1, 20)} {items[2][37:140]} {generate_text(2, 20)}",
        "".join("_" if pos % 20 == 0 else char for pos, char in enumerate(items[0])),
        f"{generate_text(3, 50)} {items[0][:50]}",
        items[0][50:100],
    ]
    benchmark = table(list(enumerate(items)), BENCHMARK_SCHEMA)
    result_df = find_contamination(corpus(texts), benchmark, block_chars=block_chars)
    contaminated_rows = [
        (0, True, [0], 0),
        (1, True, [1, 2], 0),
        (2, True, [2], 0),
        (3, True, [0], 4),
    ]
    assert to_multiset(result_df) == to_multiset(
        [*contaminated_rows, (4, False, [], None), (5, False, [], None)]
    )


def test_handles_edge_case_documents_and_benchmark_items(odd_docs, table):
    quote = generate_text(1, 80)[40:200]
    items = [
        (None, generate_text(4, 90)),
        (1, quote),
        (1, quote),
        (2, None),
        (3, ""),
        (4, "xx"),
    ]
    benchmark = table(items, BENCHMARK_SCHEMA)
    result_df = find_contamination(odd_docs, benchmark)
    assert result_df.count() == len(make_edge_case_documents())
    contaminated_df = result_df.filter("contaminated").select("doc_id", "item_ids")
    assert to_multiset(contaminated_df) == to_multiset(
        [(1, [1]), (1, [1]), (None, [1]), (None, [])]
    )
    clean_rows = [
        row
        for row in odd_docs.collect()
        if row.text not in (generate_text(1, 80), generate_text(4, 90))
    ]
    assert to_multiset(drop_contaminated(odd_docs, benchmark)) == to_multiset(
        clean_rows
    )


def test_empty_tables(odd_docs, no_docs, table):
    assert to_multiset(
        drop_contaminated(odd_docs, table([], BENCHMARK_SCHEMA))
    ) == to_multiset(odd_docs)
    assert find_contamination(
        no_docs, table([(1, generate_text(1, 30))], BENCHMARK_SCHEMA)
    ).isEmpty()
