from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from tallyworks.llm import probminhash
from tallyworks.llm.components import connected_components
from tallyworks.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyworks.llm.steps import Scratch
from tallyworks.operators import joins
from tests.llm import plain
from tests.llm.corpora import replace_every_nth_word, generate_text
from tests.support import to_multiset

BASE_TEXT = generate_text("base", 300)
TEXT_PAIRS = [
    (BASE_TEXT, replace_every_nth_word(BASE_TEXT, 40)),
    (BASE_TEXT, replace_every_nth_word(BASE_TEXT, 9)),
    (BASE_TEXT, generate_text("other", 300)),
    (BASE_TEXT, f"{BASE_TEXT} {BASE_TEXT[:700]} {BASE_TEXT[:700]}"),
    ("one two three four five six", "one two three four five"),
    ("Too short", "too\tSHORT"),
]


@pytest.mark.parametrize("pair", TEXT_PAIRS, ids=range(len(TEXT_PAIRS)))
def test_signatures_approximate_probability_jaccard(pair):
    expected = plain.probability_jaccard(*map(plain.shingle_weights, pair))
    shingles = probminhash.weighted_shingles(pa.array(pair), 5)
    exact_similarity = probminhash.probability_jaccard(shingles.of(0), shingles.of(1))
    assert exact_similarity == pytest.approx(expected)
    left_signature, right_signature = probminhash.signatures(shingles, 4096)
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )


def test_signature_is_independent_of_batch():
    single_signature, batched_signature = (
        probminhash.signatures(probminhash.weighted_shingles(pa.array(texts), 5), 64)[
            -1
        ]
        for texts in ([BASE_TEXT], ["", "a b", generate_text(0, 5000), BASE_TEXT])
    )
    assert (single_signature == batched_signature).all()


@pytest.mark.parametrize("hot_key_rows", [joins.HOT_KEY_ROWS, 20])
def test_clusters_match_brute_force(corpus, monkeypatch, hot_key_rows):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    words = generate_text("chain", 900).split()
    chain = [" ".join(words[start : start + 200]) for start in range(0, 700, 18)]
    near_threshold_texts = [
        replace_every_nth_word(BASE_TEXT, interval, f"mark{interval}")
        for interval in range(30, 90)
    ]
    shared_passage_texts = [
        f"{generate_text('passage', 90)} {generate_text(seed, 14)}"
        for seed in range(40)
    ]
    texts = [
        *chain,
        *near_threshold_texts,
        *shared_passage_texts,
        BASE_TEXT,
        BASE_TEXT,
        generate_text("alone", 50),
    ]
    expected = plain.find_similarity_components(dict(enumerate(texts)))
    assert len({expected[doc_id] for doc_id in range(len(chain))}) == 1
    assert dict(cluster_near_duplicates(corpus(texts)).collect()) == expected


def test_connected_components_of_long_chain_and_star(spark, table):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(999, leaf) for leaf in range(500, 600)],
        (700, 701),
        (701, 700),
    ]
    with Scratch(spark, "test") as scratch:
        actual = connected_components(
            scratch, table(edges, "source int, target int")
        ).collect()
    star_component = dict.fromkeys([*range(500, 600), 999], 500)
    assert dict(actual) == dict.fromkeys(chain, 0) | star_component | {
        700: 700,
        701: 700,
    }


def test_similarity_threshold_is_inclusive(corpus):
    first, second = (generate_text(seed, 104).split() for seed in "ab")
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    assert dict(cluster_near_duplicates(corpus(texts)).collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_handles_edge_case_documents(odd_docs):
    singletons = [(doc_id, doc_id) for doc_id in (2, 2, None, -6, 2**62, 7)]
    duplicates = [(1, 1), (1, 1), (None, 1)]
    blanks = [(doc_id, 3) for doc_id in (None, 3, 4, 5)]
    assert to_multiset(cluster_near_duplicates(odd_docs)) == to_multiset(
        [*singletons, *duplicates, *blanks]
    )


def test_deduplication_keeps_one_original_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in (1, 2, 2, None, 3, -6, 2**62, 7)
    )
    assert deduplicated_df.columns == odd_docs.columns and not to_multiset(
        deduplicated_df
    ) - to_multiset(odd_docs)


def test_empty_table(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()
