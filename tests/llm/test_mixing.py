from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.mixing import golden_ratio_step, mix_sources
from tallyworks.llm.queries import cyclic_weights
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.plain import split_words
from tests.support import to_multiset

WEIGHTS_SCHEMA = "source string, weight double"
# Number of documents per source. Each document has 40 words.
SOURCE_COUNTS = {"big": 300, "mid": 90, "tiny": 4, None: 6}


@pytest.fixture(scope="module")
def docs(table):
    sources = [source for source, count in SOURCE_COUNTS.items() for _ in range(count)]
    return table(
        [
            make_document(n, generate_text(n, 40), source=s)
            for n, s in enumerate(sources)
        ],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def weights(table):
    return table(
        [("big", 1.0), ("mid", 2.0), ("tiny", 5.0), (None, 0.3)], WEIGHTS_SCHEMA
    )


@pytest.fixture(scope="module")
def mixture(docs, weights):
    return mix_sources(docs, weights, block_words=16)


def test_redistributes_excess_budget_from_capped_sources(mixture):
    # "tiny" is capped immediately; the null source only after receiving its share of the excess.
    remaining_words = 16_000 - 480 - 720
    expected = {
        "big": remaining_words / 3,
        "mid": 2 * remaining_words / 3,
        "tiny": 480,
        None: 720,
    }
    assert dict(mixture.sources.select("source", "target").collect()) == pytest.approx(
        expected
    )
    sampled_words = dict(mixture.taken().groupBy("source").sum("taken").collect())
    assert sampled_words == {
        source: round(target) for source, target in expected.items()
    }


def test_documents_repeat_only_after_source_is_exhausted(mixture):
    min_max_df = mixture.taken().groupBy("source").agg(F.min("taken"), F.max("taken"))
    expected = [("big", 0, 40), ("mid", 80, 120), ("tiny", 120, 120), (None, 120, 120)]
    assert to_multiset(min_max_df) == to_multiset(expected)


def test_slots_are_full_and_windows_preserve_source_proportions(mixture):
    slots = (
        mixture.spans.groupBy("slot", "source").sum("words").orderBy("slot").collect()
    )
    assert [slot for slot, _, _ in slots] == list(range(len(slots)))
    assert sum(words != 16 for _, _, words in slots) <= len(SOURCE_COUNTS)
    source_order = [source for _, source, _ in slots]
    for start in range(0, len(source_order) - 100, 13):
        window_counts = Counter(source_order[start : start + 100])
        assert all(
            abs(window_counts[s] - 100 * n / len(source_order)) < 3
            for s, n in Counter(source_order).items()
        )


def test_mixture_depends_on_seed_but_not_partitioning(docs, weights, mixture):
    repartitioned = mix_sources(docs.repartition(5), weights, block_words=16)
    reseeded = mix_sources(docs, weights, block_words=16, seed=1)
    assert (
        to_multiset(repartitioned.spans)
        == to_multiset(mixture.spans)
        != to_multiset(reseeded.spans)
    )


@pytest.mark.parametrize("cells", [1, 2, 6, 89, 1000, 30_030])
def test_golden_ratio_step_visits_every_cell(cells):
    step = golden_ratio_step(cells)
    assert len({slot * step % cells for slot in range(cells)}) == cells


def test_excludes_sources_with_zero_or_missing_weight(docs, table):
    weights = table(
        [("mid", 1.0), ("big", 0.0), ("tiny", None), ("absent", 1.0)], WEIGHTS_SCHEMA
    )
    mixed_df = mix_sources(docs, weights).documents(docs)
    assert to_multiset(mixed_df.groupBy("source").count()) == to_multiset(
        [("mid", 3 * 90)]
    )


def test_handles_edge_case_documents(odd_docs):
    mixture = mix_sources(odd_docs, cyclic_weights(odd_docs))
    sampled_df = (
        mixture.taken()
        .filter("source IS DISTINCT FROM 'books'")
        .select("doc_id", "taken")
    )
    small_source_rows = [row for row in make_edge_case_documents() if row[3] != "books"]
    assert to_multiset(sampled_df) == to_multiset(
        (row[0], 3 * len(split_words(row[1]))) for row in small_source_rows
    )
    mixed_df = mixture.documents(odd_docs)
    assert mixed_df.columns == odd_docs.columns
    assert mixed_df.filter("doc_id = 1").count() == 6


def test_empty_table(no_docs):
    mixture = mix_sources(no_docs, cyclic_weights(no_docs))
    assert mixture.taken().isEmpty() and mixture.spans.isEmpty()
