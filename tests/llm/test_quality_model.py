from itertools import combinations

import numpy as np
import pytest

from tallyworks.llm import factorization
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.factorization import FactorizationMachine, SparseRows
from tallyworks.llm.quality_model import train_quality_model
from tallyworks.llm.queries import quality_scores
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_linear_time_scoring_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    feature_indices = np.array([0, 2, 3, 8])
    values = rng.normal(size=4)
    entries = list(zip(feature_indices, values, strict=True))
    expected = 0.3 + sum(model.weights[i] * x for i, x in entries)
    for (i, x), (j, y) in combinations(entries, 2):
        expected += model.vectors[i] @ model.vectors[j] * x * y
    assert model.margins(
        SparseRows(feature_indices, values, np.array([0, 4]))
    ) == pytest.approx(expected)


def test_factorization_machine_learns_xor():
    x1, x2 = np.random.default_rng(0).integers(2, size=(2, 2000))
    feature_indices = np.column_stack([x1, 2 + x2]).ravel()
    rows = SparseRows(feature_indices, np.ones(4000, np.float32), np.arange(0, 4001, 2))
    model = factorization.fit(rows, x1 ^ x2, 4, rank=4, epochs=10, seed=0)
    assert ((model.probabilities(rows) > 0.5) == x1 ^ x2).all()


def test_held_out_accuracy(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    rows = (
        quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    positive_scores, negative_scores = (
        [row.score for row in rows if row.quality == label] for label in (1, 0)
    )
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.97


def test_metadata_features_are_opt_in_and_learned_from_capped_sample(table):
    docs = table(
        [make_document(n, "same words", source=f"s{n % 2}") for n in range(300)],
        DOCUMENTS_SCHEMA,
    )
    labels = table([(n, n % 2) for n in range(300)], LABELS_SCHEMA)
    text_only_scores_df = train_quality_model(docs, labels).score(docs)
    assert text_only_scores_df.select("score").distinct().count() == 1
    metadata_scores_df = train_quality_model(
        docs, labels, metadata=["source"], max_examples=40
    ).score(docs)
    assert all(
        round(score) == doc_id % 2 for doc_id, score in metadata_scores_df.collect()
    )


def test_end_of_long_text_affects_score(corpus, table):
    texts = [
        generate_text(n, 50) if n % 2 else generate_text(n, 50).replace(" ", "$$$ ")
        for n in range(100)
    ]
    model = train_quality_model(
        corpus(texts), table([(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    )
    prefix = generate_text("start", 20_000)
    scores = dict(model.score(corpus([prefix, prefix + texts[0] * 5000])).collect())
    assert scores[0] > scores[1]


def test_handles_edge_case_documents_and_labels(odd_docs, table):
    labels = table(
        [(1, 1), (1, 0), (2, 1), (3, 0), (None, 1), (4, None), (5, 7), (99, 1)],
        LABELS_SCHEMA,
    )
    scores_df = train_quality_model(odd_docs, labels, metadata=["n_chars"]).score(
        odd_docs
    )
    assert to_multiset(scores_df.select("doc_id")) == to_multiset(
        row[:1] for row in make_edge_case_documents()
    )
    assert all(0 <= score <= 1 for _, score in scores_df.collect())


def test_empty_tables(no_docs, corpus, table):
    model = train_quality_model(no_docs, table([], LABELS_SCHEMA))
    assert model.score(no_docs).isEmpty()
    assert to_multiset(model.score(corpus([None, "some text"]))) == to_multiset(
        [(0, 0.5), (1, 0.5)]
    )
