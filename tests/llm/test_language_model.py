import math
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm.language_model import SamplerConfig, score_documents
from tallyworks.llm.seating import (
    SMALL_DISH_THRESHOLD,
    PitmanYorPrior,
    init_seating,
    resample_seating,
)
from tests.llm.corpora import make_edge_case_documents, generate_text
from tests.llm.plain import split_words
from tests.support import to_multiset

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def is_every_fifth_document():
    return F.col("doc_id") % 5 == 0


def tokenize(text):
    return [*split_words((text or "").translate(ASCII_LOWERCASE_MAP)), None]


def extract_bigrams(text):
    tokens = tokenize(text)
    return list(zip([None, *tokens], tokens, strict=False))


@pytest.fixture(scope="module")
def texts():
    return [
        f"{generate_text(n % 50, n % 30)} Of THE Été" + " again" * 40 * (n % 3)
        for n in range(120)
    ]


@pytest.mark.parametrize(
    ("customers", "small_dish", "sweeps"),
    [
        (6, 1, 25),
        (6, SMALL_DISH_THRESHOLD, 25),
        (2, SMALL_DISH_THRESHOLD, 1),
        (SMALL_DISH_THRESHOLD, SMALL_DISH_THRESHOLD, 1),
    ],
    ids=[
        "customer by customer",
        "as a block",
        "a pair in one sweep",
        "a full block in one sweep",
    ],
)
def test_sampler_converges_to_exact_posterior(customers, small_dish, sweeps):
    prior = PitmanYorPrior(0.5, 2.0)
    parent_prob = 0.4
    num_chains = 20_000
    # Unnormalized probability of each table count, summed over all seating sequences.
    posterior = np.array([1.0] + [0.0] * customers)
    for num_seated in range(customers):
        tables = np.arange(customers + 1)
        new_table_weights = (
            posterior * (prior.strength + prior.discount * tables) * parent_prob
        )
        posterior = posterior * (num_seated - prior.discount * tables) + np.roll(
            new_table_weights, 1
        )

    initial_seating = init_seating(np.full(num_chains, customers))
    rng = np.random.default_rng(0)
    ones = np.ones(num_chains)
    tables, sizes = resample_seating(
        initial_seating,
        np.arange(num_chains),
        ones,
        parent_prob * ones,
        prior,
        sweeps,
        rng,
        small_dish,
    )
    assert (np.add.reduceat(sizes, np.cumsum(tables) - tables) == customers).all()
    frequencies = np.bincount(tables, minlength=customers + 1) / num_chains
    assert frequencies == pytest.approx(posterior / posterior.sum(), abs=0.01)


def test_blocked_and_per_customer_sampling_agree_on_table_sizes():
    def estimate_mean_tables_by_size(small_dish, num_chains=20_000):
        initial_seating = init_seating(np.full(num_chains, 8))
        ones = np.ones(num_chains)
        sampler_args = (
            PitmanYorPrior(0.5, 2.0),
            25,
            np.random.default_rng(1),
            small_dish,
        )
        seating = resample_seating(
            initial_seating, np.arange(num_chains), ones, ones / 3, *sampler_args
        )
        return np.bincount(seating.sizes) / num_chains

    assert estimate_mean_tables_by_size(SMALL_DISH_THRESHOLD) == pytest.approx(
        estimate_mean_tables_by_size(1), abs=0.03
    )


@pytest.mark.parametrize(
    "customers", [[], [0, 1], [2, 3], [500], [0, 17, 1, 16, 900, 2, 0]]
)
def test_resampling_preserves_customer_count_per_dish(customers):
    customers = np.array(customers, np.int64)
    initial_seating = init_seating(customers)
    restaurant_ids = np.zeros_like(customers)
    restaurant_args = (
        restaurant_ids,
        np.array([initial_seating.tables.sum()]),
        restaurant_ids + 0.1,
    )
    tables, sizes = resample_seating(
        initial_seating,
        *restaurant_args,
        PitmanYorPrior(0.8, 5.0),
        3,
        np.random.default_rng(2),
    )
    dish_ids = np.repeat(np.arange(len(customers)), tables)
    assert (sizes > 0).all() and (
        np.bincount(dish_ids, sizes, len(customers)) == customers
    ).all()


def test_partitioned_model_matches_reference_with_zero_sweeps(corpus, texts):
    sampler = SamplerConfig(sweeps=0, burn_in=0, samples=1)
    bigram_counts = Counter(
        bigram
        for n, text in enumerate(texts)
        if n % 5
        for bigram in extract_bigrams(text)
    )
    word_counts = Counter(word for _, word in bigram_counts.elements())
    successor_counts, predecessor_counts = (
        Counter(words) for words in zip(*bigram_counts, strict=True)
    )

    def compute_bigram_prob(context, word):
        dish_counts = predecessor_counts[word], min(predecessor_counts[word], 1)
        parent_prob = sampler.parent.predict(
            dish_counts,
            (len(bigram_counts), len(word_counts)),
            1 / (len(word_counts) + 1),
        )
        dish_counts = bigram_counts[context, word], min(bigram_counts[context, word], 1)
        return sampler.contexts.predict(
            dish_counts, (word_counts[context], successor_counts[context]), parent_prob
        )

    rows = score_documents(
        corpus(texts), is_every_fifth_document(), sampler, cell_bytes=5000
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens = tokenize(texts[row.doc_id])
        base_score = sum(
            math.log10(
                (word_counts[w] + 1) / (word_counts.total() + len(word_counts) + 1)
            )
            for w in tokens
        )
        score = sum(
            math.log10(compute_bigram_prob(*bigram))
            for bigram in extract_bigrams(texts[row.doc_id])
        )
        expected_counts = (
            len(tokens),
            sum(word in word_counts for word in tokens),
            word_counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == expected_counts
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-8
        )


def test_text_probabilities_sum_to_one(corpus):
    words = ["a", "b", "unknown"]
    held_out_texts = [
        "",
        *words,
        *[f"{first} {second}" for first in words for second in words],
    ]
    docs = corpus(
        held_out_texts + ["a b a", "b", "a a", "", "a a a a a b b a a a a a"] * 8
    )
    scores_df = score_documents(
        docs, F.col("doc_id") < len(held_out_texts), cell_bytes=150
    ).filter("held_out")
    probs = np.array([10**row.score for row in scores_df.orderBy("doc_id").collect()])
    empty_prob, one_word_probs, two_word_probs = np.split(probs, [1, 4])
    # Appending a given word scales a text's probability by a factor that depends only on the previous word.
    transition_factors = two_word_probs.reshape(3, 3) / one_word_probs[:, None]
    assert empty_prob + one_word_probs @ np.linalg.solve(
        np.eye(3) - transition_factors, np.ones(3)
    ) == pytest.approx(1)


def test_held_out_text_outscores_baseline_and_reversal_regardless_of_partitioning(
    corpus, texts
):
    docs = corpus([*texts, " ".join(reversed(texts[29].split())), *[""] * 4, texts[29]])
    scores_df = score_documents(docs, is_every_fifth_document(), cell_bytes=12_000)
    backward, forward = (
        scores_df.filter("doc_id IN (120, 125)").orderBy("doc_id").collect()
    )
    assert forward.score > backward.score and forward.score > forward.base_score
    assert forward.perplexity == pytest.approx(
        10 ** (-forward.score / forward.n_tokens)
    )
    repartitioned_scores_df = score_documents(
        docs.repartition(11), is_every_fifth_document(), cell_bytes=12_000, passes=1
    )
    assert to_multiset(repartitioned_scores_df) == to_multiset(scores_df)


def test_handles_edge_case_documents(odd_docs):
    rows = score_documents(odd_docs, F.col("doc_id") > 100).collect()
    expected = [
        (doc_id, doc_id is None or doc_id > 100, len(tokenize(text)))
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    assert len({row.score for row in rows if row.n_tokens == 81}) == 1
    assert all(-math.inf < row.score < 0 for row in rows)


def test_empty_training_set(corpus, no_docs):
    scores_df = score_documents(corpus(["a b", None]), F.lit(True))
    assert to_multiset(
        scores_df.select("n_known", "base_score", "score")
    ) == to_multiset([(0, 0.0, 0.0)] * 2)
    assert score_documents(no_docs, is_every_fifth_document()).isEmpty()
