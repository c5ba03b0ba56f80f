from random import Random

import pytest

from tallyworks.llm import quantile_sketch
from tallyworks.llm.quality_rules import (
    evaluate_quality,
    drop_low_quality,
    compute_text_metrics,
)
from tallyworks.operators import joins
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.plain import text_measures
from tests.support import to_multiset, physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_metrics_match_brute_force(corpus):
    rng = Random(0)
    fragments = ["a ", "a ", "b\n", "b\n", " ", "\r\n", "#<", "😀", " ", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)]
    expected = [(doc_id, *text_measures(text)) for doc_id, text in enumerate(texts)]
    assert to_multiset(
        compute_text_metrics(corpus(texts)).select("doc_id", *COUNT_COLUMNS)
    ) == to_multiset(expected)


def test_base_rules_at_boundary_values(corpus):
    repeat_template = "v w x y z {} v w x y z"
    texts = [
        generate_text(0, 9),
        generate_text(0, 10),
        repeat_template.format(generate_text(0, 40)),
        repeat_template.format(generate_text(0, 39)),
    ]
    failed = dict(
        compute_text_metrics(corpus(texts)).select("doc_id", "base_failed").collect()
    )
    assert failed == {0: True, 1: False, 2: False, 3: True}


def test_merging_sketches_preserves_accuracy(table):
    rng = Random(0)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)])
    values_df = table(
        [(n % 7, value) for n, value in enumerate(values)], "part int, value double"
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(values_df, ["part"], "value"), []
    )
    assert to_multiset(merged_df) == to_multiset(
        quantile_sketch.sketch(values_df, [], "value")
    )
    count, *quantiles = quantile_sketch.estimate_quantiles(
        merged_df, [], low=0.1, middle=0.5, high=0.99
    ).first()
    assert count == 2000
    assert quantiles == pytest.approx(
        [0, values[999], values[1979]], rel=quantile_sketch.RELATIVE_ACCURACY
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(table):
    def make_symbol_heavy_text(seed):
        return generate_text(seed, 60).replace(" ", "* ")

    rows = [make_document(n, generate_text(n, 60), "en", "news") for n in range(200)]
    rows += [
        make_document(n, make_symbol_heavy_text(n), "de", "forum")
        for n in range(200, 240)
    ]
    groups = [("en", "news"), ("de", "forum"), ("de", "rare"), ("xx", "rare")]
    rows += [
        make_document(1000 + n, make_symbol_heavy_text(n), *group)
        for n, group in enumerate(groups)
    ]
    rows += [make_document(2000, generate_text(1, 60).upper(), "en", "news")]
    rows += [make_document(2001, generate_text(2, 600).replace(" ", ""), "en", "news")]
    quality_df = evaluate_quality(table(rows, DOCUMENTS_SCHEMA), min_group=30)
    assert dict(
        quality_df.filter("NOT kept").select("doc_id", "failed_rules").collect()
    ) == {
        1000: ["symbols"],
        1003: ["symbols"],
        2000: ["capitals"],
        2001: ["word_length"],
    }


def get_failed_rules(table, rows):
    quality_df = evaluate_quality(table(rows, DOCUMENTS_SCHEMA), min_group=30)
    return dict(
        quality_df.filter("NOT kept").select("doc_id", "failed_rules").collect()
    )


def test_letter_spaced_text_fails_min_word_length_threshold(table):
    def make_letter_spaced_text(num_letters):
        # Synthetic low-quality text: single letters separated by spaces.
        return " ".join(
            Random(num_letters).choices("abcdefghijklmnopqrstuvwxyz", k=num_letters)
        )

    rows = [make_document(n, generate_text(n, 200)) for n in range(40)]
    rows += [
        make_document(100, make_letter_spaced_text(10)),
        make_document(101, make_letter_spaced_text(300)),
    ]
    assert get_failed_rules(table, rows) == {100: ["word_length"], 101: ["word_length"]}


def test_thresholds_scale_with_group_dispersion(table):
    def make_text(seed, num_capitalized, num_lengthened):
        words = generate_text(seed, 1000).split()
        words[:num_capitalized] = [
            word.capitalize() for word in words[:num_capitalized]
        ]
        words[:num_lengthened] = [word + "ssssss" for word in words[:num_lengthened]]
        return " ".join(words)

    rows = [make_document(n, make_text(n, 100, 200), source="even") for n in range(40)]
    rows += [
        make_document(40 + n, make_text(n, 5 * n, 10 * n), source="varied")
        for n in range(40)
    ]
    for first_id, source in [(100, "even"), (200, "varied")]:
        rows += [make_document(first_id, make_text(0, 450, 200), source=source)]
        rows += [make_document(first_id + 1, make_text(0, 100, 750), source=source)]
    assert get_failed_rules(table, rows) == {100: ["capitals"], 101: ["word_length"]}


def test_thresholds_are_relaxed_for_short_texts_and_rare_languages(table):
    rows = [make_document(n, generate_text(n, 1000)) for n in range(40)]
    rows += [make_document(100, generate_text(0, 7) + " Licensed under CC BY-NC 4.0.")]
    rows += [make_document(101, generate_text(1, 10) + " " + "x" * 40)]
    long_word_text = generate_text(2, 1000).replace(" ", "nen ")
    rows += [
        make_document(102, long_word_text, lang="xx"),
        make_document(103, long_word_text),
    ]
    assert get_failed_rules(table, rows) == {103: ["word_length"]}


def test_hot_key_handling_preserves_quality_results(table, monkeypatch):
    rows = [
        make_document(n, generate_text(n, 200), source="large" if n < 60 else None)
        for n in range(70)
    ]
    docs = table(
        [*rows, make_document(100, generate_text(0, 200).upper(), source="large")],
        DOCUMENTS_SCHEMA,
    )
    expected = to_multiset(evaluate_quality(docs, min_group=30))
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    quality_df = evaluate_quality(docs, min_group=30)
    assert to_multiset(quality_df) == expected
    assert to_multiset(quality_df.filter("NOT kept").select("doc_id")) == to_multiset(
        [(100,)]
    )


@pytest.mark.parametrize(("room", "shuffled"), [(2000, False), (200, True)])
def test_skewed_group_is_shuffled_only_when_thresholds_exceed_broadcast_limit(
    table, monkeypatch, room, shuffled
):
    rows = [
        make_document(n, generate_text(n, 200), source="large" if n < 60 else None)
        for n in range(70)
    ]
    uppercase_text = generate_text(0, 200).upper()
    rows += [
        make_document(100, uppercase_text, source="large"),
        make_document(101, uppercase_text, source=None),
    ]
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    # The two group keys fit within either broadcast limit; their thresholds fit only the larger one.
    monkeypatch.setattr(joins, "BROADCAST_TEXT_BYTES", room)
    quality_df = evaluate_quality(table(rows, DOCUMENTS_SCHEMA), min_group=30)
    plan = physical_plan(quality_df)
    assert ("Exchange hashpartitioning" in plan, "_salt" in plan) == (
        shuffled,
        shuffled,
    )
    expected = [(n, True, []) for n in range(70)] + [
        (n, False, ["capitals"]) for n in (100, 101)
    ]
    assert to_multiset(
        quality_df.select("doc_id", "kept", "failed_rules")
    ) == to_multiset(expected)


def test_handles_edge_case_documents(odd_docs):
    expected = [(row[0], *text_measures(row[1])) for row in make_edge_case_documents()]
    assert to_multiset(
        evaluate_quality(odd_docs).select("doc_id", *COUNT_COLUMNS)
    ) == to_multiset(expected)
    assert to_multiset(drop_low_quality(odd_docs)) == to_multiset(
        odd_docs.filter("n_chars > 100 AND text LIKE '% %'")
    )


def test_empty_table(no_docs):
    assert evaluate_quality(no_docs).isEmpty()
