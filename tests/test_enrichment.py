"""Tests comparing the base, row and batch rule sets, and tests for custom rules."""

import math
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.types import DoubleType, StringType

from tallyworks.functions.bands import Bands
from tallyworks.operators.python_rules import BatchRule, RowRule, apply_rules
from tallyworks.plans.transactions import comparison, enrichment, tiers
from tallyworks.plans.transactions.scoring import RECORD_COLUMNS, Scoring
from tallyworks.plans.transactions.user_rules import BATCH_RULES, ROW_RULES
from tallyworks.sources.synthetic import generate_transactions
from tallyworks.sources.tables import SCHEMAS, read_transactions
from tests.support import to_multiset, collect_tuples, values

DAY = "2026-01-02"
# Customer ID, amount, date and channel.
EDGE_CASE_ROWS = [
    (1, None, DAY, " retail "),
    (1, math.nan, DAY, "online"),
    (1, 1000.0, DAY, "on-line 2"),
    (1, 1000.01, None, None),
    (None, 3000.0, DAY, "straße"),
    (2**53 + 1, 3000.01, DAY, "online"),
    (1, -math.inf, DAY, ""),
]


@pytest.fixture(scope="module")
def odd(table):
    rows = [
        (txn_id, customer_id, amount, "completed", day, channel, datetime(2026, 1, 2))
        for txn_id, (customer_id, amount, day, channel) in enumerate(EDGE_CASE_ROWS)
    ]
    return table(rows, SCHEMAS["raw_transactions"]).coalesce(1)


def added(enriched_df):
    return collect_tuples(enriched_df.orderBy("transaction_id").drop(*RECORD_COLUMNS))


def test_base_rules_on_edge_cases(odd):
    assert added(enrichment.enrich(odd)) == [
        ("basic", 0.1, "RETAIL", "1_20260102_ RE"),
        ("premium", 0.9, "ONLINE", "1_20260102_ONL"),
        ("basic", 0.1, "ONLINE", "1_20260102_ON-"),
        ("standard", 0.5, None, "1"),
        ("standard", 0.5, "STRAE", "20260102_STR"),
        ("premium", 0.9, "ONLINE", "9007199254740993_20260102_ONL"),
        ("basic", 0.1, "", "1_20260102_"),
    ]


def test_row_rules_and_native_equivalent_on_edge_cases(odd):
    expected = [
        ("basic", 0.1, "RETAIL", "1_20260102_ RE"),
        ("basic", 0.1, "ONLINE", "1_20260102_ONL"),
        ("basic", 0.1, "ONLINE", "1_20260102_ON-"),
        ("standard", 0.5, "UNKNOWN", "UNKNOWN"),
        ("standard", 0.5, "STRASSE", "UNKNOWN"),
        ("premium", 0.9, "ONLINE", "9007199254740993_20260102_ONL"),
        ("basic", 0.1, "", "1_20260102_X"),
    ]
    assert added(enrichment.enrich_with_rules(odd, ROW_RULES)) == expected
    assert added(enrichment.enrich_without_nulls(odd)) == expected


@pytest.mark.parametrize("batches", [1, len(EDGE_CASE_ROWS)])
def test_batch_rules_on_edge_cases_are_independent_of_batching(odd, batches):
    batched_df = odd.repartitionById(batches, odd.transaction_id.cast("int"))
    assert added(enrichment.enrich_with_rules(batched_df, BATCH_RULES)) == [
        (None, "RETAIL"),
        (None, "ONLINE"),
        ("basic", "ONLINE"),
        ("standard", None),
        ("standard", "STRASSE"),
        ("premium", "ONLINE"),
        (None, ""),
    ]


def test_rule_sets_match_on_clean_rows(spark):
    assert comparison.count_mismatches(generate_transactions(spark, 10_000)).isEmpty()


def test_mean_of_identical_scores_is_exact(table):
    schema = "tier string, risk_score double, channel_norm string, count bigint"
    counts_df = table(
        [("basic", 0.1, "WEB", 13_581), ("top", 0.9, "WEB", 10**13 + 1)], schema
    )
    assert sorted(values(tiers.summarize_counts(counts_df), "avg_risk_score")) == [
        0.1,
        0.9,
    ]


@pytest.mark.parametrize("scale", [2e7, 1e-17])
def test_summary_averages_custom_scores_of_any_magnitude(odd, scale):
    rules = [
        RowRule("tier", lambda status: status, ("status",)),
        RowRule("channel_norm", lambda tier: tier, ("tier",)),
        RowRule(
            "risk_score", lambda txn_id: txn_id * scale, ("transaction_id",), "double"
        ),
    ]
    assert tiers.summarize(odd, rules).first().avg_risk_score / scale == pytest.approx(
        3
    )


def test_summary_calls_rule_once_per_distinct_input(spark, odd):
    call_count = spark.sparkContext.accumulator(0)
    rules = [
        RowRule("tier", lambda customer_id: call_count.add(1), ("customer_id",)),
        RowRule("channel_norm", lambda status: status, ("status",)),
        RowRule("row_key", lambda txn_id: call_count.add(100), ("transaction_id",)),
    ]
    assert to_multiset(tiers.summarize(odd, rules)) == to_multiset(
        [(None, len(EDGE_CASE_ROWS), 1)]
    )
    assert call_count.value == 3


@pytest.mark.parametrize("batches", [1, len(EDGE_CASE_ROWS)])
def test_batch_rules_receive_nullable_integers_without_precision_loss(odd, batches):
    batched_df = odd.repartitionById(batches, odd.transaction_id.cast("int"))
    rule = BatchRule("text", lambda ids: ids.astype("string"), ("customer_id",))
    expected = [
        (customer_id and str(customer_id),) for customer_id, *_ in EDGE_CASE_ROWS
    ]
    assert added(enrichment.enrich_with_rules(batched_df, [rule])) == expected


def test_benchmarked_rule_sets_are_equivalent(spark):
    clean_df = generate_transactions(spark, 10_000)
    rule_sets = comparison.TIMED_RULE_SETS
    assert all(
        {rule.output for rule in rules} >= set(tiers.SUMMARY_INPUT_COLUMNS)
        for rules in rule_sets.values()
    )
    assert comparison.count_mismatches(clean_df, rule_sets).isEmpty()


def test_row_rules_receive_native_python_values(table):
    row = (2**53 + 1, math.nan, "é", True, datetime(2026, 1, 2), ["a", None])
    schema = "a bigint, b double, c string, d boolean, e timestamp_ntz, f array<string>"
    rule = RowRule("seen", lambda *args: repr(args), tuple("abcdef"))
    actual = values(
        apply_rules(table([row, (None,) * 6], schema).coalesce(1), [rule]), "seen"
    )
    assert actual == [repr(row), repr((None,) * 6)]


def test_rules_can_declare_spark_types_and_return_categoricals(table):
    rules = [
        RowRule("half", lambda n: n and n / 2, ("n",), DoubleType()),
        BatchRule(
            "size",
            lambda n: pd.cut(n, [0, 5, 9], labels=["S", "L"]),
            ("n",),
            StringType(),
        ),
    ]
    assert to_multiset(
        apply_rules(table([(5,), (6,), (None,)], "n int"), rules)
    ) == to_multiset([(5, 2.5, "S"), (6, 3.0, "L"), (None, None, None)])


def test_custom_rules_can_be_chained(table):
    rules = [
        RowRule(
            "parts",
            lambda text, sep: text.split(sep),
            ("text", "mark"),
            "array<string>",
        ),
        BatchRule(
            "size", lambda parts, n: parts.map(len) * n, ("parts", "n"), "bigint"
        ),
    ]
    df = table([("a-b", "-", 10), ("c", "+", 2)], "text string, mark string, n int")
    assert to_multiset(apply_rules(df, rules).select("parts", "size")) == to_multiset(
        [(["a", "b"], 20), (["c"], 2)]
    )


def test_summary_accepts_custom_rules(odd):
    rules = [
        RowRule(
            "tier",
            lambda customer_id: "known" if customer_id else "guest",
            ("customer_id",),
        ),
        BatchRule("channel_norm", lambda channels: channels.str[:1], ("channel",)),
    ]
    assert to_multiset(tiers.summarize(odd, rules)) == to_multiset(
        [("known", 6, 3), ("guest", 1, 1)]
    )


def test_tiers_and_risky_channel_are_configurable(odd):
    scoring = Scoring(Bands(("small", "large"), (999,)), risky_channel="straße")
    scores = values(enrichment.enrich(odd, scoring), "risk_score")
    assert scores == [0.1, 0.5, 0.5, 0.5, 0.9, 0.5, 0.1]


def test_revenue_flag_and_status_cleaning_compose_in_either_order(table):
    df = table(
        [(1000.0, " done"), (1000.01, "\tx"), (None, None)],
        "amount double, status string",
    )
    flag = enrichment.with_revenue_flag
    clean = enrichment.with_clean_status
    expected = [(False, "DONE"), (True, "\tX"), (False, None)]
    for result_df in (
        df.transform(flag).transform(clean),
        df.transform(clean).transform(flag),
    ):
        assert (
            collect_tuples(result_df.select("high_revenue", "status_clean")) == expected
        )
    assert values(df.transform(flag, threshold=5), "high_revenue") == [
        True,
        True,
        False,
    ]


def test_benchmark_processes_same_row_count_for_each_rule_set(spark, small_dir):
    timings = {
        row.rule_set: row
        for row in comparison.rule_set_timing(spark, small_dir).collect()
    }
    completed_count = (
        read_transactions(spark, small_dir).where("status = 'completed'").count()
    )
    assert list(timings) == ["base", "row", "batch"]
    for timing in timings.values():
        assert (timing.runs, timing.txns) == (3, completed_count)
        assert 0 < timing.best_seconds <= timing.mean_seconds
        assert timing.slowdown == timing.mean_seconds / timings["base"].mean_seconds
