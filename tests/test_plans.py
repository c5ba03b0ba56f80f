"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from tallyworks.registry import find_queries
from tests.support import physical_plan

QUERIES = find_queries()
ROW_WISE_QUERIES = [
    "connection_debug_copies",
    "critical_products",
    "enrich_transactions",
    "enrich_with_placeholders",
    "flag_high_revenue",
    "flows_with_defaults",
    "transaction_date_repair",
]
SLICED_WINDOW_QUERIES = [
    "contract_version_changes",
    "customer_total_ranks",
    "monthly_rank_movement",
    "running_total_by_customer",
    "transaction_amount_ranks",
    "vip_candidates",
]


@pytest.fixture(scope="module")
def plan_of(spark, small_dir):
    """Provide a helper that returns a query's physical plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: physical_plan(QUERIES[name](session, small_dir))


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize("name", ["enrich_by_row_rules", "enrich_by_batch_rules"])
def test_python_rules_run_in_single_arrow_eval_after_filter(plan_of, name):
    assert re.findall(r"\w+EvalPython|Filter ", plan_of(name)) == [
        "ArrowEvalPython",
        "Filter ",
    ]


@pytest.mark.parametrize("name", ["tier_summary", "tier_summary_by_row_rules"])
def test_summaries_use_predicate_pushdown_and_column_pruning(plan_of, name):
    plan = plan_of(name)
    assert "EqualTo(status,completed)" in plan
    assert "ReadSchema: struct<amount:double,status:string,channel:string>" in plan


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("vip_customer_txns", "LeftSemi"),
        ("non_vip_customer_txns", "LeftAnti"),
        ("customers_without_sales", "LeftAnti"),
    ],
)
def test_customers_are_aggregated_before_join(plan_of, name, kind):
    above_join, _, below_join = plan_of(name).partition(kind)
    assert "Aggregate" not in above_join
    assert "partial_" in below_join


@pytest.mark.parametrize(
    "name",
    ["top_transactions_per_customer", "risk_score_backtest", "daily_customer_sample"],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(name))


def test_top_sales_days_shuffles_once_after_daily_aggregation(plan_of):
    shuffles = re.findall(r"Exchange (\w+)", plan_of("top_sales_days"))
    assert shuffles == ["rangepartitioning", "hashpartitioning"]


def test_ordered_limit_avoids_shuffle(plan_of):
    plan = plan_of("running_total_first20")
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", SLICED_WINDOW_QUERIES)
def test_window_queries_shuffle_by_slice(plan_of, name):
    probe_side = (
        plan_of(name)
        .partition("BroadcastHashJoin")[2]
        .partition("BroadcastExchange")[0]
    )
    assert "Window" in probe_side
    (shuffle,) = re.findall("Exchange .*", probe_side)
    assert "_slice" in shuffle
