"""Tests for data quality rules, validation verdicts, profiling and the sales quality gate."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import quality
from tallyworks.operators.validation import validate_nulls
from tallyworks.plans.contracts.freshness import count_delays, measure_lateness
from tallyworks.plans.quality.inputs import input_profile
from tallyworks.plans.quality.sales import load_valid_days
from tallyworks.plans.quality.transactions import table_rules
from tallyworks.sources.tables import SCHEMAS
from tests import awkward_data
from tests.support import to_multiset, collect_tuples


def test_failing_rule_does_not_block_other_rules(table):
    df = table(
        [(1, 5.0), (1, None), (2, math.inf), (None, math.nan)], "id int, amount double"
    )
    rules = [
        quality.max_row_fraction("nulls", F.isnull("amount"), 0.25),
        quality.max_duplicate_keys("repeats", "id"),
        quality.orphans("orphans", "id", table([(2,), (None,)], "id int"), threshold=1),
        quality.max_row_count("strangers", quality.is_null_or_not_in("id", [1])),
        quality.max_value("top", "amount", 5),
        quality.min_value("bottom", "amount", 6),
        quality.min_row_count("rows", 4),
    ]
    assert to_multiset(quality.check_table(df, rules)) == to_multiset(
        [
            ("nulls", True, 0.25, 0.25),
            ("repeats", False, 1, 0),
            ("orphans", False, 2, 1),
            ("strangers", False, 2, 0),
            ("top", True, 5, 5),
            ("bottom", False, 5, 6),
            ("rows", True, 4, 4),
        ]
    )


def test_thresholds_are_overridden_by_rule_name(table):
    customers = table([], "customer_id bigint")
    thresholds = {
        rule.name: rule.threshold for rule in table_rules(customers, {"amount_max": 7})
    }
    assert (thresholds["amount_max"], thresholds["amount_min"]) == (7, 1)
    with pytest.raises(ValueError, match="amount_maximum"):
        table_rules(customers, {"amount_maximum": 7})


def test_verdict_is_struct_that_expands_to_columns(table):
    df = table([("", math.nan, None)], "text string, amount double, day date")
    validated = validate_nulls(df, df.columns)
    verdict = validated.first().verdict
    assert (verdict.passed, verdict.errors) == (False, ["nulls in day"])
    assert collect_tuples(validated.select("verdict.*")) == [
        (False, ["nulls in day"], 1, 1)
    ]


def test_quality_gate_null_rate_threshold_is_inclusive(spark, table, tmp_path):
    def make_daily_batch(day, num_rows):
        amounts = [None, *[1.0] * (num_rows - 1)]
        return [
            (1, 1, amount, date(2026, 1, 1), None, datetime(2026, 1, day))
            for amount in amounts
        ]

    passing = make_daily_batch(1, num_rows=20)
    failing = make_daily_batch(2, num_rows=19)
    report = load_valid_days(
        table(passing + failing, SCHEMAS["customer_sales"]), str(tmp_path)
    )
    assert to_multiset(report) == to_multiset(
        [
            (date(2026, 1, 1), True, [], 20, 20, 0),
            (date(2026, 1, 2), False, ["nulls in amount"], 19, 0, 19),
        ]
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/sales/route=published")
    ) == to_multiset(passing)
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/sales/route=held")
    ) == to_multiset(failing)
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == 2


def test_sla_starts_at_event_time_or_end_of_day_and_deadline_is_inclusive(table):
    day = date(2026, 1, 1)
    deadline = datetime(2026, 1, 2, 4)
    arrivals = [datetime(2026, 1, 1, 9), deadline, deadline.replace(microsecond=1)]
    rows = [
        *[(0, day, arrival) for arrival in arrivals],
        (0, None, deadline),
        (1, day, deadline),
    ]
    feed = table(rows, "id int, day date, ingested_at timestamp_ntz")
    event_log = table(
        [(0, None), (1, deadline), (1, arrivals[0])],
        "id int, occurred_at timestamp_ntz",
    )
    delays = count_delays(feed, event_log, "id", F.col("day"))
    contracts = [("feed", "team", hours, []) for hours in (-1, 3, 4, 4, 5)]
    lateness = measure_lateness(
        table(contracts, SCHEMAS["data_contracts"]), {"feed": delays}
    )
    assert to_multiset(lateness) == to_multiset(
        [
            ("feed", 3, 1, 4, 3, 3 / 4),
            ("feed", 4, 2, 4, 2, 2 / 4),
            ("feed", 5, 1, 4, 1, 1 / 4),
        ]
    )


def test_input_profile_matches_python_reference_counts(spark, awkward_dir):
    def is_unusable(value):
        if isinstance(value, float):
            return not math.isfinite(value)
        return value == [] or (isinstance(value, str) and not value.strip(" "))

    expected = []
    for name, rows in awkward_data.tables().items():
        column_names = [column.split()[0] for column in SCHEMAS[name].split(",")]
        for column, values in zip(column_names, zip(*rows, strict=True), strict=True):
            expected += [
                (
                    name,
                    column,
                    len(rows),
                    values.count(None),
                    sum(map(is_unusable, values)),
                )
            ]
    assert to_multiset(input_profile(spark, awkward_dir)) == to_multiset(expected)
