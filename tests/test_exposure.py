"""Tests for the output, summary and query plans of the transaction job with exposure rules."""

import math

import pytest
from pyspark.sql import DataFrameWriter

from tallyworks.plans.transactions.exposure import (
    EXPOSURE_BATCH_RULES,
    EXPOSURE_ROW_RULES,
    caller_rules_job,
)
from tallyworks.plans.transactions.job import transaction_report_job
from tests.awkward_data import ARRIVALS, write_folder
from tests.support import to_multiset, physical_plan


def test_summary_and_tier_transitions_share_one_scan(spark, awkward_dir, monkeypatch):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    write_plans = []
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def spy_write(writer, *args, **kwargs):
        write_plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    transitions_plan = physical_plan(caller_rules_job(session, awkward_dir))
    all_plans = "".join([*write_plans, transitions_plan])
    assert all_plans.count("enriched_row") == all_plans.count("enriched_batch") == 1
    assert "Exchange" not in transitions_plan
    assert "Sort" not in all_plans


def test_key_is_counted_per_base_tier_but_once_in_summary(spark, tmp_path):
    amounts_by_key = {
        (1, 7): [500.0, 500.0, 1200.0],
        (2, None): [-200.0, None, math.nan],
        (None, None): [math.inf],
    }
    rows = [
        (*key, amount, "completed", None, None, ARRIVALS[0])
        for key, amounts in amounts_by_key.items()
        for amount in amounts
    ]
    data_dir = write_folder(tmp_path, {"raw_transactions": rows})
    transitions_df = caller_rules_job(spark, data_dir, str(tmp_path))
    summary_df = spark.read.parquet(f"{tmp_path}/exposure_reports/summary")
    # The default row rule fills a null channel with a placeholder; the batch rule leaves it null.
    for predicate, channel_count in {
        "rule_set = 'row'": 1,
        "rule_set = 'batch'": 0,
    }.items():
        assert to_multiset(
            transitions_df.filter(predicate).drop("rule_set")
        ) == to_multiset(
            [
                ("basic", "low", 3, 400.0, 2, "7_1"),
                ("standard", "low", 1, 1200.0, 1, "7_1"),
                ("basic", None, 1, None, 1, "UNKNOWN_2"),
                ("premium", None, 2, None, 2, "UNKNOWN_2"),
            ]
        )
        assert to_multiset(
            summary_df.filter(predicate).drop("rule_set")
        ) == to_multiset(
            [("low", 4, channel_count, 600.0, 2), (None, 3, channel_count, None, 2)]
        )


def test_written_summary_matches_transaction_report_job(spark, awkward_dir, tmp_path):
    caller_rules_job(spark, awkward_dir, str(tmp_path))
    actual_df = spark.read.parquet(f"{tmp_path}/exposure_reports/summary")
    expected_df = transaction_report_job(
        spark,
        awkward_dir,
        row_rules=EXPOSURE_ROW_RULES,
        batch_rules=EXPOSURE_BATCH_RULES,
    )
    assert len(list((tmp_path / "exposure_reports").iterdir())) == 5
    assert actual_df.dtypes == expected_df.dtypes
    assert to_multiset(actual_df.drop("avg_risk_score")) == to_multiset(
        expected_df.drop("avg_risk_score")
    )
    actual_means, expected_means = (
        {
            row[:2]: row.avg_risk_score
            for row in df.dropna(subset="avg_risk_score").collect()
        }
        for df in (actual_df, expected_df)
    )
    assert actual_means == pytest.approx(expected_means, rel=1e-12)
