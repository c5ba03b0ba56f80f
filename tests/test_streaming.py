"""Test that streaming reports tolerate restarts and replayed micro-batches."""

import random

import pytest

from tallyworks.registry import expected_sql
from tallyworks.sources.tables import read_table
from tallyworks.streaming.contracts import quarantine_table, stream_contract_registry
from tallyworks.streaming.feeds import stream_table
from tallyworks.streaming.runner import STATE_DEFAULTS, start
from tallyworks.streaming.sales import read_affected_days, days_table
from tallyworks.streaming.transactions import stream_quality_monitor
from tests import awkward_data
from tests.support import assert_matches_sql, to_multiset, count_scanned_rows, values

STREAM_SOURCES = {
    "stream_contract_registry": "contract_documents",
    "stream_daily_running_totals": "customer_sales",
    "stream_distinct_transactions": "raw_transactions",
    "stream_enrich_transactions": "raw_transactions",
    "stream_quality_monitor": "raw_transactions",
    "stream_tier_summary": "raw_transactions",
    "stream_vip_txns": "customer_sales",
}


def test_each_document_is_registered_or_quarantined_unchanged(spark, tmp_path):
    documents = awkward_data.tables()["contract_documents"]
    source_dir = tmp_path / "contract_documents.parquet"
    source_dir.mkdir()
    awkward_data.write_file(source_dir / "all.parquet", "contract_documents", documents)
    registry_df = stream_contract_registry(spark, str(tmp_path), str(tmp_path))

    quarantined_df = quarantine_table(spark, f"{tmp_path}/live_contracts").read()
    assert quarantined_df.count() + sum(values(registry_df, "versions")) == len(
        documents
    )
    assert to_multiset(quarantined_df.drop("errors")) < to_multiset(documents)
    assert all(values(quarantined_df, "errors"))


def test_single_file_table_is_ingested_exactly_once(spark, awkward_dir, tmp_path):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for _ in range(2):
        checks_df = stream_quality_monitor(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(checks_df, awkward_dir, expected_sql(stream_quality_monitor))
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_trigger_interval_requires_output_dir(spark, awkward_dir):
    with pytest.raises(ValueError, match="output_dir"):
        stream_quality_monitor(spark, awkward_dir, every="1 second")


def test_stream_table_replays_all_rows_in_micro_batches(spark, small_dir, tmp_path):
    batch_sizes = []
    stream_df = stream_table(spark, small_dir, "customer_sales", batches=4)
    start(
        stream_df, str(tmp_path), lambda df, _: batch_sizes.append(df.count())
    ).awaitTermination()

    assert len(batch_sizes) == 4
    assert sum(batch_sizes) == read_table(spark, small_dir, "customer_sales").count()
    assert not any(spark.conf.get(conf_key, None) for conf_key in STATE_DEFAULTS)


@pytest.mark.parametrize("history_days", [35, 350])
def test_on_time_batch_scans_only_latest_days(spark, tmp_path, history_days):
    daily_table = days_table(spark, str(tmp_path))
    key_exprs = [
        "id % 500 AS customer_id",
        "DATE '2026-12-31' - int(id / 500) AS sale_day",
    ]
    metric_exprs = [f"1 AS {name}" for name in daily_table.read().columns[2:]]
    daily_table.upsert(
        spark.range(0, 500 * history_days, numPartitions=1).selectExpr(
            *key_exprs, *metric_exprs
        )
    )
    affected_df = read_affected_days(
        daily_table, spark.range(500).selectExpr(*key_exprs), before=1
    )
    assert affected_df.count() == 500
    assert count_scanned_rows(affected_df) <= 4000
