"""Tests for merging batches into the transaction history in any order."""

from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from tallyworks.operators import joins
from tallyworks.plans.transactions.history import TransactionHistory
from tallyworks.sinks.keyed import KeyedTable
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import SCHEMAS, read_transactions
from tests.awkward_data import ARRIVALS, write_folder
from tests.support import to_multiset, physical_plan, rows_read


def test_late_arriving_state_turns_duplicate_into_new_version(spark, table, tmp_path):
    def make_batch(*states):
        rows = [
            (1, None, 5.0, status, None, None, ARRIVALS[idx]) for idx, status in states
        ]
        return table(rows, SCHEMAS["raw_transactions"])

    history = TransactionHistory(spark, str(tmp_path))
    history.merge(make_batch((0, "pending"), (2, "pending")))
    history.merge(make_batch((1, "failed")))
    assert to_multiset(
        history.versions().select("version", "status", "valid_to")
    ) == to_multiset(
        [(1, "pending", ARRIVALS[1]), (2, "failed", ARRIVALS[2]), (3, "pending", None)]
    )


def test_merge_shuffles_and_writes_once_and_read_does_not_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    history = TransactionHistory(spark, str(tmp_path))
    for bucket in (0, 1, 0):
        history.merge(
            read_transactions(spark, awkward_dir).filter(f"hash(amount) & 1 = {bucket}")
        )
    assert len(plans) == 3
    for plan in plans:
        assert plan.partition("BroadcastExchange")[0].count("Exchange") == 1
    assert "Exchange hashpartitioning" not in physical_plan(history.versions())


def test_large_merge_scans_batch_four_times_and_history_twice(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 100)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    states = spark.range(5000).selectExpr(
        "id AS transaction_id",
        "'pending' AS status",
        "TIMESTAMP_NTZ '2026-01-01' AS ingested_at",
    )
    write_table(states, f"{tmp_path}/raw_transactions.parquet")
    batch = read_transactions(spark, str(tmp_path))
    history = TransactionHistory(spark, f"{tmp_path}/history")
    assert rows_read(spark, lambda: history.merge(batch)) == 2 * 5000
    assert rows_read(spark, lambda: history.merge(batch)) // 5000 == 4 + 2


@pytest.mark.parametrize("large", [False, True])
def test_null_keys_duplicates_and_empty_batches_create_no_versions(
    spark, table, tmp_path, monkeypatch, large
):
    if large:
        monkeypatch.setattr(joins, "BROADCAST_KEYS", 10)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    ids = [-(2**63), -1, 0, 1023, 1024, 2**63 - 1]

    def make_batch(txn_ids, status, ingested_at):
        rows = [
            (txn_id, None, None, status, None, None, ingested_at) for txn_id in txn_ids
        ]
        return table(rows, SCHEMAS["raw_transactions"])

    def assert_periods(*periods):
        versions = history.versions().select(
            "transaction_id", "version", "status", "valid_to"
        )
        assert to_multiset(versions) == to_multiset(
            (txn_id, *period) for txn_id in ids for period in periods
        )

    history = TransactionHistory(spark, str(tmp_path))
    history.merge(make_batch([], None, None))
    history.merge(make_batch([*ids, None] * 2, "pending", ARRIVALS[0]))
    history.merge(make_batch(ids * 2 + [None] * 30, None, ARRIVALS[1]))
    history.merge(make_batch([], None, None))
    assert_periods((1, "pending", ARRIVALS[1]), (2, None, None))

    # A state with a null ingested_at becomes version 1 but is excluded from versions().
    history.merge(make_batch(ids * 2, "failed", None))
    assert_periods((2, "pending", ARRIVALS[1]), (3, None, None))


def test_history_without_marker_columns_supports_read_and_merge(spark, table, tmp_path):
    def make_state(status, arrival_idx):
        return (1, None, 5.0, status, None, None, ARRIVALS[arrival_idx])

    schema = f"{SCHEMAS['raw_transactions']}, version bigint, valid_to timestamp_ntz"
    legacy_table = KeyedTable(
        spark, str(tmp_path), schema, ["transaction_id", "ingested_at"]
    )
    legacy_table.upsert(table([(*make_state("pending", 0), 1, None)], schema))
    updates = [
        (*make_state("pending", 0), 1, ARRIVALS[1]),
        (*make_state("failed", 1), 2, None),
    ]
    legacy_table.upsert(table(updates, schema))
    history = TransactionHistory(spark, str(tmp_path))
    history.merge(table([make_state("completed", 2)], SCHEMAS["raw_transactions"]))
    assert to_multiset(
        history.versions().select("version", "status", "valid_to")
    ) == to_multiset(
        [
            (1, "pending", ARRIVALS[1]),
            (2, "failed", ARRIVALS[2]),
            (3, "completed", None),
        ]
    )
