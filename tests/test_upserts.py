"""Test keyed table upserts against a reference dict, and merging of out-of-order batches."""

import random

import pytest

from tallyworks.operators import joins
from tallyworks.plans.loads.transactions import (
    current_versions_table,
    upsert_transactions,
)
from tallyworks.plans.transactions.versions import latest_versions
from tallyworks.sinks import keyed
from tallyworks.sinks.files import HadoopFileSystem
from tallyworks.sinks.writers import LOOKUP_PAGE_ROWS
from tallyworks.sources.tables import read_transactions
from tests.support import to_multiset, count_rows_per_file, count_scanned_rows

SCHEMA = "id int, value string"


def set_compaction_thresholds(monkeypatch, commits, share):
    for name, value in {
        "FOLD_COMMITS": commits,
        "FOLD_SHARE": share,
        "GRACE_COMMITS": 1,
    }.items():
        monkeypatch.setattr(keyed, name, value)


@pytest.fixture
def stored(spark, tmp_path):
    return keyed.KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["id"])


def test_upserts_match_dict_semantics_with_bounded_storage(
    table, stored, tmp_path, monkeypatch
):
    set_compaction_thresholds(monkeypatch, commits=3, share=0.9)
    rng, expected = random.Random(2), {}
    for commit in range(10):
        changes = dict.fromkeys(rng.sample([None, *range(5)], commit % 4), f"v{commit}")
        stored.upsert(table(changes.items(), SCHEMA))
        expected |= changes
        assert to_multiset(stored.read()) == to_multiset(expected.items())

    keys_df = table([(None,), (1,), (1,), (77,)], "id int")
    assert to_multiset(stored.read(matching=keys_df)) == to_multiset(
        (key, expected[key]) for key in (None, 1)
    )
    assert len(list((tmp_path / "table").iterdir())) <= 6
    stored.export(f"{tmp_path}/plain")
    assert to_multiset(
        keys_df.sparkSession.read.parquet(f"{tmp_path}/plain")
    ) == to_multiset(expected.items())


def test_writer_preserves_commits_from_other_writers(
    spark, table, tmp_path, monkeypatch
):
    set_compaction_thresholds(monkeypatch, commits=1, share=1)
    for commits in ([0], [1, 2, 3]):
        writer = keyed.KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
        for commit in commits:
            writer.upsert(table([(commit, "kept")], SCHEMA))
    assert {path.name for path in tmp_path.iterdir()} == {
        "commit-0",
        "commit-2",
        "commit-3",
    }
    assert to_multiset(writer.read()) == to_multiset(
        (commit, "kept") for commit in range(4)
    )


@pytest.mark.parametrize("history", [100_000, 1_000_000])
def test_lookup_with_outlier_key_scans_bounded_rows(spark, stored, history):
    stored.upsert(spark.range(history).selectExpr("int(id) AS id", "'old' AS value"))
    ids_df = spark.range(history - 500, history + 500).union(spark.range(7, 8))
    batch_df = ids_df.selectExpr("int(id) AS id")
    assert stored.read(matching=batch_df).count() == 501
    assert (
        501
        <= count_scanned_rows(stored.read(matching=batch_df))
        <= 3 * LOOKUP_PAGE_ROWS
    )


def test_small_upserts_do_not_rewrite_large_table(spark, table, stored, tmp_path):
    stored.upsert(spark.range(100_000).selectExpr("int(id) AS id", "'old' AS value"))
    for key in range(18):
        stored.upsert(table([(key, "new")], SCHEMA))
    assert sum(count_rows_per_file(tmp_path).values()) < 100_100
    commits_read = {path.split("/")[-2] for path in stored.read().inputFiles()}
    assert len(commits_read) <= keyed.FOLD_COMMITS + 1
    assert to_multiset(stored.read().groupBy("value").count()) == to_multiset(
        [("new", 18), ("old", 99_982)]
    )


def test_retried_commit_overwrites_and_commit_gap_is_rejected(table, stored):
    stored.upsert(table([(1, "kept")], SCHEMA), 0)
    stored.upsert(table([(2, "first try")], SCHEMA), 1)
    stored.upsert(table([(3, "second try")], SCHEMA), 1)
    assert to_multiset(stored.read()) == to_multiset([(1, "kept"), (3, "second try")])
    assert to_multiset(stored.read(before=1)) == to_multiset([(1, "kept")])
    with pytest.raises(ValueError, match="expects commit 2"):
        stored.upsert(table([], SCHEMA), 5)


def test_failed_upsert_is_not_visible_to_readers(table, stored, monkeypatch):
    def fail_write(*_):
        raise OSError("made-up stop")

    stored.upsert(table([(1, "old")], SCHEMA))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(HadoopFileSystem, "write_text", fail_write)
        stored.upsert(table([(1, "unfinished")], SCHEMA))
    assert to_multiset(stored.read()) == to_multiset([(1, "old")])

    stored.upsert(table([(2, "new")], SCHEMA))
    assert to_multiset(stored.read()) == to_multiset([(1, "old"), (2, "new")])


@pytest.mark.parametrize("broadcast_keys", [0, joins.BROADCAST_KEYS])
def test_batches_merge_in_any_order_and_replay_writes_no_rows(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    transactions_df = read_transactions(spark, awkward_dir)
    target = current_versions_table(spark, str(tmp_path))
    for bucket in (2, 0, 1):
        upsert_transactions(
            target,
            transactions_df.filter(f"pmod(hash(amount, ingested_at), 3) = {bucket}"),
        )
    rows_written = sum(count_rows_per_file(tmp_path).values())

    upsert_transactions(target, transactions_df)
    assert sum(count_rows_per_file(tmp_path).values()) == rows_written
    assert to_multiset(target.read()) == to_multiset(latest_versions(transactions_df))
