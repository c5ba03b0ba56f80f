"""Tests for defaults, copies with overrides, fingerprints, deduplication and table diffs."""

import hashlib
import math

import pytest

from tallyworks.operators import records
from tallyworks.plans.catalog.connections import with_debug_copies
from tallyworks.plans.catalog.flows import compare_environments, resolve_flows
from tallyworks.plans.transactions.scoring import RECORD_COLUMNS
from tallyworks.plans.transactions.versions import transaction_fingerprints
from tallyworks.sources.tables import SCHEMAS, read_transactions
from tests.support import to_multiset, comparable, collect_tuples, values


def test_defaults_fill_only_nulls_and_missing_columns(table):
    flows = table([("a.b", None), (None, "")], "target string, schedule string")
    resolved = resolve_flows(flows)
    assert resolved.columns == [
        "target",
        "schedule",
        "tags",
        "environment",
        "full_target",
    ]
    assert collect_tuples(resolved) == [
        ("a.b", "daily", [], "dev", "catalog.a.b"),
        (None, "", [], "dev", None),
    ]
    assert collect_tuples(resolve_flows(resolved)) == collect_tuples(resolved)


def test_debug_overrides_do_not_modify_original_rows(table):
    # The host name is made up for the test.
    settings = table(
        [("db.example", 5432, None), (None, 1, 0)], SCHEMAS["connection_configs"]
    )
    assert to_multiset(with_debug_copies(settings, {"port": 9})) == to_multiset(
        [
            ("original", "db.example", 5432, 30, "db.example:5432"),
            ("original", None, 1, 0, None),
            ("debug", "db.example", 9, 30, "db.example:9"),
            ("debug", None, 9, 0, None),
        ]
    )
    with pytest.raises(ValueError, match="hostname"):
        with_debug_copies(settings, {"hostname": "localhost"})


def test_fingerprints_do_not_collide_across_field_boundaries(table):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null")]
    pairs += [("ab", "c"), ("a", "bc"), ('a","y":"b', None), ("a", "b"), (None, None)]
    deduplicated = records.deduplicate_with_counts(
        table(pairs * 2, "x string, y string"), ["x", "y"]
    )
    assert len(set(values(deduplicated, "fingerprint"))) == len(pairs)
    assert values(deduplicated, "copies") == [2] * len(pairs)


def test_fingerprint_is_deterministic_and_normalizes_negative_zero(table):
    zeros = table([(0.0, None), (-0.0, None)], "x double, y string")
    expected = hashlib.sha256(b'{"x":0.0,"y":null}').hexdigest()
    assert (
        values(records.with_fingerprint(zeros, ["x", "y"]), "fingerprint")
        == [expected] * 2
    )


def test_transaction_fingerprints_uniquely_identify_distinct_records(spark, any_dir):
    rows = transaction_fingerprints(spark, any_dir).collect()
    record_counts = to_multiset(
        read_transactions(spark, any_dir).select(*RECORD_COLUMNS)
    )
    assert {
        comparable(row[: len(RECORD_COLUMNS)]): row.copies for row in rows
    } == record_counts
    assert len({row.fingerprint for row in rows}) == len(rows) == len(record_counts)
    assert all(len(row.fingerprint) == 64 for row in rows)


def test_keep_latest_returns_entire_latest_row(table):
    versions = [
        (1, 1, 5.0),
        (1, 2, None),
        (2, 1, None),
        (2, 1, math.nan),
        (3, 1, math.nan),
    ]
    df = table([*versions, (3, 1, 9.0), (3, 1, 9.0)], "id int, at int, amount double")
    latest = records.keep_latest(df, ["id"], "at", ["amount"])
    assert to_multiset(latest) == to_multiset(
        [(1, 2, None), (2, 1, math.nan), (3, 1, 9.0)]
    )


def test_diff_tables_reports_column_level_changes(table):
    schema = "id int, amount double, tags array<string>"
    common = [(1, math.nan, None), (None, None, [None])]
    left = table(
        [*common, *common, (2, 1.0, ["a", "b"]), (3, 1.0, []), (4, 1.0, [])], schema
    )
    right = table(
        [*common, (2, None, ["b", "a"]), (4, 1.0, []), (4, 2.0, []), (5, 1.0, [])],
        schema,
    )
    assert to_multiset(records.diff_tables(left, right, ["id"])) == to_multiset(
        [
            (None, "equal", []),
            (1, "equal", []),
            (2, "changed", ["amount", "tags"]),
            (3, "only_left", []),
            (4, "ambiguous", []),
            (5, "only_right", []),
        ]
    )


def test_explicit_default_is_not_reported_as_change(table):
    flows = [("f", "a", "b", None, None, None), ("f", "a", "b", "daily", [], "prod")]
    diff = compare_environments(table(flows, SCHEMAS["flow_definitions"]))
    assert collect_tuples(diff) == [("f", "equal", [])]
