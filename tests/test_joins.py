"""Tests for membership joins with null and duplicate keys, hot-key salting and key filters."""

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import joins
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import inline_table
from tests.support import to_multiset, partition_sizes, physical_plan


@pytest.fixture
def orders(table):
    return table([(1,), (None,), (2,), (2,)], "id bigint")


@pytest.fixture
def members(table):
    return table([(1,), (1,), (None,), (9,)], "id bigint")


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def make_skewed_df(session, num_rows):
    """Build a DataFrame whose keys are one third 0, one third null and one third unique."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id"))
    return session.range(num_rows).withColumn("key", key)


def test_null_keys_never_match_and_duplicate_keys_do_not_fan_out(orders, members):
    assert to_multiset(joins.semi_join(orders, members, "id")) == to_multiset([(1,)])
    assert to_multiset(joins.anti_join(orders, members, "id")) == to_multiset(
        [(None,), (2,), (2,)]
    )
    assert to_multiset(joins.anti_join(orders, members.limit(0), "id")) == to_multiset(
        orders
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_membership_flags_are_independent_of_broadcast_threshold(
    orders, members, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    flagged = joins.flag_members(orders, members, "id", "listed")
    assert to_multiset(flagged) == to_multiset(
        [(1, True), (None, False), (2, False), (2, False)]
    )


def test_lookup_over_key_limit_is_not_broadcast(shuffling, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 10)
    at_limit, over_limit = (
        joins.flag_members(
            shuffling.range(100), shuffling.range(num_keys), "id", "listed"
        )
        for num_keys in (10, 11)
    )
    assert "Broadcast" in physical_plan(at_limit)
    assert "Broadcast" not in physical_plan(over_limit)


def test_lookup_over_text_byte_limit_is_not_broadcast(shuffling, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_TEXT_BYTES", 100)
    names = shuffling.range(3).selectExpr("repeat(string(id), 40) AS name")
    assert "Broadcast" not in physical_plan(
        joins.flag_members(names, names, "name", "listed")
    )


def test_hot_keys_are_detected_and_salted(shuffling, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    left = make_skewed_df(shuffling, 30_000)
    right = shuffling.range(100).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("tag")
    )
    hot_keys = joins.detect_hot_keys(left, "key")
    assert set(hot_keys) == {0, None}

    joined = joins.salted_join(left, right, "key", hot_keys, "left")
    assert to_multiset(joined) == to_multiset(left.join(right, "key", "left"))
    sizes = partition_sizes(joined)
    assert max(sizes) < sum(sizes) / 7


@pytest.mark.parametrize(
    "payload",
    ["map('n', id)", "array(struct(map('n', id) AS inner))", "parse_json(string(id))"],
)
def test_salted_join_supports_unhashable_columns(shuffling, payload):
    left = make_skewed_df(shuffling, 3000).selectExpr("*", f"{payload} AS own")
    right = shuffling.range(5).selectExpr("id AS key", f"{payload} AS found")
    joined = joins.salted_join(left, right, "key", {0: (32, 1), None: (32, 1)}, "left")
    row_json = F.to_json(F.struct("id", "key", "own", "found"))
    assert to_multiset(joined.select(row_json)) == to_multiset(
        left.join(right, "key", "left").select(row_json)
    )
    assert max(partition_sizes(joined)) < 500


def test_larger_side_of_each_key_is_salted_and_smaller_side_replicated(
    shuffling, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    rows = [
        ("fan_in", 3000, 2),
        ("fan_out", 2, 3000),
        ("dead_end", 2000, 0),
        ("small", 9, 9),
    ]
    counts = inline_table(shuffling, rows, "key string, lefts int, rights int")
    hot_keys = joins.hot_keys_from_counts(
        counts, "key", F.col("lefts"), F.col("rights")
    )
    assert hot_keys == {"fan_in": (24, 1), "fan_out": (1, 24), "dead_end": (8, 1)}

    left, right = (
        counts.filter(f"{side} > 0").selectExpr(
            "key", f"explode(sequence(1, {side})) AS {side}"
        )
        for side in ("lefts", "rights")
    )
    joined = joins.salted_join(left, right, "key", hot_keys)
    assert to_multiset(joined) == to_multiset(left.join(right, "key"))
    assert max(partition_sizes(joined)) < 2000


@pytest.mark.parametrize(("how", "pieces"), [("full", (2, 1)), ("left", (1, 2))])
def test_salted_join_rejects_joins_that_would_emit_replicated_rows(
    orders, members, how, pieces
):
    with pytest.raises(ValueError, match=how):
        joins.salted_join(orders, members, "id", {1: pieces}, how)


@pytest.mark.parametrize("limit", ["BROADCAST_KEYS", "BROADCAST_TEXT_BYTES", None])
def test_key_filter_broadcasts_only_within_both_limits(shuffling, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(joins, limit, 1)
    df, keys = (
        inline_table(shuffling, [(name,) for name in [None, *names]], "name string")
        for names in ("abcde", "bdd")
    )
    exact_matches = df.transform(joins.build_key_filter(keys))
    assert ("Broadcast" in physical_plan(exact_matches)) == (limit is None)
    assert to_multiset(exact_matches) == to_multiset(keys.distinct())

    approx_matches = df.transform(joins.build_key_filter(keys, exact=False))
    assert to_multiset(approx_matches) - to_multiset(exact_matches) == to_multiset(
        [("c",)] if limit else []
    )
    assert df.transform(joins.build_key_filter(keys.limit(0))).isEmpty()


def test_approximate_filter_prunes_gaps_in_large_key_set(shuffling, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 200)
    df = shuffling.range(-200_000, 200_000).selectExpr("nullif(id, 1) AS id")
    keys = df.filter("id IS NULL OR pmod(id, 10000) < 10")
    approx_matches = df.transform(joins.build_key_filter(keys, exact=False))
    assert not to_multiset(keys) - to_multiset(approx_matches)
    assert approx_matches.count() < 45_000


def test_reused_filter_matches_all_keys_without_rescanning_them(
    shuffling, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 200)
    df = shuffling.range(-50_000, 50_000).selectExpr("nullif(id, 1) AS id")
    keys = write_table(df.filter("id IS NULL OR pmod(id, 10000) < 1500"), str(tmp_path))
    approx_matches = df.transform(
        joins.build_key_filter(keys, exact=False, reused=True)
    )
    assert not set(keys.inputFiles()) & set(approx_matches.inputFiles())
    assert not to_multiset(keys) - to_multiset(approx_matches)
    assert approx_matches.count() < 30_000


def test_key_filter_pushes_down_range_predicate(shuffling, tmp_path):
    shuffling.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df = write_table(shuffling.range(100), str(tmp_path))
    filtered = df.transform(joins.build_key_filter(shuffling.range(20, 31)))
    assert "GreaterThanOrEqual(id,20), LessThanOrEqual(id,30)" in physical_plan(
        filtered
    )


def test_key_filter_is_independent_of_session_time_zone(shuffling):
    shuffling.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    hours = shuffling.range(24).selectExpr(
        "TIMESTAMP_NTZ '2026-01-01' + INTERVAL 1 HOUR * id AS t"
    )
    assert to_multiset(hours.transform(joins.build_key_filter(hours))) == to_multiset(
        hours
    )
