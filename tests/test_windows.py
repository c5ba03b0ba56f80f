"""Test that sliced window operators match native Spark windows for any slice count."""

import math
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyworks.operators import slices as slicing
from tallyworks.operators import windows
from tallyworks.operators.slices import SlicedTable, SortKey
from tallyworks.sources.tables import read_sales
from tests import awkward_data
from tests.support import to_multiset, partition_sizes, physical_plan, values

SLICE_COUNTS = [1, 2, 7, 40]


@pytest.fixture(scope="module")
def rows(table):
    """Return skewed data: about half the rows share a team, and half of each team share a score."""
    rng = random.Random(11)
    teams = ["hot"] * 6 + [None, "", "a", 'q"\\', "ｚ", "𝐚"]
    scores = [5.0] * 8 + [None, None, math.nan, math.inf, -math.inf, 0.1, -3.0, 1e300]
    start = datetime(2026, 1, 1)
    records = [
        (
            row_id,
            rng.choice(teams),
            rng.choice(scores),
            rng.choice([None, None, -2, 1, 30]),
            rng.choice([None, start + timedelta(microseconds=rng.randrange(2000))]),
        )
        for row_id in range(400)
    ]
    return table(
        records, "id bigint, team string, score double, cents bigint, at timestamp_ntz"
    )


@pytest.mark.parametrize("slices", SLICE_COUNTS)
@pytest.mark.parametrize("within", [[], ["team"]], ids=["overall", "per_team"])
def test_ranks_match_native_window(rows, within, slices):
    window = Window.partitionBy(*within).orderBy(F.desc("score"))
    expected_df = rows.select(
        "*",
        F.row_number().over(window.orderBy(F.desc("score"), "id")),
        F.rank().over(window),
        F.dense_rank().over(window),
    )
    ranked_df = windows.with_ranks(
        rows, "score", within=within, ties=["id"], slices=slices
    )
    assert to_multiset(ranked_df) == to_multiset(expected_df)


@pytest.mark.parametrize("slices", SLICE_COUNTS)
def test_running_totals_match_native_window(rows, slices):
    window = (
        Window.partitionBy("team")
        .orderBy("at", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = windows.with_running_total(
        rows, "cents", within=["team"], order_by=["at", "id"], slices=slices
    )
    assert to_multiset(totals_df) == to_multiset(
        rows.select("*", F.sum("cents").over(window))
    )


@pytest.mark.parametrize("slices", SLICE_COUNTS)
def test_previous_row_matches_native_lag(rows, slices):
    window = Window.partitionBy("team").orderBy("at", "id")
    expected_df = rows.select(
        "*", F.row_number().over(window), F.lag(F.struct("id", "cents")).over(window)
    )
    lagged_df = windows.with_previous_row(
        rows, ["id", "cents"], within=["team"], order_by=["at", "id"], slices=slices
    )
    assert to_multiset(lagged_df) == to_multiset(expected_df)


def test_skewed_group_is_split_across_partitions(spark):
    team = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 999)
    df = spark.range(40_000).withColumn("team", team)
    sizes = partition_sizes(
        SlicedTable(df, ["team"], [SortKey("id")], slices=20).rows()
    )
    assert sum(sizes) == 40_000
    assert max(sizes) < 2 * 40_000 / 20


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_tied_timestamps_are_partitioned_by_next_sort_key(spark, kind):
    df = spark.range(4000).withColumn(
        "at", F.lit("2026-03-08 02:30:00.000123").cast(kind)
    )
    sizes = partition_sizes(
        SlicedTable(df, [], [SortKey("at"), SortKey("id")], slices=10).rows()
    )
    assert max(sizes) < 2 * 4000 / 10


def test_timestamp_ntz_order_is_preserved_across_dst_transition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    timestamp_col = F.expr("TIMESTAMP_NTZ '2026-03-08 01:00' + INTERVAL 1 MINUTE * id")
    df = session.range(180).withColumn("at", timestamp_col)
    lagged_df = windows.with_previous_row(df, ["id"], order_by=["at"], slices=12)
    assert to_multiset(lagged_df.select("id", "position")) == to_multiset(
        (n, n + 1) for n in range(180)
    )


def test_plan_size_does_not_grow_with_slice_count(spark):
    ranked_df = windows.with_ranks(spark.range(100_000), "id", slices=40_000)
    assert len(physical_plan(ranked_df)) < 100_000


def test_slice_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(slicing, "ROWS_PER_SLICE", 10_000)
    monkeypatch.setattr(slicing, "SAMPLE_ROWS_PER_SLICE", 2)
    sliced_df = SlicedTable(spark.range(2 * 10**8), [], [SortKey("id")]).rows()
    (num_partitions,) = re.findall(r"_slice#\d+\), (\d+)\)", physical_plan(sliced_df))
    assert 19_000 < int(num_partitions) <= 20_000


def test_duplicate_rows_span_partitions_and_get_unique_row_numbers(spark, tmp_path):
    duplicates = [
        (1, 1, 2.0, date(2026, 1, 1), "COMPLETED", datetime(2026, 1, 1))
    ] * 3000
    data_dir = awkward_data.write_folder(tmp_path, {"customer_sales": duplicates})
    sales_df = read_sales(spark, data_dir, row_ids=True)

    sliced_table = SlicedTable(
        sales_df, ["customer_id"], [SortKey("sale_id")], slices=10
    )
    assert max(partition_sizes(sliced_table.rows())) < 600
    ranked_df = windows.with_ranks(sales_df, "amount", ties=["sale_id"], slices=10)
    assert to_multiset(
        ranked_df.select("row_num", "rank", "dense_rank")
    ) == to_multiset((row_num, 1, 1) for row_num in range(1, 3001))


def test_task_retries_do_not_affect_running_totals(spark):
    def fail_first_attempt(row_id):
        if TaskContext.get().attemptNumber() == 0 and row_id % 100 == 50:
            raise RuntimeError("made-up loss of a task")
        return row_id

    flaky_df = spark.range(0, 200, numPartitions=2).select(
        F.udf(fail_first_attempt, "bigint")("id").alias("id")
    )
    totals_df = windows.with_running_total(flaky_df, "id", order_by=["id"], slices=5)
    assert sorted(values(totals_df, "running_total")) == [
        n * (n + 1) // 2 for n in range(200)
    ]


def test_top_n_per_group_enforces_limit_on_ties(table):
    df = table(
        [("a", 3), ("a", 3), ("a", 3), ("a", 9), (None, 1)], "team string, score int"
    )
    top_df = windows.top_n_per_group(df, ["team"], [F.desc("score")], 2)
    assert to_multiset(top_df) == to_multiset([("a", 9, 1), ("a", 3, 2), (None, 1, 1)])
