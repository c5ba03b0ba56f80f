"""Tests for basic, request-driven, balanced and resumable loads: data, file layout and recovery."""

import math
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.dates import ingested_before
from tallyworks.plans.loads.requests import run_requests
from tallyworks.plans.loads.sales import load_sales, run_sales_loads
from tallyworks.plans.loads.transactions import (
    build_monthly_load,
    transactions_balanced_write,
)
from tallyworks.sinks import balanced
from tallyworks.sinks.balanced import write_balanced
from tallyworks.sinks.loads import Load
from tallyworks.sources.tables import (
    SCHEMAS,
    read_sales,
    read_table,
    read_transactions,
    table_path,
)
from tests import awkward_data
from tests.support import (
    to_multiset,
    count_rows_per_file,
    partition_sizes,
    physical_plan,
    rows_read,
)


def files_by_folder(table_dir):
    folders = defaultdict(list)
    for path, row_count in count_rows_per_file(table_dir).items():
        folders[path.parent.name].append(row_count)
    return folders


def assert_file_count_bounded(row_counts, max_rows):
    assert 0 < min(row_counts) and max(row_counts) <= max_rows
    assert len(row_counts) <= 2 * math.ceil(sum(row_counts) / max_rows)


def test_append_keeps_existing_files_and_overwrite_replaces_them(
    spark, awkward_dir, tmp_path
):
    sales = to_multiset(read_sales(spark, awkward_dir))
    load_sales(spark, awkward_dir, str(tmp_path), batch_size=100)
    initial_files = count_rows_per_file(tmp_path)

    assert (
        to_multiset(load_sales(spark, awkward_dir, str(tmp_path), batch_size=100))
        == sales + sales
    )
    assert initial_files.items() < count_rows_per_file(tmp_path).items()
    assert max(count_rows_per_file(tmp_path).values()) == 100

    assert (
        to_multiset(load_sales(spark, awkward_dir, str(tmp_path), mode="overwrite"))
        == sales
    )
    assert not initial_files.keys() & count_rows_per_file(tmp_path).keys()


@pytest.mark.parametrize(
    "target", ["{}", "{}/", "file://{}", "{}/part", "{}/..", "{}-link"]
)
def test_target_overlapping_source_is_rejected(spark, tmp_path, target):
    source = tmp_path / "source"
    source.mkdir()
    (tmp_path / "source-link").symlink_to(source)
    awkward_data.write_file(source / "rows.parquet", "vip_customers", [(1,)])
    with pytest.raises(ValueError, match="overlaps"):
        Load(str(source), target.format(source), mode="overwrite").run(spark)
    assert (source / "rows.parquet").exists()


@pytest.mark.parametrize("setting", [{"batch_size": 0}, {"mode": "Append"}])
def test_invalid_load_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        Load("source", "target", **setting)


def test_invalid_requests_are_skipped_without_blocking_others(
    spark, table, awkward_dir, tmp_path
):
    outcomes = {
        ("engineers", "gold.staff", 20, "append"): "loaded",
        ("engineers", "gold.staff", 0, "append"): "bad_batch_size",
        ("engineers", "../gold.staff", 20, "append"): "bad_target",
        ("engineers", "gold.mirror", 20, "mirror"): "bad_mode",
        ("ledger", "gold.ledger", 20, "append"): "bad_source",
        ("engineers", "gold.people", 20, "append"): "conflict",
        ("vip_customers", "gold.people", 20, "append"): "conflict",
    }
    report = run_requests(
        table(outcomes, SCHEMAS["load_configs"]), awkward_dir, str(tmp_path)
    )

    assert {row[:4]: row.outcome for row in report.collect()} == outcomes
    assert files_by_folder(tmp_path).keys() == {"staff"}
    assert max(count_rows_per_file(tmp_path).values()) == 20
    loaded = spark.read.parquet(f"{tmp_path}/gold/staff")
    assert to_multiset(loaded) == to_multiset(
        read_table(spark, awkward_dir, "engineers")
    )


def test_requests_can_target_catalog_tables(spark, table, awkward_dir, tmp_path):
    requests = table([("engineers", "asked.2026", None, None)], SCHEMAS["load_configs"])
    run_requests(requests, awkward_dir, str(tmp_path), targets="tables")
    loaded = spark.sql("SELECT * FROM asked.`2026`")
    assert to_multiset(loaded) == to_multiset(
        read_table(spark, awkward_dir, "engineers")
    )


def test_files_are_balanced_regardless_of_input_partitioning_and_skew(spark, tmp_path):
    row_id = F.col("id")
    partition_key = (
        F.when(row_id < 4000, "large")
        .when(row_id < 4500, "full")
        .when(row_id < 4503, "tiny")
    )
    df = spark.range(0, 4510, numPartitions=30).withColumn("part", partition_key)
    assert to_multiset(write_balanced(df, str(tmp_path), "part", 500)) == to_multiset(
        df
    )

    folders = files_by_folder(tmp_path)
    assert (folders["part=full"], folders["part=tiny"]) == ([500], [3])
    assert_file_count_bounded(folders["part=large"], 500)


def test_write_with_stale_counts_keeps_all_rows_and_respects_row_limit(
    spark, table, tmp_path
):
    stale_counts = table([(0, 1)], "part bigint, count bigint")
    df = spark.range(90).withColumn("part", F.col("id") % 3)
    assert to_multiset(
        write_balanced(df, str(tmp_path), "part", 20, stale_counts)
    ) == to_multiset(df)
    assert max(count_rows_per_file(tmp_path).values()) <= 20


def test_balanced_write_report_matches_written_files(spark, any_dir, tmp_path):
    transactions = read_transactions(spark, any_dir)
    max_rows = transactions.count() // 30 + 1
    report = transactions_balanced_write(
        spark, any_dir, str(tmp_path), max_rows
    ).collect()

    ids_by_month = defaultdict(set)
    for row in transactions.collect():
        ids_by_month[f"{row.ingested_at:%Y-%m}"].add(row.transaction_id)
    folders = files_by_folder(tmp_path)
    assert sorted(row.month for row in report) == sorted(ids_by_month)
    for month, *metrics in report:
        row_counts = folders[f"month={month}"]
        assert metrics == [
            sum(row_counts),
            len(ids_by_month[month]),
            len(row_counts),
            max(row_counts),
        ]
        assert_file_count_bounded(row_counts, max_rows)
    stored = spark.read.schema(transactions.schema).parquet(
        f"{tmp_path}/balanced_transactions"
    )
    assert to_multiset(stored.drop("month")) == to_multiset(transactions)


@pytest.mark.parametrize("stop_at", [0, 2, -1])
def test_interrupted_load_resumes_using_only_target_state(
    spark, awkward_dir, tmp_path, stop_at
):
    transactions = read_transactions(spark, awkward_dir)

    def make_load():
        return build_monthly_load(transactions, str(tmp_path))

    units = make_load().pending_units()
    finished_units = make_load().run(confirm=lambda unit, _: unit != units[stop_at])
    assert finished_units == make_load().finished_units() == units[:stop_at]
    month_by_file = {
        path: path.parents[1].name[-7:] for path in tmp_path.rglob("*.parquet")
    }
    assert max(month_by_file.values()) == units[stop_at].month
    finished_files = {
        path for path, month in month_by_file.items() if month < units[stop_at].month
    }
    # Truncate the interrupted month's files to simulate a crash mid-copy.
    for path in month_by_file.keys() - finished_files:
        path.write_bytes(b"PAR1")

    assert make_load().run() == units[stop_at:]
    assert finished_files <= count_rows_per_file(tmp_path).keys()
    assert to_multiset(make_load().read().drop("load_month")) == to_multiset(
        transactions
    )
    assert make_load().run() == []


def test_rerun_appends_new_rows_to_partial_month(spark, small_dir, tmp_path):
    transactions = read_transactions(spark, small_dir)
    build_monthly_load(
        transactions.filter(ingested_before("2026-03-15")), str(tmp_path)
    ).run()
    initial_files = count_rows_per_file(tmp_path)
    catchup_load = build_monthly_load(transactions, str(tmp_path))
    assert catchup_load.run()[0].month == "2026-03"
    assert initial_files.items() < count_rows_per_file(tmp_path).items()
    assert to_multiset(catchup_load.read().drop("load_month")) == to_multiset(
        transactions
    )

    for changed in (
        transactions.union(transactions),
        transactions.filter("month(ingested_at) > 2"),
    ):
        with pytest.raises(ValueError, match="2026-01"):
            build_monthly_load(changed, str(tmp_path)).run()


def test_load_unit_pushes_down_range_predicate(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    load = build_monthly_load(read_transactions(session, awkward_dir), str(tmp_path))
    pushed_filters = physical_plan(load.rows_of(load.pending_units()[1])).partition(
        "PushedFilters"
    )[2]
    assert "GreaterThanOrEqual(ingested_at,2026-03" in pushed_filters
    assert "LessThanOrEqual(ingested_at,2026-03" in pushed_filters


def test_repartition_for_write_handles_high_cardinality_partition_column(
    spark, monkeypatch
):
    monkeypatch.setattr(balanced, "MAX_WRITERS", 4)
    assert (
        sum(
            partition_sizes(
                balanced.repartition_for_write(spark.range(120_000), "id", 10)
            )
        )
        == 120_000
    )


def test_loads_between_catalog_tables(spark, awkward_dir, tmp_path):
    sales = to_multiset(read_sales(spark, awkward_dir))
    make_load = partial(Load, batch_size=100, storage=str(tmp_path))
    Load(table_path(awkward_dir, "customer_sales"), "landed.sales").run(spark)
    make_load("landed.sales", "refined.sales").run(spark)
    initial_files = count_rows_per_file(tmp_path)
    assert (
        to_multiset(make_load("landed.sales", "refined.sales").run(spark))
        == sales + sales
    )
    assert initial_files.items() < count_rows_per_file(tmp_path).items()
    assert max(count_rows_per_file(tmp_path).values()) == 100

    rejections = {
        "REFINED.Sales": "same_table",
        f"{tmp_path}/refined/sales": "same_table",
    }
    for source, outcome in (rejections | {"landed.nothing": "missing_source"}).items():
        assert (
            make_load(source, "refined.sales", mode="overwrite").attempt(spark)
            == outcome
        )
    assert to_multiset(spark.sql("SELECT * FROM refined.sales")) == sales + sales
    assert (
        to_multiset(
            make_load("landed.sales", "refined.sales", mode="overwrite").run(spark)
        )
        == sales
    )
    assert max(count_rows_per_file(tmp_path).values()) == 100


def test_rejected_loads_do_not_rescan_unchanged_target(spark, awkward_dir, tmp_path):
    sales_count = read_sales(spark, awkward_dir).count()
    make_load = partial(Load, storage=str(tmp_path))
    make_load(table_path(awkward_dir, "customer_sales"), "quiet.raw").run(spark)
    loads = [
        make_load("quiet.raw", "quiet.silver"),
        make_load("quiet.raw", "quiet.gold"),
        make_load("quiet.silver", "quiet.silver"),
        make_load("quiet.missing", "quiet.gold"),
    ]
    assert rows_read(spark, lambda: run_sales_loads(spark, loads)) == 4 * sales_count


def test_rejected_load_reports_target_changes_made_through_alias(
    spark, table, tmp_path
):
    rows = [(1, 2.5), (1, 2.5), (None, 1.0), (2, None), (3, math.nan)]
    table(rows, "sale_id bigint, amount double").write.parquet(
        source := f"{tmp_path}/source"
    )
    table([], "sale_id bigint, amount double").write.parquet(
        empty_source := f"{tmp_path}/empty"
    )
    make_load = partial(Load, storage=str(tmp_path))
    make_load(source, "aliased.sales").run(spark)
    spark.sql("CREATE VIEW aliased.viewed AS SELECT * FROM aliased.sales")
    initial_metrics = (5, 3, 6.0)
    updated_metrics = (10, 3, 12.0)
    steps = [
        (make_load("aliased.missing", "aliased.sales"), initial_metrics),
        (make_load("aliased.missing", "aliased.viewed"), initial_metrics),
        (make_load("aliased.missing", "aliased.later"), (None, None, None)),
        (make_load(source, "ALIASED.Sales"), updated_metrics),
        (make_load(empty_source, "ALIASED.Later"), (0, 0, 0.0)),
        (make_load("aliased.missing", "aliased.sales"), updated_metrics),
        (make_load("aliased.missing", "aliased.viewed"), updated_metrics),
        (make_load("aliased.missing", "aliased.later"), (0, 0, 0.0)),
    ]
    report = run_sales_loads(spark, [load for load, _ in steps]).orderBy("step")
    assert [row[-3:] for row in report.collect()] == [metrics for _, metrics in steps]
