"""Tests that compaction preserves every row, even when interrupted."""

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tallyworks.sinks.compaction import compact
from tallyworks.sinks.files import HadoopFileSystem
from tests.support import to_multiset, count_rows_per_file

SCHEMA = "id bigint"
TIDY, UNTIDY = "tidy", "un tidy:%41"


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def rows(spark):
    partition = F.when(F.col("id") < 5, TIDY).otherwise(UNTIDY)
    return (
        spark.range(0, 60, numPartitions=6)
        .select(F.col("id") % 7, partition)
        .toDF("id", "part")
    )


@pytest.fixture
def folder(rows, tmp_path):
    rows.write.partitionBy("part").parquet(f"{tmp_path}/table")
    return f"{tmp_path}/table"


def test_rewrites_only_fragmented_partitions_and_is_idempotent(spark, rows, folder):
    before = count_rows_per_file(folder)
    summary = compact(spark, folder, SCHEMA, "part")
    after = count_rows_per_file(folder)

    assert to_multiset(summary) == to_multiset([(TIDY, 5, 1, 5), (UNTIDY, 55, 6, 10)])
    assert sorted(after.values()) == [5, 55]
    assert [before[path] for path in before.keys() & after.keys()] == [5]
    assert to_multiset(spark.read.parquet(folder)) == to_multiset(rows)
    compact(spark, folder, SCHEMA, "part")
    assert count_rows_per_file(folder) == after


def test_handles_special_characters_in_file_names(spark, rows, folder):
    path = max(count_rows_per_file(folder))
    path.rename(path.with_name("a b+c%41.parquet"))
    compact(spark, folder, SCHEMA, "part")
    assert sorted(count_rows_per_file(folder).values()) == [5, 55]


def test_avoids_full_table_file_listing(spark, folder, monkeypatch):
    original_read, paths = DataFrameReader.parquet, []

    def spy_read(reader, path):
        paths.append(path)
        return original_read(reader, path)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read)
    compact(spark, folder, SCHEMA, "part")
    assert paths and all("part=" in path for path in paths)


def test_oversized_files_are_split(spark, rows, folder):
    compact(spark, folder, SCHEMA, "part", max_rows_per_file=8)
    assert max(count_rows_per_file(folder).values()) <= 8
    assert to_multiset(spark.read.parquet(folder)) == to_multiset(rows)


@pytest.mark.parametrize("moves_before_stop", [0, 1, 2, 5, 8])
def test_interrupted_run_loses_no_rows_and_recovers_on_retry(
    spark, rows, folder, monkeypatch, moves_before_stop
):
    original_move = HadoopFileSystem.move
    remaining_moves = iter(range(moves_before_stop))

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise SimulatedFailure
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(HadoopFileSystem, "move", move_or_fail)
        compact(spark, folder, SCHEMA, "part")
    assert to_multiset(spark.read.parquet(folder)) >= to_multiset(rows)

    late_df = spark.range(100, 101).withColumn("part", F.lit(UNTIDY))
    late_df.write.partitionBy("part").parquet(folder, mode="append")
    compact(spark, folder, SCHEMA, "part")
    assert to_multiset(spark.read.parquet(folder)) == to_multiset(rows) + to_multiset(
        late_df
    )
    assert sorted(count_rows_per_file(folder).values()) == [5, 56]
