"""Helpers for comparing results."""

import math
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Floating-point averages depend on summation order. All other values are compared exactly.
INEXACT_COLUMNS = {"avg_risk_score"}


def comparable(value):
    """Normalize a value to a hashable form in which NaN equals NaN."""
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows):
    """Return the rows of a DataFrame or iterable as a multiset for order-insensitive comparison."""
    return Counter(
        map(comparable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def values(df, column):
    """Collect a column or expression from a small DataFrame into a list, preserving row order."""
    return [value for (value,) in df.select(column).collect()]


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df, data_dir, sql):
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, sql)

    def round_inexact_columns(row):
        return [
            (
                float(f"{value:.12g}")
                if name in INEXACT_COLUMNS and value is not None
                else value
            )
            for name, value in zip(columns, row, strict=True)
        ]

    assert actual_df.columns == columns, f"{actual_df.columns} instead of {columns}"
    actual = to_multiset(map(round_inexact_columns, actual_df.collect()))
    expected = to_multiset(map(round_inexact_columns, rows))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"


def count_rows_per_file(directory):
    """Return the row count of each Parquet file under a directory, skipping hidden paths."""
    root = Path(directory)
    return {
        path: pq.ParquetFile(path).metadata.num_rows
        for path in root.rglob("*.parquet")
        if not any(part.startswith(("_", ".")) for part in path.relative_to(root).parts)
    }


def partition_sizes(df):
    """Return the row count of each non-empty partition."""
    return [
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Run a query and count the rows output by its Parquet scans after data skipping."""

    def sum_scan_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def rows_read(spark, action):
    """Call ``action`` and return the total number of rows its Spark jobs read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
