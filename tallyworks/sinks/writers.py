"""Writers for job outputs. Each overwrites existing data and returns the stored rows."""

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.session import run_concurrently
from tallyworks.sinks.files import HadoopFileSystem

ROUTE_COLUMN = "route"
ACCEPTED, QUARANTINED = "accepted", "quarantined"
LOOKUP_PAGE_ROWS = 2000


def write_table(
    df: DataFrame,
    path: str,
    *,
    folders_by: str | None = None,
    max_rows_per_file: int | None = None,
    searched_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by the ``folders_by`` column.

    If ``searched_by`` is set, each file is sorted by those columns and written with small pages,
    so filters on them benefit from page skipping.
    """
    writer = df.write
    if searched_by:
        writer = df.sortWithinPartitions(*searched_by).write
        writer = writer.option("parquet.page.row.count.limit", LOOKUP_PAGE_ROWS)
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path, partitionBy=folders_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write multiple tables concurrently, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = run_concurrently(
        spark,
        lambda name: write_table(tables[name], posixpath.join(output_dir, name)),
        tables,
    )
    return dict(zip(tables, stored_dfs, strict=True))


def write_split(
    df: DataFrame, path: str, partition_col: str, partition_values: Sequence[str]
) -> DataFrame:
    """Route each row to one of the tables ``<path>/<partition_col>=<value>``.

    All tables are written in one pass and one commit, so the input is computed once and each row
    lands in exactly one table. Empty partitions get a schema-only file.
    """
    stored_df = write_table(df, path, folders_by=partition_col)
    fs = HadoopFileSystem(df.sparkSession, path)
    for value in partition_values:
        if not fs.exists(
            partition_dir := posixpath.join(path, f"{partition_col}={value}")
        ):
            write_table(stored_df.drop(partition_col).limit(0), partition_dir)
    return stored_df


def write_with_quarantine(validated_df: DataFrame, path: str) -> DataFrame:
    """Split validated rows into the tables ``route=accepted`` and ``route=quarantined``."""
    route = F.when(F.col("accepted"), ACCEPTED).otherwise(QUARANTINED)
    routed_df = validated_df.withColumn(ROUTE_COLUMN, route).drop("accepted")
    stored_df = write_split(routed_df, path, ROUTE_COLUMN, [ACCEPTED, QUARANTINED])
    return stored_df.withColumn("accepted", F.col(ROUTE_COLUMN) == ACCEPTED).select(
        *validated_df.columns
    )
