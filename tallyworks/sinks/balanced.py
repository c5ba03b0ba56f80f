"""Partitioned writes with balanced file sizes, regardless of input partitioning or skew.

Writing without a shuffle produces one small file per task in every output partition, while
shuffling by the partition column sends the largest partition to a single task. This module
assigns writer tasks to each partition in proportion to its row count.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import attach
from tallyworks.operators.windows import running_sum
from tallyworks.sinks.workspace import materialize
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import ROW_ID

DEFAULT_ROWS_PER_FILE = 1_000_000
# Hash distribution is not perfectly even, so leave some headroom below the per-file row limit.
TARGET_FILL_RATIO = 0.95
# Above this file count, tasks write multiple files to limit the number of shuffle partitions.
MAX_WRITERS = 50_000


def target_file_count(rows: Column, max_rows_per_file: int) -> Column:
    """Compute the target number of files for a partition with the given row count."""
    num_files = F.ceil(rows / (max_rows_per_file * TARGET_FILL_RATIO))
    return F.when(rows <= max_rows_per_file, 1).otherwise(num_files)


def repartition_for_write(
    df: DataFrame, by: str, max_rows_per_file: int, sizes: DataFrame | None = None
) -> DataFrame:
    """Repartition so that each task holds one value of ``by`` and about one file's worth of rows.

    Row counts per value are computed first, unless provided in ``sizes``. Values share tasks only
    when there are tens of thousands of them. If ``df`` has a ``ROW_ID`` column, duplicate rows
    from the same input file are also distributed evenly.
    """
    if max_rows_per_file < 1:
        raise ValueError(
            f"a file must be allowed at least one row, not {max_rows_per_file}"
        )
    sizes = (
        materialize(df.groupBy(by).count(), "folder-sizes") if sizes is None else sizes
    )
    row_count = F.col("count")
    num_files = (
        sizes.agg(F.sum(target_file_count(row_count, max_rows_per_file))).first()[0]
        or 1
    )
    writers_per_key = target_file_count(
        row_count, max_rows_per_file * math.ceil(num_files / MAX_WRITERS)
    )
    num_writers = min(num_files, 2 * MAX_WRITERS)

    # Encode the join key as JSON so that null partition values also match.
    join_key = F.to_json(F.struct(by)).alias("_folder")
    writer_offset = running_sum(writers_per_key, Window.orderBy(by)) - writers_per_key
    allocation_df = sizes.select(
        join_key, writer_offset.alias("_first"), writers_per_key.alias("_share")
    )
    # Including the partition ID helps spread duplicate rows and is stable across task retries.
    salt = (
        F.col(ROW_ID)
        if ROW_ID in df.columns
        else F.xxhash64(*df.columns, F.spark_partition_id())
    )
    writer_id = F.zeroifnull(
        (F.col("_first") + F.pmod("_lot", "_share")) % num_writers
    ).cast("int")
    return (
        attach(df.select("*", join_key, salt.alias("_lot")), allocation_df, "_folder")
        .select(*df.drop(ROW_ID).columns, writer_id.alias("_writer"))
        .repartitionById(num_writers, "_writer")
        .drop("_writer")
    )


def write_balanced(
    df: DataFrame,
    path: str,
    folders_by: str,
    max_rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Write a partitioned table as a near-minimal number of non-empty files within the row limit."""
    repartitioned_df = repartition_for_write(df, folders_by, max_rows_per_file, sizes)
    return write_table(
        repartitioned_df,
        path,
        folders_by=folders_by,
        max_rows_per_file=max_rows_per_file,
    )


def describe_layout(stored_df: DataFrame, folders_by: str) -> DataFrame:
    """Return ``row_count``, ``files`` and ``largest_file_rows`` per partition of a file scan."""
    file_row_counts = stored_df.groupBy(folders_by, "_metadata.file_name").count()
    return file_row_counts.groupBy(folders_by).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("files"),
        F.max("count").alias("largest_file_rows"),
    )
