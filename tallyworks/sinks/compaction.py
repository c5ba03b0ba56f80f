"""Crash-safe small-file compaction for partitioned Parquet tables.

Each partition is listed, rewritten and committed independently, so the table's full file listing
is never held. Work is staged in ``<table>/_compaction/<id>/<partition>``, which readers ignore:

1. Rewrite the partition's rows into ``new``. A crash here leaves the table untouched.
2. Save a manifest of the input files as the table ``read``, then write the ``pending`` marker.
3. Move the new files into the table, and only then move the manifest's files to ``replaced``.
   A crash here loses no data, but readers see duplicates until :func:`recover_compactions` runs.

Files appended concurrently are not in the manifest and stay in place. Cleanup of replaced files is
left to the table's retention policy.
"""

import posixpath
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import run_concurrently
from tallyworks.sinks.balanced import (
    DEFAULT_ROWS_PER_FILE,
    MAX_WRITERS,
    target_file_count,
)
from tallyworks.sinks.files import HadoopFileSystem
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import inline_table

_STAGING_DIR = "_compaction"


def compact(
    spark: SparkSession,
    table_path: str,
    schema: str,
    folders_by: str,
    max_rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Compact partitions with too many or oversized files and return the pre-compaction layout.

    ``schema`` is the schema of the data files, and ``folders_by`` is the partition column, which
    must not contain nulls. Only one compaction may run on a table at a time.
    """
    recover_compactions(spark, table_path)
    fs = HadoopFileSystem(spark, table_path)
    run_dir = posixpath.join(table_path, _STAGING_DIR, uuid.uuid4().hex)

    def compact_partition(partition: str) -> tuple[str, int, int, int]:
        partition_dir = posixpath.join(table_path, partition)
        staging_dir = posixpath.join(run_dir, partition)
        df = spark.read.schema(schema).parquet(partition_dir)
        # File names are URI-encoded. Escape literal "+" so url_decode doesn't turn it into a space.
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        files_df = df.groupBy(file_name.alias("name")).count()
        num_rows = F.zeroifnull(F.sum("count"))
        num_rows, num_files, largest_file_rows, target_num_files = files_df.agg(
            num_rows,
            F.count("*"),
            F.zeroifnull(F.max("count")),
            target_file_count(num_rows, max_rows_per_file),
        ).first()
        if num_files > target_num_files or largest_file_rows > max_rows_per_file:
            repartitioned_df = df.repartition(min(target_num_files, MAX_WRITERS))
            write_table(
                repartitioned_df,
                f"{staging_dir}/new",
                max_rows_per_file=max_rows_per_file,
            )
            write_table(files_df.select("name"), f"{staging_dir}/read")
            fs.publish_text(f"{staging_dir}/pending")
            _swap_compacted_files(spark, partition_dir, staging_dir)
        return (
            unquote(partition.partition("=")[2]),
            num_rows,
            num_files,
            largest_file_rows,
        )

    partitions = [
        name for name in fs.names_in(table_path) if name.startswith(f"{folders_by}=")
    ]
    layout_schema = (
        f"{folders_by} string, row_count bigint, files bigint, largest_file_rows bigint"
    )
    return inline_table(
        spark, run_concurrently(spark, compact_partition, partitions), layout_schema
    )


def recover_compactions(spark: SparkSession, table_path: str) -> None:
    """Complete any partition compactions that were interrupted during the file swap."""
    fs = HadoopFileSystem(spark, table_path)
    for run_id in fs.names_in(posixpath.join(table_path, _STAGING_DIR)):
        for partition in fs.names_in(posixpath.join(table_path, _STAGING_DIR, run_id)):
            staging_dir = posixpath.join(table_path, _STAGING_DIR, run_id, partition)
            if fs.exists(f"{staging_dir}/pending"):
                _swap_compacted_files(
                    spark, posixpath.join(table_path, partition), staging_dir
                )


def _swap_compacted_files(
    spark: SparkSession, partition_dir: str, staging_dir: str
) -> None:
    fs = HadoopFileSystem(spark, partition_dir)
    for name in fs.names_in(f"{staging_dir}/new"):
        if name.endswith(".parquet"):
            fs.move(f"{staging_dir}/new/{name}", f"{partition_dir}/{name}")
    fs.make_folder(f"{staging_dir}/replaced")
    replaced_files = set(fs.names_in(f"{staging_dir}/replaced"))
    for (name,) in (
        spark.read.schema("name string")
        .parquet(f"{staging_dir}/read")
        .toLocalIterator()
    ):
        if name not in replaced_files:
            fs.move(f"{partition_dir}/{name}", f"{staging_dir}/replaced/{name}")
    fs.move(f"{staging_dir}/pending", f"{staging_dir}/done")
