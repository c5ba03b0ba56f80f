"""Streaming file sources for the input tables."""

import math
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sinks.files import HadoopFileSystem
from tallyworks.sinks.workspace import new_workspace_path
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3
# Tables rewritten for replay use one file per core in each batch, subject to this minimum size.
MIN_ROWS_PER_FILE = 10_000
# Cap the micro-batch size so that a failure during a backlog causes little reprocessing.
MAX_FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table``."""
    if HadoopFileSystem(spark, path).is_file(path):
        # Spark can only stream a single file if its path is a glob pattern.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batches: int = REPLAY_BATCHES,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Replay a stored table in roughly ``batches`` micro-batches, for backfills and dry runs.

    The table is streamed in place if it has enough files, or else copied into more files first.
    """
    df = read_table(spark, data_dir, table).select(*columns)
    path = table_path(data_dir, table)
    num_files = len(df.inputFiles())
    if num_files < max(batches, 2):
        path = new_workspace_path(spark, table)
        batch_size = math.ceil(df.count() / batches)
        splits = min(
            spark.sparkContext.defaultParallelism, batch_size // MIN_ROWS_PER_FILE
        )
        staged = write_table(
            df, path, max_rows_per_file=math.ceil(batch_size / max(splits, 1))
        )
        num_files = len(staged.inputFiles())
    files_per_batch = min(math.ceil(num_files / batches), MAX_FILES_PER_BATCH)
    return read_file_stream(spark, path, table, files_per_batch).select(*columns)
