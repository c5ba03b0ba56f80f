"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Unlike cached blocks, they outlive any executor. Results are read from them lazily, so they stay
until the cluster's retention policy clears the folder.
"""

import posixpath
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.sinks.files import ManagedDirectory
from tallyworks.sinks.writers import write_table


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared workspace."""
    return posixpath.join(
        _get_workspace_dir(spark), "tallyworks", f"{label}-{uuid.uuid4().hex}"
    )


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output_dir>/<name>``, or a new workspace path if ``output_dir`` is not set."""
    return (
        posixpath.join(output_dir, name)
        if output_dir
        else new_workspace_path(spark, name)
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an expensive DataFrame to the workspace and read it back to avoid recomputation."""
    return write_table(df, new_workspace_path(df.sparkSession, label))


class IterationCheckpoint:
    """A checkpoint for an iteratively updated DataFrame. Each version replaces the previous one."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = new_workspace_path(spark, label)
        self._current: ManagedDirectory | None = None

    def advance(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next version and return it with the values of the aggregate ``metrics``."""
        path = posixpath.join(self._folder, uuid.uuid4().hex)
        previous_dir, self._current = self._current, ManagedDirectory(
            df.sparkSession, path
        )
        stored_df = write_table(df, path)
        if previous_dir:
            previous_dir.discard()
        (metrics_row,) = stored_df.agg(*metrics.values()).collect()
        return stored_df, dict(zip(metrics, metrics_row, strict=True))


def _get_workspace_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()
