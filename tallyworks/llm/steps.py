"""Helpers for running an operator as a series of materialized steps.

Each step is written to Parquet in the shared workspace, so losing an executor recomputes at most
part of one step. A step's shuffle files are cleaned up as soon as it is written, which limits an
operator's peak disk usage to that of its largest step.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.operators import joins
from tallyworks.operators.windows import running_sum
from tallyworks.sinks.files import ManagedDirectory
from tallyworks.sinks.workspace import new_workspace_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame that the operator's result reads from in the workspace."""
    return _materialize(df, new_workspace_path(df.sparkSession, label))


class Scratch:
    """A temporary directory for intermediate steps, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = ManagedDirectory(spark, new_workspace_path(spark, label))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate DataFrame in the scratch directory."""
        return _materialize(df, posixpath.join(self._folder.path, uuid.uuid4().hex))


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized ``lookup`` table with one row per key.

    The hottest keys are salted. Spark splits moderately skewed partitions itself, which it could
    not do if the lookup table were aggregated in the same stage.
    """
    return joins.salted_join(df, lookup, key, find_keys_to_salt(df, key), how)


def find_keys_to_salt(df: DataFrame, key: str) -> joins.HotKeys:
    """Return the hot keys to salt, skipping sampling if ``df`` is too small to have any."""
    return joins.detect_hot_keys(df, key) if df.count() > joins.HOT_KEY_ROWS else {}


def with_offset(
    df: DataFrame,
    size: Column,
    *,
    within: Sequence[str],
    band: Column,
    order_by: Sequence[str]
) -> DataFrame:
    """Add an ``offset`` column with the exclusive prefix sum of ``size`` within each group.

    Rows are ordered by ``band``, then ``order_by``. A task processes either one band of one group
    or one total per band, so evenly sized bands let this scale to groups of any size.
    """
    partition_cols = [*within, "_band"]
    banded = df.withColumn("_band", band)
    group_window = Window.partitionBy(*within).orderBy("_band")
    band_offsets = (
        banded.groupBy(*partition_cols)
        .agg(F.sum(size).alias("_sum"))
        .select(
            *partition_cols,
            (running_sum("_sum", group_window) - F.col("_sum")).alias("_carry")
        )
    )
    offset_in_band = (
        running_sum(size, Window.partitionBy(*partition_cols).orderBy(*order_by)) - size
    )
    joined = banded.withColumn("_inside", offset_in_band).join(
        band_offsets, partition_cols
    )
    return joined.select(
        *df.columns, (F.col("_carry") + F.col("_inside")).alias("offset")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write inside the ``with`` block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
