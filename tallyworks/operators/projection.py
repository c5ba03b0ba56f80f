"""Helpers that control where expensive expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Spark pushes a filter below ``withColumn`` by inlining the column's expression at every
    reference. Wrapping the expression in a single-row generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before expensive per-row work.

    ``key`` must be unique or nearly so. Input with more partitions than cores is left unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, key)
    )
