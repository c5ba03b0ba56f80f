"""Approximations with error bounds, using sketches whose size does not grow with the table."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.slices import SliceBoundaries, SortKey

_MERGE_GROUPS = 256


def merge_salt() -> Column:
    """Return a salt key for the first stage of a two-stage sketch aggregation.

    Every task produces a sketch for a hot group. Merging these in two stages keeps a single task
    from having to read them all.
    """
    return F.spark_partition_id() % _MERGE_GROUPS


def frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Find the values in over ``min_fraction`` of the non-null rows, with a row count ``estimate``.

    There are no false negatives, and estimates overcount by less than ``min_fraction / 4`` of the
    rows. The table is scanned once into frequent-items sketches and never shuffled.
    """
    max_items_tracked = math.ceil(16 / min_fraction)
    sketches = (
        df.filter(F.isnotnull(column))
        .groupBy(merge_salt())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", column, F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Grouping by a constant yields no row for an empty table, where there is nothing to combine.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", "sketch", F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / min_fraction))
    )
    return (
        merged.select(F.inline(top_items), "rows")
        .filter(F.col("count") >= F.col("rows") * min_fraction)
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )


def with_approximate_rank(
    df: DataFrame, order_col: str, relative_error: float
) -> DataFrame:
    """Add ``approx_rank`` in descending order of a non-null numeric column.

    Ranks are accurate to within ``relative_error`` times the row count. A row's rank is derived
    from the number of evenly spaced quantiles above it, so equal values get equal ranks and a
    larger value never ranks worse. The table is scanned twice and not shuffled.
    """
    num_buckets = math.ceil(2 / relative_error)
    probabilities = F.expr(
        f"array({', '.join(f'{k / num_buckets}D' for k in range(num_buckets - 1, 0, -1))})"
    )
    value = F.col(order_col).cast("double")
    quantiles, row_count = df.agg(
        F.percentile_approx(value, probabilities, 20 * num_buckets), F.count("*")
    ).first()
    split_points = pa.table({"_value": pa.array(quantiles or [], pa.float64())})
    boundaries = SliceBoundaries(
        df.withColumn("_value", value),
        [SortKey("_value", descending=True)],
        split_points,
    )
    rank = F.floor(F.col("_above") * (row_count / num_buckets)) + 1
    return boundaries.locate("_above").select(*df.columns, rank.alias("approx_rank"))
