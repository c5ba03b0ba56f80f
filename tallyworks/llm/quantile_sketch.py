"""A mergeable quantile sketch stored as counts in logarithmic bins (DDSketch; Masson et al., 2019).

Every quantile estimate has a relative error of at most ``RELATIVE_ACCURACY``. Sketches merge by
summing their counts, so the result does not depend on partitioning, and the sketch of a new crawl
can be merged into a stored one. A group has at most a few thousand bins.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.windows import running_sum

RELATIVE_ACCURACY = 0.01
# Smaller values are treated as zero.
MIN_INDEXABLE_VALUE = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of non-negative values per group and ``bin``, ignoring nulls."""
    value = F.col(value_col)
    bin_index = F.when(
        value >= MIN_INDEXABLE_VALUE,
        F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR)),
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, bin_index.alias("bin"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial or finer-grained sketches into one sketch per group."""
    return sketches.groupBy(*group_cols, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's ``count`` and one column for each named quantile."""
    window = Window.partitionBy(*group_cols)
    cdf = running_sum("count", window.orderBy("bin")) / F.sum("count").over(window)
    bin_value = F.zeroifnull(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bin") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_exprs = [
        F.min(F.when(F.col("reached") >= probability, bin_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *quantile_exprs
    )
