"""Deterministic sampling without replacement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.draws import DEFAULT_SEED, random_integer
from tallyworks.operators.windows import top_n_per_group


def sample_per_group(
    df: DataFrame,
    group_col: str,
    member_col: str,
    size_range: tuple[int, int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the members of each group, with a per-group sample size drawn from ``size_range``.

    ``df`` has one row per group and member. Members with the lowest hash of seed, group and member
    are selected, so the sample does not depend on row order or partitioning.
    """
    min_size, max_size = size_range
    hashed = df.withColumn("_ticket", F.xxhash64(F.lit(seed), group_col, member_col))
    ranked = top_n_per_group(
        hashed, [group_col], ["_ticket", member_col], max_size, place="_place"
    )
    sample_size = random_integer(group_col, min_size, max_size, seed, "sample size")
    return ranked.filter(F.col("_place") <= sample_size).drop("_ticket", "_place")
