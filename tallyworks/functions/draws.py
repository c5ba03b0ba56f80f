"""Deterministic, hash-based random sampling.

``rand(seed)`` depends on how rows are partitioned. These functions hash a row key instead, so results
are stable across repartitioning and task retries. ``salt`` keeps draws on the same key independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName

DEFAULT_SEED = 42


def random_integer(
    key: ColumnOrName, low: int, high: int, seed: int, salt: str
) -> Column:
    """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
    if high < low:
        raise ValueError(f"cannot draw from the empty range {low} to {high}")
    return (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(high - low + 1)) + low
    )


def random_choice(key: ColumnOrName, options: Sequence, seed: int, salt: str) -> Column:
    """Sample one element uniformly from ``options``."""
    position = random_integer(key, 1, len(options), seed, salt)
    return F.element_at(F.lit(list(options)), position.cast("int"))
