"""Semi and anti joins, and salted joins for skewed keys.

A null key matches nothing: semi joins drop it and anti joins keep it, whatever the other side
contains. That is why an anti join must never be rewritten as ``NOT IN``.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tallyworks.functions.columns import any_of
from tallyworks.sinks.workspace import materialize
from tallyworks.sources.tables import inline_table

# Maps each hot key to its (left, right) number of salt buckets. One of the two is always 1.
HotKeys = Mapping[Any, tuple[int, int]]

# Maximum number of keys to broadcast. This many numeric keys take a few tens of MB.
BROADCAST_KEYS = 2_000_000
# String keys and wide rows must also fit within this many bytes.
BROADCAST_TEXT_BYTES = 32 * 2**20
# A key is hot if it has more than this many rows.
HOT_KEY_ROWS = 500_000
_SAMPLED_ROWS_PER_HOT_KEY = 200
_SALT_BUCKETS_AT_THRESHOLD = 4
# Keys within this distance of the median share its range predicate.
_MAX_KEY_GAP = 1024
# Integer keys that differ only in this many low-order bits form a block.
_BLOCK_BITS = 10


def semi_join(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``members``. Duplicate members do not multiply rows.

    Intended for a ``df`` already aggregated by the key; for raw rows see :func:`flag_members`.
    """
    return df.join(_distinct_keys(members, key), key, "left_semi")


def anti_join(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``members``: the complement of :func:`semi_join`."""
    return df.join(_distinct_keys(members, key), key, "left_anti")


def attach(
    df: DataFrame, lookup: DataFrame, key: str, *, row_bytes: int = 0
) -> DataFrame:
    """Left join a lookup table that has one row per key.

    A small lookup is broadcast to avoid a shuffle. A large one is shuffle-joined with the hot keys
    of ``df`` salted. For a wide lookup, set ``row_bytes`` to its row size excluding the key.
    """
    if lookup.agg(_can_broadcast(lookup, key, row_bytes)).first()[0]:
        return df.join(F.broadcast(lookup), key, "left")
    return salted_join(df, lookup, key, detect_hot_keys(df, key), "left")


def flag_members(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, true if the row's key is in ``members``."""
    flagged_keys = _distinct_keys(members, key).withColumn(flag_col, F.lit(True))
    return attach(df, flagged_keys, key).select(
        *df.columns, F.isnotnull(flag_col).alias(flag_col)
    )


def build_key_filter(
    keys: DataFrame, *, exact: bool = True, reused: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters a stored table to the values in the one-column ``keys``.

    Range predicates covering the keys are pushed down to the scan to skip files and pages. Integer
    keys get one range per order of magnitude of their distance from the median, so an outlier does
    not pull in everything between itself and the other keys. Remaining rows are matched with a
    null-safe semi join, by broadcast if the keys are small enough and by shuffle otherwise. A
    caller that will shuffle the rows anyway can pass ``exact=False`` to skip that shuffle. It then
    gets the whole ranges, or only the integer blocks containing a key if those can be broadcast.

    Set ``reused`` if the result feeds several actions. Those blocks are then materialized in the
    workspace, so that neither the range computation nor the actions read ``keys`` again.
    """
    ((key_name, key_type),) = keys.dtypes
    key = F.col(key_name)
    range_id = F.isnull(key_name)
    by_block = False
    if isinstance(keys.schema[key_name].dataType, IntegralType):
        by_block_expr = F.lit(False) if exact else _should_broadcast_blocks(key)
        median, by_block = keys.agg(
            F.percentile_approx(key, 0.5), by_block_expr
        ).first()
        distance = key.cast("double") - (median or 0)
        range_id = F.signum(distance) * F.floor(
            F.log2(F.abs(distance) / _MAX_KEY_GAP + 1)
        )
    join_key, upper_key = (_block(key) if by_block else key), key
    if by_block and reused:
        blocks = keys.groupBy(join_key.alias("_block"))
        keys = materialize(
            blocks.agg(F.min(key).alias(key_name), F.max(key).alias("_last")), "blocks"
        )
        filter_keys, upper_key = keys.select("_block"), F.col("_last")
    else:
        filter_keys = keys.select(join_key).distinct()
    # Collect the bounds as strings so that Python's time zone does not affect them.
    bounds = [bound.cast("string") for bound in (F.min(key), F.max(upper_key))]
    ranges = (
        (filter_keys if exact else keys)
        .groupBy(range_id)
        .agg(*bounds, *_size_aggregates(keys, key_name))
        .collect()
    )
    range_predicate = any_of(
        (
            key.isNull()
            if low is None
            else key.between(F.lit(low).cast(key_type), F.lit(high).cast(key_type))
        )
        for _, low, high, *_ in ranges
    )
    row_count = sum(row.rows for row in ranges)
    text_bytes = sum(row.bytes for row in ranges)
    use_broadcast = by_block or _within_broadcast_limits(row_count, text_bytes)
    filter_keys = (F.broadcast(filter_keys) if use_broadcast else filter_keys).toDF(
        "_wanted"
    )

    def apply_filter(df: DataFrame) -> DataFrame:
        in_range = df.filter(range_predicate)
        if use_broadcast or exact:
            return in_range.join(
                filter_keys, join_key.eqNullSafe(F.col("_wanted")), "left_semi"
            )
        return in_range

    return apply_filter


def detect_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Sample ``df`` to find the keys, including null, with more than about ``HOT_KEY_ROWS`` rows.

    Salt buckets are sized for joining ``df``, on the left, to a table with a few rows per key.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = df.select(key).sample(fraction=fraction, seed=0).groupBy(key).count()
    return hot_keys_from_counts(counts, key, F.col("count") / fraction, F.lit(1))


def hot_keys_from_counts(
    counts: DataFrame, key: str, left_rows: Column, right_rows: Column
) -> HotKeys:
    """Select the keys to salt, given each key's row count on both sides of a join.

    A key's larger side is split into salt buckets in proportion to the key's join cost. At most
    one key per shuffle partition is returned: any further key costs less than an average task.
    """
    num_partitions = _num_shuffle_partitions(counts)
    cost = F.greatest(left_rows, F.lit(1.0)) * F.greatest(right_rows, F.lit(1.0))
    buckets = F.ceil(
        F.least(cost * _SALT_BUCKETS_AT_THRESHOLD / HOT_KEY_ROWS, F.lit(num_partitions))
    )
    skewed = (
        counts.filter(cost > HOT_KEY_ROWS).orderBy(cost.desc()).limit(num_partitions)
    )
    return {
        value: (count, 1) if split_left else (1, count)
        for value, count, split_left in skewed.select(
            key, buckets, left_rows >= right_rows
        ).collect()
    }


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting the ``hot_keys``.

    Their rows are split into salt buckets on one side and replicated to each bucket on the other.
    The result equals that of a plain join for any ``hot_keys``, and for columns of any type.
    """
    if how != "inner" and (
        how != "left" or any(buckets > 1 for _, buckets in hot_keys.values())
    ):
        raise ValueError(f"copied rows would show in this {how} join")
    if not hot_keys:
        return left.join(right, key, how)
    schema = f"_hot {left.schema[key].dataType.simpleString()}, _left int, _right int"
    bucket_counts = inline_table(
        left.sparkSession,
        [(value, *counts) for value, counts in hot_keys.items()],
        schema,
    )

    def add_salt(
        df: DataFrame, own_buckets_col: str, other_buckets_col: str
    ) -> DataFrame:
        hashable_cols = [
            field.name for field in df.schema if _is_hashable_type(field.dataType)
        ]
        # The partition ID also spreads identical rows, and is stable across task retries.
        bucket = F.pmod(F.hash(*hashable_cols, "_partition"), own_buckets_col)
        return (
            df.withColumn("_partition", F.spark_partition_id())
            .join(
                F.broadcast(bucket_counts), F.col(key).eqNullSafe(F.col("_hot")), "left"
            )
            .fillna(1, [own_buckets_col, other_buckets_col])
            .withColumn(
                "_copy", F.explode(F.sequence(F.lit(0), F.col(other_buckets_col) - 1))
            )
            .select(*df.columns, (bucket + F.col("_copy")).alias("_salt"))
            .repartition(_num_shuffle_partitions(df), key, "_salt")
        )

    left = add_salt(left, "_left", "_right")
    right = add_salt(right, "_right", "_left")
    return left.join(right, [key, "_salt"], how).drop("_salt")


def _is_hashable_type(kind: DataType) -> bool:
    """Check whether Spark can hash the type. It rejects maps and variants at any nesting depth."""
    if isinstance(kind, StructType):
        return all(_is_hashable_type(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable_type(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def _block(key: Column) -> Column:
    return F.shiftright(key, _BLOCK_BITS)


def _should_broadcast_blocks(key: Column) -> Column:
    """Build an aggregate: true if integer keys exceed the broadcast limit but their blocks fit."""
    block_count = F.approx_count_distinct(_block(key))
    return (F.count("*") > BROADCAST_KEYS) & (block_count <= BROADCAST_KEYS)


def _can_broadcast(df: DataFrame, key: str, row_bytes: int) -> Column:
    """Build an aggregate: true if the table is within the broadcast row and byte limits."""
    row_count, key_bytes = _size_aggregates(df, key)
    return _within_broadcast_limits(row_count, key_bytes + row_count * row_bytes)


def _size_aggregates(df: DataFrame, key: str) -> tuple[Column, Column]:
    key_bytes = (
        F.octet_length(key)
        if isinstance(df.schema[key].dataType, StringType)
        else F.lit(0)
    )
    return F.count("*").alias("rows"), F.zeroifnull(F.sum(key_bytes)).alias("bytes")


def _within_broadcast_limits(
    rows: Column | int, text_bytes: Column | int
) -> Column | bool:
    return (rows <= BROADCAST_KEYS) & (text_bytes <= BROADCAST_TEXT_BYTES)


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _distinct_keys(members: DataFrame, key: str) -> DataFrame:
    return members.select(key).filter(F.isnotnull(key)).distinct()
