"""Exact distinct counts that use bitmaps to shuffle less than one row per value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField


def count_distinct_by_group(
    df: DataFrame,
    column: str,
    output_col: str,
    *,
    by: Sequence[str] = (),
    **measures: Column
) -> DataFrame:
    """Count the distinct non-null values of ``column`` and sum each of ``measures``, per group.

    Optimized for sequential ids: up to 64 consecutive values are packed into a bitmap and shuffled
    as one row. Sparse ids and non-integral types cost slightly more than ``count_distinct``.
    """
    block, bit = _block_and_bit(df.schema[column])
    bitmaps = df.groupBy(*by, block.alias("_block")).agg(
        F.bit_or(bit).alias("_bits"),
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    distinct_count = F.zeroifnull(F.sum(F.bit_count("_bits"))).alias(output_col)
    return bitmaps.groupBy(*by).agg(
        distinct_count, *[F.sum(name).alias(name) for name in measures]
    )


def _block_and_bit(field: StructField) -> tuple[Column, Column]:
    if not isinstance(field.dataType, IntegralType):
        return F.col(field.name), F.isnotnull(field.name).cast("int")
    value = F.col(field.name).cast("bigint")
    bit_index = value.bitwiseAND(63).cast("int")
    return F.shiftright(value, 6), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index
    )
