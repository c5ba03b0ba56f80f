"""Skew-resistant window operations: ranks, running totals and lag.

:func:`with_ranks`, :func:`with_running_total` and :func:`with_previous_row` return the same
results as the standard window functions, but distribute each group across tasks in proportion to
its size (see :mod:`tallyworks.operators.slices`). For bounded groups, such as one customer's
daily rows, a standard window is simpler and cheaper.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.operators.slices import SLICE, SlicedTable, SortKey


def top_n_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in the ``place`` column.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups shuffle
    little data. This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    window = Window.partitionBy(*within).orderBy(*order_by)
    return df.withColumn(place, F.row_number().over(window)).filter(F.col(place) <= n)


def with_ranks(
    df: DataFrame,
    rank_by: str,
    *,
    within: Sequence[str] = (),
    ties: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Add ``row_num``, ``rank`` and ``dense_rank``, ordered by ``rank_by`` descending, nulls last.

    ``ties`` lists tie-breaker columns for ``row_num``, which also let a skewed value span tasks.
    """
    sliced = SlicedTable(
        df, within, [SortKey(rank_by, descending=True), *map(SortKey, ties)], slices
    )
    slice_window = sliced.inside()
    summary_window = sliced.across()

    boundary_value = sliced.closing_cut()[rank_by]
    summary_df = sliced.summarize(
        F.count("*").alias("_rows"),
        (F.count_distinct(rank_by) + F.bool_or(F.isnull(rank_by)).cast("int")).alias(
            "_values"
        ),
        F.max(rank_by).alias("_first"),
        F.first(boundary_value).alias("_edge"),
        F.count_if(boundary_value.eqNullSafe(F.col(rank_by))).alias("_on_edge"),
    )
    # Ties can span several slices; for each slice, count the tied rows in preceding slices.
    boundary_window = Window.partitionBy(*within, "_edge").orderBy(SLICE)
    continues_tie = F.lag("_edge").over(summary_window).eqNullSafe(F.col("_first"))
    summary_df = summary_df.withColumn(
        "_run", F.sum("_on_edge").over(boundary_window)
    ).withColumn(
        "_tied", F.zeroifnull(F.when(continues_tie, F.lag("_run").over(summary_window)))
    )
    double_counted_values = F.count_if(F.col("_tied") > 0).over(summary_window)

    rank_window = slice_window.orderBy(F.desc(rank_by))
    partial_df = sliced.rows().withColumns(
        {
            "row_num": F.row_number().over(slice_window),
            "rank": F.rank().over(rank_window),
            "dense_rank": F.dense_rank().over(rank_window),
        }
    )
    joined_df = sliced.attach(
        partial_df,
        summary_df,
        _rows_before=_sum_before("_rows", summary_window),
        _tied_before=F.col("_tied"),
        _values_before=_sum_before("_values", summary_window) - double_counted_values,
    )
    row_offset = F.zeroifnull("_rows_before")
    tie_offset = F.zeroifnull(F.when(F.col("rank") == 1, F.col("_tied_before")))
    return joined_df.withColumns(
        {
            "row_num": row_offset + F.col("row_num"),
            "rank": row_offset - tie_offset + F.col("rank"),
            "dense_rank": F.zeroifnull("_values_before") + F.col("dense_rank"),
        }
    ).drop("_rows_before", "_tied_before", "_values_before")


def with_running_total(
    df: DataFrame,
    value: ColumnOrName,
    *,
    within: Sequence[str] = (),
    order_by: Sequence[str],
    output: str = "running_total",
    carried_as: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    The total accumulates row by row, even across ties, and is null until the first non-null value.
    If it could overflow the type of a per-slice sum, set ``carried_as`` to a wider type.
    """
    sliced = SlicedTable(df, within, [*map(SortKey, order_by)], slices)
    slice_sum = F.sum(value).cast(carried_as) if carried_as else F.sum(value)
    joined_df = sliced.attach(
        sliced.rows().withColumn(output, running_sum(value, sliced.inside())),
        sliced.summarize(slice_sum.alias("_sum")),
        _before=_sum_before("_sum", sliced.across()),
    )
    total = F.coalesce(F.col("_before") + F.col(output), output, "_before")
    return joined_df.withColumn(output, total).drop("_before")


def with_previous_row(
    df: DataFrame,
    columns: Sequence[str],
    *,
    within: Sequence[str] = (),
    order_by: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Add ``position`` in the group and ``previous``, a struct of the prior row's ``columns``.

    ``order_by`` must be unique within a group. ``previous`` is null at position 1.
    """
    sliced = SlicedTable(df, within, [*map(SortKey, order_by)], slices)
    slice_window = sliced.inside()
    summary_window = sliced.across()
    values = F.struct(*columns)
    partial_df = sliced.rows().withColumns(
        {
            "position": F.row_number().over(slice_window),
            "previous": F.lag(values).over(slice_window),
        }
    )
    summary_df = sliced.summarize(
        F.count("*").alias("_rows"),
        F.max_by(values, F.struct(*order_by)).alias("_last"),
    )
    joined_df = sliced.attach(
        partial_df,
        summary_df,
        _rows_before=_sum_before("_rows", summary_window),
        _last_before=F.lag("_last").over(summary_window),
    )
    return joined_df.withColumns(
        {
            "position": F.zeroifnull("_rows_before") + F.col("position"),
            "previous": F.coalesce("previous", "_last_before"),
        }
    ).drop("_rows_before", "_last_before")


def running_sum(value: ColumnOrName, window: WindowSpec) -> Column:
    """Sum from the start of an ordered window through the current row."""
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _sum_before(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
