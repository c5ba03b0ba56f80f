"""Range-partition a table into slices of roughly equal size for skew-resistant windows.

A standard window sends each group to one task, or all rows to one task if there are no groups.
Slices are contiguous ranges of the sort order that ignore group boundaries, so a group with a
third of the rows gets a third of the tasks. The window is evaluated within each slice, and the
few groups that span a boundary are corrected using a per-slice summary.

Boundaries are sampled and fixed before the shuffle. Sampling affects only partition balance,
never the result, and every pass and task retry sees the same slices.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyworks.functions.columns import all_of
from tallyworks.operators.joins import BROADCAST_KEYS
from tallyworks.operators.projection import with_column_once
from tallyworks.sources.tables import ROW_ID

SLICE = "_slice"
ROWS_PER_SLICE = 4_000_000
SAMPLE_ROWS_PER_SLICE = 100


@dataclass(frozen=True)
class SortKey:
    """A column to sort by. Nulls come first in ascending and last in descending order."""

    column: str
    descending: bool = False

    def order(self) -> Column:
        """Return the Spark sort expression for this key."""
        return F.desc(self.column) if self.descending else F.asc(self.column)


class SliceBoundaries:
    """Range boundaries for ``df``, given as a small, sorted table of ``keys`` values."""

    def __init__(
        self, df: DataFrame, keys: Sequence[SortKey], boundaries: pa.Table
    ) -> None:
        self._df, self._keys = df, keys
        self.count = boundaries.num_rows
        boundary_type = StructType([df.schema[key.column] for key in keys])
        structs = boundaries.to_struct_array().combine_chunks()
        boundaries_df = df.sparkSession.createDataFrame(
            pa.table({"cuts": pa.ListArray.from_arrays([0, self.count], structs)}),
            StructType().add("cuts", ArrayType(boundary_type)),
        )
        # A scalar subquery is stored once; a literal would be inlined at every use in the plan.
        self._array = boundaries_df.scalar()

    def at(self, index: Column) -> Column:
        """Return the boundary at ``index`` as a struct of sort keys, or null if out of range."""
        return F.get(self._array, index)

    def locate(self, output: str) -> DataFrame:
        """Add ``output``, the number of boundaries that sort strictly before each row.

        The binary search is unrolled into projections, so it runs as generated code.
        """
        is_after_boundary = F.expr(_after_boundary_sql(self._keys))
        slice_id = F.col(output)
        search_df = self._df.withColumn(output, F.lit(0))
        for bit in reversed(range(self.count.bit_length())):
            step = 1 << bit
            search_df = search_df.withColumn(
                "_cut", self.at(slice_id + (step - 1))
            ).withColumn(
                output, F.when(is_after_boundary, slice_id + step).otherwise(slice_id)
            )
        return with_column_once(search_df.drop("_cut"), output, slice_id)


class SlicedTable:
    """A table range-partitioned by group keys (``within``), then sort keys (``order_by``).

    Rows with identical keys stay in the same slice, unless the table has a ``ROW_ID`` column.
    The input is scanned up to four times, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        within: Sequence[str],
        order_by: Sequence[SortKey],
        slices: int | None = None,
    ) -> None:
        self._within = list(within)
        self._order_by = list(order_by)
        keys = [*map(SortKey, within), *order_by]
        if ROW_ID in df.columns:
            keys.append(SortKey(ROW_ID))
        self._cuts = SliceBoundaries(df, keys, _sample_boundaries(df, keys, slices))
        self._rows = self._cuts.locate(SLICE).drop(ROW_ID)

    def rows(self) -> DataFrame:
        """Return the rows with their ``SLICE`` ID, repartitioned to one slice per partition."""
        return self._rows.repartitionById(self._cuts.count + 1, SLICE)

    def inside(self) -> WindowSpec:
        """Return a window partitioned by group and slice, which needs no additional shuffle."""
        sort_exprs = [key.order() for key in self._order_by]
        return Window.partitionBy(*self._within, SLICE).orderBy(*sort_exprs)

    def across(self) -> WindowSpec:
        """Return a window over each group's :meth:`summarize` rows, ordered by slice."""
        return Window.partitionBy(*self._within).orderBy(SLICE)

    def closing_cut(self) -> Column:
        """Return the upper boundary of each row's slice as a struct, or null in the last slice."""
        return self._cuts.at(F.col(SLICE))

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Aggregate the groups at each slice's boundaries, giving at most two rows per slice."""
        lower = self._cuts.at(F.col(SLICE) - 1)
        upper = self.closing_cut()
        boundary_groups_df = self._rows.filter(
            self._same_group(lower) | self._same_group(upper)
        )
        return boundary_groups_df.groupBy(*self._within, SLICE).agg(*aggregates)

    def attach(
        self, rows: DataFrame, summary: DataFrame, **summary_cols: Column
    ) -> DataFrame:
        """Compute ``summary_cols`` on ``summary`` and left join them to ``rows``.

        The columns are null for groups that are not on a boundary. The summary has at most two
        rows per slice, and is broadcast unless it could reach millions of rows.
        """
        lookup_df = summary.withColumns(summary_cols).select(
            F.struct(*self._within, SLICE).alias("_part"), *summary_cols
        )
        join_key = F.col("_part")
        join_condition = (F.col(SLICE) == join_key[SLICE]) & self._same_group(join_key)
        if 2 * self._cuts.count < BROADCAST_KEYS:
            lookup_df = F.broadcast(lookup_df)
        return rows.join(lookup_df, join_condition, "left").drop("_part", SLICE)

    def _same_group(self, other: Column) -> Column:
        return all_of(F.col(name).eqNullSafe(other[name]) for name in self._within)


def _sample_boundaries(
    df: DataFrame, keys: Sequence[SortKey], slices: int | None
) -> pa.Table:
    """Select evenly spaced boundaries from a sorted sample of the keys.

    By default the slice count scales with the table size. The sample is range-partitioned so that
    no task sorts more than a slice's worth of rows.
    """
    row_count = max(df.count(), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    slices = min(slices or max(cores, math.ceil(row_count / ROWS_PER_SLICE)), row_count)
    sample_size = min(row_count, slices * SAMPLE_ROWS_PER_SLICE)
    stride = math.ceil(sample_size / slices)
    sort_exprs = [key.order() for key in keys]
    boundaries_df = (
        df.select(*[key.column for key in keys])
        .sample(fraction=sample_size / row_count, seed=0)
        .repartitionByRange(math.ceil(sample_size / ROWS_PER_SLICE), *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .filter((F.monotonically_increasing_id() + 1) % stride == 0)
    )
    return boundaries_df.toArrow()[: slices - 1]


def _after_boundary_sql(keys: Sequence[SortKey]) -> str:
    """Build a SQL predicate for rows that sort lexicographically after the ``_cut`` struct."""
    branches = []
    for key in keys:
        col = f"`{key.column}`"
        bound = f"_cut.`{key.column}`"
        high, low = (bound, col) if key.descending else (col, bound)
        branches.append(
            f"WHEN NOT {col} <=> {bound} THEN coalesce({high} > {low}, {low} IS NULL)"
        )
    return f"CASE WHEN _cut IS NULL THEN false {' '.join(branches)} ELSE false END"
