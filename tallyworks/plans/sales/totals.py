"""Additive measures shared by the sales reports.

Every grain has the same measures, so a finer grain can be rolled up to a coarser one: ``txns``
counts sales, ``priced`` counts those with a valid amount, and ``cents`` sums those amounts.
Pre-aggregating also removes skew: a customer with a third of all sales reduces to one row per group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.money import sum_cents, to_cents

COMPLETED = "COMPLETED"


def is_completed() -> Column:
    """Return a predicate for completed sales. The status must match exactly."""
    return F.col("status") == COMPLETED


def with_measures(sales: DataFrame) -> DataFrame:
    """Add the measure columns to each sale and rename ``sale_date`` to ``sale_day``."""
    cents = to_cents("amount")
    measures = {
        "txns": F.lit(1),
        "priced": cents.isNotNull().cast("int"),
        "cents": cents,
    }
    return sales.withColumnRenamed("sale_date", "sale_day").withColumns(measures)


def completed(sales: DataFrame) -> DataFrame:
    """Return completed sales with their measures at the finest grain, one row per sale."""
    return with_measures(sales.filter(is_completed()))


def roll_up(sales_measures: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Group by ``keys`` and sum the measures."""
    return sales_measures.groupBy(*keys).agg(*measure_sums(sales_measures))


def measure_sums(sales_measures: DataFrame) -> list[Column]:
    """Build aggregate expressions that sum either per-sale or pre-aggregated measures."""
    sum_func = (
        F.sum
        if isinstance(sales_measures.schema["cents"].dataType, DecimalType)
        else sum_cents
    )
    counts = [F.sum(measure).alias(measure) for measure in ("txns", "priced")]
    return [*counts, sum_func("cents").alias("cents")]
