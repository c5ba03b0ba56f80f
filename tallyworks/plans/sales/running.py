"""Per-customer running totals at the individual sale grain."""

from pyspark.sql import DataFrame, SparkSession, Window

from tallyworks.functions.money import SUM_TYPE, from_cents, to_cents
from tallyworks.operators.windows import running_sum, with_running_total
from tallyworks.plans.sales.totals import is_completed
from tallyworks.sources.tables import read_sales

SALE_ORDER = ("sale_date", "sale_id", "amount")


def running_totals(sales: DataFrame) -> DataFrame:
    """Compute per-customer running totals of completed sales, splitting hot keys across tasks."""
    with_totals = with_running_total(
        sales.filter(is_completed()),
        to_cents("amount"),
        within=["customer_id"],
        order_by=SALE_ORDER,
        output="cents",
        carried_as=SUM_TYPE,
    )
    return with_totals.select(
        "sale_id",
        "customer_id",
        "sale_date",
        "amount",
        from_cents("cents").alias("running_total"),
    )


def first_running_totals(sales: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` completed sales, ordered by customer and date, with running totals.

    A running total depends only on preceding rows, so the limit is applied before the window.
    This avoids sorting or shuffling the full table.
    """
    first_sales = (
        sales.filter(is_completed()).orderBy("customer_id", *SALE_ORDER).limit(n)
    )
    cents = running_sum(
        to_cents("amount"), Window.partitionBy("customer_id").orderBy(*SALE_ORDER)
    )
    return (
        first_sales.withColumn("running_total", from_cents(cents))
        .orderBy("customer_id", *SALE_ORDER)
        .select("customer_id", "sale_date", "amount", "running_total")
    )


def running_total_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every completed sale with its customer's running total."""
    return running_totals(read_sales(spark, data_dir, row_ids=True))


def running_total_first20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 completed sales, ordered by customer and date, with running totals."""
    return first_running_totals(read_sales(spark, data_dir))
