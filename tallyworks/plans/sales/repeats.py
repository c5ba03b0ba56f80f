"""Measure the impact of duplicate sales on the reports, which do not deduplicate their input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_year_month
from tallyworks.functions.money import from_cents, sum_cents
from tallyworks.operators.records import keep_latest
from tallyworks.plans.sales.totals import completed
from tallyworks.sources.tables import read_sales

# Break ties between versions with the same ingestion time by these columns, keeping the smallest.
TIE_BREAK_COLUMNS = ("status", "amount", "customer_id", "sale_date")


def measure_duplicate_impact(sales: DataFrame) -> DataFrame:
    """Compare monthly completed sales before and after deduplicating to the latest versions."""
    latest = keep_latest(sales, ["sale_id"], "ingested_at", TIE_BREAK_COLUMNS)
    combined = sales.withColumn("latest", F.lit(False)).union(
        latest.withColumn("latest", F.lit(True))
    )
    is_latest, cents = F.col("latest"), F.col("cents")
    raw_cents = F.zeroifnull(sum_cents(F.when(~is_latest, cents)))
    deduped_cents = F.zeroifnull(sum_cents(F.when(is_latest, cents)))
    return (
        completed(combined)
        .groupBy(F.trunc("sale_day", "month").alias("month"))
        .agg(
            F.count_if(~is_latest).alias("deliveries"),
            F.count_if(is_latest).alias("sales"),
            from_cents(raw_cents).alias("delivered_total"),
            from_cents(deduped_cents).alias("current_total"),
            from_cents(raw_cents - deduped_cents).alias("overstated_by"),
        )
        .withColumn("month", format_year_month("month"))
    )


def sales_repeat_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates and re-entered amounts overstate each month's completed sales."""
    return measure_duplicate_impact(read_sales(spark, data_dir))
