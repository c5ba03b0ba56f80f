"""Customer comparison reports. ``measures`` holds completed sales, row-level or pre-aggregated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_year_month
from tallyworks.functions.money import from_cents, mean_amount
from tallyworks.operators.windows import with_ranks
from tallyworks.plans.sales.totals import completed, measure_sums, roll_up
from tallyworks.sinks.workspace import materialize
from tallyworks.sources.tables import read_sales

# A customer is active if both their sale count and average amount exceed these thresholds.
ACTIVE_TXNS_THRESHOLD = 3
ACTIVE_AMOUNT_THRESHOLD = 100


def rank_customers(measures: DataFrame) -> DataFrame:
    """Rank all customers by total sales, returning row number, rank and dense rank."""
    totals = roll_up(measures, "customer_id").select("customer_id", "cents")
    ranked = with_ranks(
        materialize(totals, "customer-totals"), "cents", ties=["customer_id"]
    )
    return ranked.select(
        "customer_id",
        from_cents("cents").alias("total"),
        "row_num",
        "rank",
        "dense_rank",
    )


def rank_by_month(measures: DataFrame) -> DataFrame:
    """Rank customers within each month and add the rank change from their previous active month."""
    valid_sales = measures.filter(F.isnotnull("customer_id") & F.isnotnull("sale_day"))
    totals = roll_up(
        valid_sales, F.trunc("sale_day", "month").alias("first_day"), "customer_id"
    )
    materialized = materialize(
        totals.select("first_day", "customer_id", "cents"), "monthly-totals"
    )
    prev_rank = F.lag("rank").over(
        Window.partitionBy("customer_id").orderBy("first_day")
    )
    return with_ranks(
        materialized, "cents", within=["first_day"], ties=["customer_id"]
    ).select(
        format_year_month("first_day").alias("month"),
        "customer_id",
        from_cents("cents").alias("total"),
        "rank",
        prev_rank.alias("prev_rank"),
        (prev_rank - F.col("rank")).alias("places_gained"),
    )


def filter_active_customers(
    totals: DataFrame,
    min_txns: int = ACTIVE_TXNS_THRESHOLD,
    min_amount: float = ACTIVE_AMOUNT_THRESHOLD,
) -> DataFrame:
    """Add a rounded ``avg_amount`` to per-customer totals and keep rows above both thresholds."""
    with_avg = totals.withColumn("avg_amount", mean_amount("cents", "priced"))
    return with_avg.filter(
        (F.col("txns") > min_txns) & (F.col("avg_amount") > min_amount)
    )


def list_active_customers(
    measures: DataFrame,
    min_txns: int = ACTIVE_TXNS_THRESHOLD,
    min_amount: float = ACTIVE_AMOUNT_THRESHOLD,
) -> DataFrame:
    """Return active customers' day count, sale count and average sale, highest average first."""
    totals = measures.groupBy("customer_id").agg(
        F.count_distinct("sale_day").alias("active_days"), *measure_sums(measures)
    )
    return (
        filter_active_customers(totals, min_txns, min_amount)
        .select(
            "customer_id",
            "active_days",
            F.col("txns").alias("total_txns"),
            "avg_amount",
        )
        .orderBy(F.desc("avg_amount"), "customer_id")
    )


def customer_total_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's completed sales total with its row number, rank and dense rank."""
    return rank_customers(completed(read_sales(spark, data_dir)))


def monthly_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly rank and rank change."""
    return rank_by_month(completed(read_sales(spark, data_dir)))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with more than three completed sales and an average amount above 100."""
    return list_active_customers(completed(read_sales(spark, data_dir)))
