"""Approximate versions of the most shuffle-heavy reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import ingestion_date, format_year_month
from tallyworks.functions.money import from_cents
from tallyworks.functions.text import extract_ascii_letters
from tallyworks.operators.sketches import (
    frequent_values,
    merge_salt,
    with_approximate_rank,
)
from tallyworks.plans.sales import totals
from tallyworks.plans.transactions.revenue import filter_revenue_transactions
from tallyworks.plans.transactions.scoring import BASE_SCORING, completed
from tallyworks.sinks.workspace import materialize
from tallyworks.sources.tables import read_sales, read_transactions

# 2^15 HLL registers give a standard error of 0.6% and use at most 32 KB per sketch.
DISTINCT_SKETCH_BITS = 15
# A KLL sketch of this size has a rank error of about 0.01% and uses at most 300 KB.
QUANTILE_SKETCH_SIZE = 12_000
PERCENTS = (25, 50, 75, 90, 99)


def distinct_per_tier(transactions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct customers and transactions per tier.

    Results are reported by ingestion month and overall. The overall rows merge the monthly
    sketches, so the table is scanned once.
    """
    month = F.trunc(ingestion_date(), "month").alias("month")
    monthly_df = (
        completed(transactions)
        .groupBy(BASE_SCORING.tier().alias("tier"), month, merge_salt())
        .agg(
            F.count("*").alias("txns"),
            F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("transaction_id", DISTINCT_SKETCH_BITS).alias(
                "transactions"
            ),
        )
    )
    return (
        monthly_df.withColumn(
            "period", F.explode(F.array(format_year_month("month"), F.lit("all")))
        )
        .groupBy("tier", "period")
        .agg(
            F.sum("txns").alias("txns"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("transactions")).alias(
                "approx_transactions"
            ),
        )
    )


def amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate amount percentiles per normalized channel. Each estimate is an observed amount."""
    sketch = F.kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE)
    sketches_df = (
        filter_revenue_transactions(transactions)
        .groupBy("channel", merge_salt())
        .agg(F.count("*").alias("txns"), sketch.alias("amounts"))
        .groupBy(extract_ascii_letters("channel").alias("channel_norm"))
        .agg(
            F.sum("txns").alias("txns"),
            F.kll_merge_agg_double("amounts").alias("amounts"),
        )
    )

    def get_quantile(percentile: int) -> Column:
        amount = F.kll_sketch_get_quantile_double("amounts", F.lit(percentile / 100))
        return F.struct(
            F.lit(percentile).alias("percent"), "txns", amount.alias("approx_amount")
        )

    return sketches_df.select(
        "channel_norm", F.inline(F.array(*map(get_quantile, percentiles)))
    )


def estimate_customer_ranks(
    sales: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Rank exact customer totals to within ``relative_error`` times the number of customers."""
    priced_df = totals.completed(sales).filter(F.isnotnull("cents"))
    totals_df = totals.roll_up(priced_df, "customer_id").select("customer_id", "cents")
    ranked_df = with_approximate_rank(
        materialize(totals_df, "customer-totals"), "cents", relative_error
    )
    return ranked_df.select(
        "customer_id", from_cents("cents").alias("total"), "approx_rank"
    )


def find_heavy_hitters(transactions: DataFrame, support: float = 1 / 500) -> DataFrame:
    """Find customers whose share of rows with a non-null ``customer_id`` exceeds ``support``."""
    return frequent_values(transactions, "customer_id", support).toDF(
        "customer_id", "approx_txns"
    )


def approx_tier_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and transactions per tier, by month and overall."""
    return distinct_per_tier(read_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per channel, for evaluating tier thresholds."""
    return amount_quantiles(read_transactions(spark, data_dir))


def approx_customer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's rank by completed sales to within 1%, without a sort."""
    return estimate_customer_ranks(read_sales(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with enough transactions to skew per-customer reports."""
    return find_heavy_hitters(read_transactions(spark, data_dir))
