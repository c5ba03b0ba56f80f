"""Rankings and trends of completed transactions with a finite amount."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_year_month, parse_date_strict
from tallyworks.functions.money import (
    from_cents,
    is_finite,
    percent_change,
    sum_cents,
    to_cents,
)
from tallyworks.functions.text import extract_ascii_letters
from tallyworks.operators.projection import with_column_once
from tallyworks.operators.windows import running_sum, top_n_per_group, with_ranks
from tallyworks.plans.transactions.scoring import completed
from tallyworks.sources.tables import read_transactions


def filter_revenue_transactions(transactions: DataFrame) -> DataFrame:
    """Filter to completed transactions with a finite amount."""
    return completed(transactions).filter(is_finite("amount"))


def largest_per_customer(transactions: DataFrame, n: int = 5) -> DataFrame:
    """Return each customer's top ``n`` transactions by amount, breaking ties by lowest ID."""
    sort_order = [F.desc("amount"), "transaction_id"]
    top_transactions = top_n_per_group(
        filter_revenue_transactions(transactions), ["customer_id"], sort_order, n
    )
    return top_transactions.select("customer_id", "place", "transaction_id", "amount")


def rank_by_amount(transactions: DataFrame) -> DataFrame:
    """Compute each transaction's exact row number, rank and dense rank by descending amount."""
    ranked = with_ranks(
        filter_revenue_transactions(transactions), "amount", ties=["transaction_id"]
    )
    return ranked.select("row_num", "transaction_id", "amount", "rank", "dense_rank")


def channel_trend(transactions: DataFrame) -> DataFrame:
    """Compute monthly revenue per normalized channel, with percent change and running total.

    Rows are pre-aggregated by raw date and channel, so the strings are parsed and normalized once
    per distinct combination rather than once per row.
    """
    grouped = filter_revenue_transactions(transactions).groupBy(
        "channel", "transaction_date"
    )
    monthly_totals = (
        grouped.agg(
            F.count("*").alias("txns"), sum_cents(to_cents("amount")).alias("cents")
        )
        .transform(
            with_column_once,
            "month",
            format_year_month(parse_date_strict("transaction_date")),
        )
        .filter(F.isnotnull("month"))
        .groupBy(extract_ascii_letters("channel").alias("channel_norm"), "month")
        .agg(F.sum("txns").alias("txns"), F.sum("cents").alias("cents"))
    )
    channel_window = Window.partitionBy("channel_norm").orderBy("month")
    return monthly_totals.select(
        "channel_norm",
        "month",
        "txns",
        from_cents("cents").alias("revenue"),
        percent_change("cents", F.lag("cents").over(channel_window)).alias(
            "pct_change"
        ),
        from_cents(running_sum("cents", channel_window)).alias("running_revenue"),
    )


def top_transactions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five largest completed transactions."""
    return largest_per_customer(read_transactions(spark, data_dir))


def transaction_amount_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank completed transactions globally by amount."""
    return rank_by_amount(read_transactions(spark, data_dir, row_ids=True))


def monthly_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from completed transactions by normalized channel and month."""
    return channel_trend(read_transactions(spark, data_dir))
