"""Add derived columns to transactions using narrow transformations (no shuffle)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import parse_date_lenient
from tallyworks.functions.text import (
    UNKNOWN,
    extract_ascii_letters,
    normalize_label,
    row_key,
)
from tallyworks.operators.python_rules import PythonRule, apply_rules
from tallyworks.plans.transactions.scoring import (
    BASE_SCORING,
    COMPLETED,
    RECORD_COLUMNS,
    Scoring,
    completed,
)
from tallyworks.plans.transactions.user_rules import BATCH_RULES, ROW_RULES
from tallyworks.sources.tables import read_transactions

# High-revenue thresholds (exclusive): the default, and the one used by the standard report.
HIGH_REVENUE = 1000.0
REPORTED_HIGH_REVENUE = 1500.0


def base_columns(scoring: Scoring = BASE_SCORING) -> dict[str, Column]:
    """Return the base rule expressions for the four derived columns."""
    return {
        "tier": scoring.tier(),
        "risk_score": scoring.risk_score(),
        "channel_norm": extract_ascii_letters("channel"),
        "row_key": row_key("customer_id", "transaction_date", "channel"),
    }


def enrich(transactions: DataFrame, scoring: Scoring = BASE_SCORING) -> DataFrame:
    """Return completed transactions with the base columns. Supports streaming DataFrames."""
    return (
        completed(transactions)
        .select(*RECORD_COLUMNS)
        .withColumns(base_columns(scoring))
    )


def enrich_with_rules(
    transactions: DataFrame, rules: Sequence[PythonRule]
) -> DataFrame:
    """Return completed transactions with one derived column per Python rule."""
    return apply_rules(completed(transactions).select(*RECORD_COLUMNS), rules)


def enrich_without_nulls(transactions: DataFrame) -> DataFrame:
    """Reproduce the default row rules exactly, using built-in functions instead of Python UDFs."""
    return enrich(transactions, Scoring(nan_as_null=True)).withColumns(
        {
            "channel_norm": F.coalesce(
                extract_ascii_letters(F.upper("channel")), F.lit(UNKNOWN)
            ),
            "row_key": row_key(
                "customer_id", "transaction_date", "channel", placeholders=True
            ),
        }
    )


def with_revenue_flag(
    transactions: DataFrame, threshold: float = HIGH_REVENUE
) -> DataFrame:
    """Add a non-null ``high_revenue`` flag, true if the amount exceeds ``threshold`` or is NaN."""
    return transactions.withColumn(
        "high_revenue", (F.col("amount") > threshold).eqNullSafe(True)
    )


def with_clean_status(transactions: DataFrame) -> DataFrame:
    """Add ``status_clean``, the trimmed and uppercased status."""
    return transactions.withColumn("status_clean", normalize_label("status"))


def flag_revenue(
    transactions: DataFrame, threshold: float = REPORTED_HIGH_REVENUE
) -> DataFrame:
    """Add the high-revenue flag and keep records whose normalized status is completed."""
    records = transactions.select(*RECORD_COLUMNS)
    flagged = with_clean_status(with_revenue_flag(records, threshold))
    return flagged.filter(F.col("status_clean") == COMPLETED.upper())


def repair_dates(transactions: DataFrame) -> DataFrame:
    """Parse and zero-pad each date string, labeling it valid, repaired or invalid."""
    padded_date = F.col("txn_day").cast("string")
    outcome = (
        F.when(padded_date.isNull(), "invalid")
        .when(padded_date == F.col("transaction_date"), "valid")
        .otherwise("repaired")
    )
    return transactions.withColumn(
        "txn_day", parse_date_lenient("transaction_date")
    ).select(
        "transaction_id",
        "transaction_date",
        padded_date.alias("padded_date"),
        "txn_day",
        outcome.alias("outcome"),
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich completed transactions with tier, risk score, normalized channel and row key."""
    return enrich(read_transactions(spark, data_dir))


def enrich_by_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich completed transactions using row-at-a-time Python rules."""
    return enrich_with_rules(read_transactions(spark, data_dir), ROW_RULES)


def enrich_by_batch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich completed transactions using vectorized Python batch rules."""
    return enrich_with_rules(read_transactions(spark, data_dir), BATCH_RULES)


def enrich_with_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same output as the row rules without the Python UDF overhead."""
    return enrich_without_nulls(read_transactions(spark, data_dir))


def flag_high_revenue(
    spark: SparkSession, data_dir: str, threshold: float = REPORTED_HIGH_REVENUE
) -> DataFrame:
    """Return completed transactions with a high-revenue flag, ignoring status case and padding."""
    return flag_revenue(read_transactions(spark, data_dir), threshold)


def transaction_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and zero-pad each transaction's date string where it is unambiguous."""
    return repair_dates(read_transactions(spark, data_dir))
