"""Medallion pipeline from raw transactions to validated silver and monthly revenue gold tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import parse_date_strict
from tallyworks.functions.money import from_cents, is_finite, sum_cents, to_cents
from tallyworks.functions.text import extract_ascii_letters, normalize_label
from tallyworks.operators.validation import check_rows, required
from tallyworks.plans.transactions.scoring import BASE_SCORING, COMPLETED
from tallyworks.plans.transactions.versions import latest_versions
from tallyworks.sinks.workspace import output_path
from tallyworks.sinks.writers import write_split, write_table
from tallyworks.sources.tables import read_transactions

SILVER, QUARANTINE = "silver", "quarantine"


def assign_layers(transactions: DataFrame) -> DataFrame:
    """Validate each transaction's latest version, adding its ``errors`` and target ``layer``."""
    violations = {
        **required("customer_id", "amount"),
        "amount not finite": ~is_finite("amount"),
        "transaction_date invalid": parse_date_strict("transaction_date").isNull(),
    }
    validated = check_rows(latest_versions(transactions), violations)
    layer = F.when(F.col("accepted"), SILVER).otherwise(QUARANTINE)
    return validated.withColumn("layer", layer).drop("accepted")


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate completed revenue, transactions and customers by month, tier and channel.

    Channels are normalized before grouping.
    """
    return (
        silver.filter(normalize_label("status") == COMPLETED.upper())
        .groupBy(
            F.substring("transaction_date", 1, len("yyyy-MM")).alias("month"),
            BASE_SCORING.tier().alias("tier"),
            extract_ascii_letters("channel").alias("channel_norm"),
        )
        .agg(
            F.count("*").alias("txns"),
            F.count_distinct("customer_id").alias("customers"),
            from_cents(sum_cents(to_cents("amount"))).alias("revenue"),
        )
    )


def transactions_raw_to_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a validated silver table, then aggregate it into monthly revenue by tier and channel.

    Writes ``refined/layer=silver``, ``refined/layer=quarantine`` and ``gold`` under
    ``transaction_layers``. Each step overwrites its output, so an interrupted run is safe to retry.
    """
    path = output_path(spark, output_dir, "transaction_layers")
    refined = assign_layers(read_transactions(spark, data_dir))
    refined_table = write_split(
        refined, posixpath.join(path, "refined"), "layer", [SILVER, QUARANTINE]
    )
    gold = monthly_revenue(refined_table.filter(F.col("layer") == SILVER))
    return write_table(gold, posixpath.join(path, "gold"))
