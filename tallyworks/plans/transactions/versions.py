"""Transaction versioning: identify duplicates, corrections and the latest version."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import flag_members
from tallyworks.operators.records import (
    changed_fields,
    deduplicate_with_counts,
    keep_latest,
)
from tallyworks.plans.transactions.enrichment import enrich
from tallyworks.plans.transactions.scoring import (
    BASE_SCORING,
    COMPLETED,
    FAILED,
    RECORD_COLUMNS,
)
from tallyworks.sinks.workspace import materialize
from tallyworks.sources.tables import read_transactions

# Ties on ingestion time are broken by these columns in ascending order, nulls last.
TIE_BREAK_COLUMNS = ("status", "amount", "customer_id", "transaction_date", "channel")


def latest_versions(transactions: DataFrame, *then_by: str) -> DataFrame:
    """Return the latest row for each transaction. ``then_by`` columns break any remaining ties."""
    return keep_latest(
        transactions, ["transaction_id"], "ingested_at", [*TIE_BREAK_COLUMNS, *then_by]
    )


def compare_revisions(transactions: DataFrame) -> DataFrame:
    """Compare the first and latest versions of each redelivered transaction.

    Redelivered IDs are found from a two-column projection, so only their full records are shuffled.
    One aggregation returns both versions, and partial aggregation reduces hot keys before the shuffle.
    """
    ingested_at = F.col("ingested_at")
    age = F.lit("1970-01-01").cast("timestamp_ntz") - ingested_at
    is_redelivered = (F.min(ingested_at) < F.max(ingested_at)).alias("again")
    id_flags = transactions.groupBy("transaction_id").agg(is_redelivered)
    redelivered_ids = materialize(
        id_flags.filter("again").select("transaction_id"), "redelivered-ids"
    )
    flagged_df = flag_members(
        transactions, redelivered_ids, "transaction_id", "redelivered"
    )
    versions_df = (
        flagged_df.filter("redelivered")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min(_sortable_version(ingested_at)).alias("first"),
            F.min(_sortable_version(age)).alias("latest"),
        )
    )
    changes = changed_fields("first", "latest", RECORD_COLUMNS[1:])
    return versions_df.select(
        "transaction_id",
        "deliveries",
        (F.size(changes) == 0).alias("unchanged"),
        changes.alias("changed_fields"),
        F.col("first.status").alias("first_status"),
        F.col("latest.status").alias("latest_status"),
    )


def find_key_collisions(transactions: DataFrame) -> DataFrame:
    """Find row keys shared by multiple distinct completed transactions."""
    return (
        enrich(transactions)
        .groupBy("row_key")
        .agg(
            F.count_distinct("transaction_id").alias("transactions"),
            F.count("*").alias("row_count"),
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
        )
        .filter(F.col("transactions") > 1)
    )


def backtest_scores(transactions: DataFrame) -> DataFrame:
    """Compute the failure rate of settled transactions by tier and score, using latest versions."""
    settled_df = latest_versions(transactions).filter(
        F.col("status").isin(COMPLETED, FAILED)
    )
    return (
        BASE_SCORING.apply(settled_df)
        .groupBy("tier", "risk_score")
        .agg(
            F.count("*").alias("txns"),
            F.count_if(F.col("status") == FAILED).alias("failed"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("txns"))
    )


def transaction_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transaction records, adding an occurrence count and a stable hash."""
    return deduplicate_with_counts(read_transactions(spark, data_dir), RECORD_COLUMNS)


def transaction_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered transactions, distinguishing corrections from duplicates."""
    return compare_revisions(read_transactions(spark, data_dir))


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report human-readable row keys that do not uniquely identify a transaction."""
    return find_key_collisions(read_transactions(spark, data_dir))


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed failure rate for each tier and rule-based risk score."""
    return backtest_scores(read_transactions(spark, data_dir))


def _sortable_version(sort_key: Column) -> Column:
    """Build a version struct that sorts by ``sort_key``, then by the tie-break columns."""
    fields = [sort_key.alias("lead")]
    for name in TIE_BREAK_COLUMNS:
        fields += [F.isnull(name).alias(f"no_{name}"), F.col(name)]
    return F.struct(*fields)
