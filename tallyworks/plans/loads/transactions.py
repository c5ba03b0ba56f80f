"""Transaction loads: balanced writes, incremental monthly loads and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_year_month
from tallyworks.operators.distinct import count_distinct_by_group
from tallyworks.plans.transactions.versions import latest_versions
from tallyworks.sinks.balanced import (
    DEFAULT_ROWS_PER_FILE,
    describe_layout,
    write_balanced,
)
from tallyworks.sinks.keyed import KeyedTable
from tallyworks.sinks.resumable import ResumableLoad
from tallyworks.sinks.workspace import output_path
from tallyworks.sources.tables import SCHEMAS, read_transactions


def write_monthly(
    transactions: DataFrame, target: str, max_rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Write balanced files partitioned by ingestion month and return partition statistics."""
    monthly = transactions.withColumn("month", format_year_month("ingested_at"))
    written = write_balanced(monthly, target, "month", max_rows_per_file)
    id_counts = count_distinct_by_group(
        written, "transaction_id", "transactions", by=["month"]
    )
    stats = describe_layout(written, "month").join(id_counts, "month")
    return stats.select(
        "month", "row_count", "transactions", "files", "largest_file_rows"
    )


def build_monthly_load(transactions: DataFrame, target: str) -> ResumableLoad:
    """Build a resumable load that appends transactions one ingestion month at a time."""
    return ResumableLoad(transactions, "ingested_at", target)


def current_versions_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the keyed table that holds each transaction's current version."""
    return KeyedTable(spark, target, SCHEMAS["raw_transactions"], ["transaction_id"])


def upsert_transactions(table: KeyedTable, incoming: DataFrame) -> None:
    """Upsert incoming rows that are new or newer than the existing version.

    An existing row takes precedence over an identical incoming row, so a replay writes no rows.
    """
    existing = table.read_versions(matching=incoming.select("transaction_id"))
    candidates = incoming.withColumn("delivered", F.lit(True)).unionByName(
        existing.withColumn("delivered", F.lit(False))
    )
    table.upsert(
        latest_versions(candidates, "delivered").filter("delivered").drop("delivered")
    )


def transactions_balanced_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Write transactions to monthly partitions of balanced files and summarize each partition."""
    target = output_path(spark, output_dir, "balanced_transactions")
    transactions = read_transactions(spark, data_dir, row_ids=True)
    return write_monthly(transactions, target, max_rows_per_file)


def load_transaction_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally append to ``monthly_transactions``, resuming any interrupted load."""
    target = output_path(spark, output_dir, "monthly_transactions")
    load = build_monthly_load(read_transactions(spark, data_dir), target)
    load.run()
    return load.read()


def merge_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently upsert the transactions in ``data_dir`` into ``current_transactions``."""
    table = current_versions_table(
        spark, output_path(spark, output_dir, "current_transactions")
    )
    upsert_transactions(table, read_transactions(spark, data_dir))
    return table.read()
