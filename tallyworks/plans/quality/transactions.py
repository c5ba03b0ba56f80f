"""Table-level and row-level data quality checks for the transaction feed."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import parse_date_strict
from tallyworks.functions.money import is_finite
from tallyworks.operators import quality
from tallyworks.operators.validation import check_rows, required
from tallyworks.plans.transactions.scoring import RECORD_COLUMNS, STATUSES
from tallyworks.sinks.workspace import output_path
from tallyworks.sinks.writers import write_with_quarantine
from tallyworks.sources.tables import read_sales, read_transactions

MAX_VIOLATION_RATE = 0.05


def null_rules() -> list[quality.QualityRule]:
    """Return rules that limit the null rates of ``amount`` and ``customer_id``."""
    return [
        quality.max_row_fraction(
            "amount_null_ratio", F.isnull("amount"), MAX_VIOLATION_RATE
        ),
        quality.max_row_fraction(
            "customer_null_ratio", F.isnull("customer_id"), MAX_VIOLATION_RATE
        ),
    ]


def daily_rules() -> list[quality.QualityRule]:
    """Return the quality rules applied to each ingestion day."""
    is_unknown = quality.is_null_or_not_in("status", STATUSES)
    return [
        *null_rules(),
        quality.max_row_fraction(
            "unknown_status_ratio", is_unknown, MAX_VIOLATION_RATE
        ),
    ]


def table_rules(
    known_customers: DataFrame, thresholds: Mapping[str, float] | None = None
) -> list[quality.QualityRule]:
    """Return the table-level rules. ``thresholds`` overrides their defaults by rule name."""
    rules = [
        *null_rules(),
        quality.max_duplicate_keys("duplicate_ids", "transaction_id"),
        quality.max_row_count(
            "unknown_status", quality.is_null_or_not_in("status", STATUSES)
        ),
        quality.orphans("orphan_rows", "customer_id", known_customers),
        quality.max_value("amount_max", "amount", 5000),
        quality.min_value("amount_min", "amount", 1),
        quality.min_row_count("row_count"),
    ]
    overrides = dict(thresholds or {})
    rules = [
        replace(rule, threshold=overrides.pop(rule.name, rule.threshold))
        for rule in rules
    ]
    if overrides:
        raise ValueError(f"thresholds given for unknown rules: {sorted(overrides)}")
    return rules


def check_values(transactions: DataFrame) -> DataFrame:
    """Validate each row, adding ``accepted`` and ``errors``. Values are not trimmed or repaired."""
    violations = {
        **required("customer_id", "amount"),
        "amount invalid": ~is_finite("amount") | (F.col("amount") <= 0),
        "status invalid": quality.is_null_or_not_in("status", STATUSES),
        "transaction_date invalid": parse_date_strict("transaction_date").isNull(),
        "channel required": F.isnull("channel") | (F.col("channel") == ""),
    }
    return check_rows(transactions, violations)


def transaction_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value, threshold and result of eight quality rules over all transactions."""
    rules = table_rules(read_sales(spark, data_dir))
    return quality.check_table(read_transactions(spark, data_dir), rules)


def transaction_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write transactions to accepted and quarantine tables, then read all rows back."""
    validated = check_values(read_transactions(spark, data_dir))
    written = write_with_quarantine(
        validated, output_path(spark, output_dir, "checked_transactions")
    )
    return written.select(*RECORD_COLUMNS, "accepted", "errors")
