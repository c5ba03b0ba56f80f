"""Validate typed contracts and check tables against the valid ones."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import matching_labels
from tallyworks.operators.validation import check_rows, required
from tallyworks.sinks.workspace import output_path
from tallyworks.sinks.writers import write_with_quarantine
from tallyworks.sources.tables import read_table

SLA_NOT_POSITIVE = "sla_hours must be above 0"
FEEDS = ("raw_transactions", "customer_sales")


def check_contracts(contracts: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``errors``, requiring all four fields and a positive SLA."""
    violations = {
        **required("name", "owner", "sla_hours"),
        SLA_NOT_POSITIVE: F.col("sla_hours") <= 0,
        **required("columns"),
    }
    return check_rows(contracts, violations)


def valid_contracts(contracts: DataFrame) -> DataFrame:
    """Return the contracts that pass validation, with their original schema."""
    return check_contracts(contracts).filter("accepted").select(*contracts.columns)


def enforce_contracts(
    contracts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Check each of ``tables`` against every valid contract with a matching name.

    A declared column that is missing or contains nulls is an error; undeclared columns are
    reported but do not fail the check. Each table is scanned once, regardless of how many
    contracts it has, and its single-row profile is broadcast for the join.
    """
    profiles_df = reduce(
        DataFrame.union, [_profile_table(name, df) for name, df in tables.items()]
    )

    def format_error(column: Column) -> Column:
        reason = F.when(F.array_contains("present", column), "nulls in ").otherwise(
            "missing "
        )
        return F.concat(reason, column)

    invalid_cols = F.array_except(F.array_compact("columns"), "filled")
    return (
        valid_contracts(contracts)
        .filter(F.col("name").isin(*tables))
        .join(F.broadcast(profiles_df), "name")
        .withColumn("errors", F.transform(F.sort_array(invalid_cols), format_error))
        .select(
            "name",
            "owner",
            "columns",
            (F.size("errors") == 0).alias("passed"),
            "errors",
            F.array_except("present", "columns").alias("undeclared"),
            "row_count",
        )
    )


def contract_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write contracts to accepted and quarantine tables, then read them back with their errors."""
    validated_df = check_contracts(read_table(spark, data_dir, "data_contracts"))
    return write_with_quarantine(
        validated_df, output_path(spark, output_dir, "checked_contracts")
    )


def contract_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the transaction and sales feeds against each of their valid contracts."""
    feeds = {name: read_table(spark, data_dir, name) for name in FEEDS}
    return enforce_contracts(read_table(spark, data_dir, "data_contracts"), feeds)


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    """Return a single-row profile of the table's columns, null-free columns and row count."""
    row_count = F.count("*")
    return df.agg(
        F.lit(name).alias("name"),
        F.lit(sorted(df.columns)).alias("present"),
        matching_labels(
            {column: F.count(column) == row_count for column in df.columns}
        ).alias("filled"),
        row_count.alias("row_count"),
    )
