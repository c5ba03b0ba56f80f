"""Sales data quality: a validation summary, a daily quality gate and missing customers."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import ingestion_date
from tallyworks.operators.joins import anti_join, flag_members
from tallyworks.operators.validation import validate_nulls
from tallyworks.plans.quality.transactions import MAX_VIOLATION_RATE
from tallyworks.sinks.workspace import output_path
from tallyworks.sinks.writers import write_split, write_table
from tallyworks.sources.tables import read_sales, read_transactions

GATED_COLUMNS = ("customer_id", "amount", "sale_date")
CHECKED_COLUMNS = (*GATED_COLUMNS, "status")
PUBLISHED, HELD = "published", "held"


def load_valid_days(
    sales: DataFrame, output_root: str, tolerance: float = MAX_VIOLATION_RATE
) -> DataFrame:
    """Publish each ingestion day whose null rate is within tolerance; hold other days in full.

    Validation results are first written to ``verdicts``, then used to route rows to
    ``sales/route=published`` or ``sales/route=held``. Return the results with row counts per route.
    """
    dated_sales = sales.withColumn("ingest_day", ingestion_date())
    validated = validate_nulls(
        dated_sales, GATED_COLUMNS, by=["ingest_day"], tolerance=tolerance
    )
    results = write_table(
        validated.select("ingest_day", "verdict.*").drop("error_count"),
        posixpath.join(output_root, "verdicts"),
    )

    flagged = flag_members(
        dated_sales, results.filter("passed"), "ingest_day", "passed"
    )
    route = F.when(F.col("passed"), PUBLISHED).otherwise(HELD).alias("route")
    routed = flagged.select(*sales.columns, route)
    written = write_split(
        routed, posixpath.join(output_root, "sales"), "route", [PUBLISHED, HELD]
    )

    route_counts = written.groupBy(ingestion_date().alias("ingest_day")).agg(
        F.count_if(F.col("route") == PUBLISHED).alias("published_rows"),
        F.count_if(F.col("route") == HELD).alias("held_rows"),
    )
    return results.join(route_counts, "ingest_day", "left")


def find_unknown_customers(transactions: DataFrame, sales: DataFrame) -> DataFrame:
    """Find customers with transactions but no sales. Both join sides have one row per customer."""
    customers = transactions.groupBy("customer_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    return anti_join(customers, sales, "customer_id")


def sales_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validation result for the sales table, listing the columns that contain nulls."""
    return validate_nulls(read_sales(spark, data_dir), CHECKED_COLUMNS).select(
        "verdict.*"
    )


def sales_gated_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = MAX_VIOLATION_RATE,
) -> DataFrame:
    """Load sales and return each ingestion day's validation result and published/held counts."""
    output_root = output_path(spark, output_dir, "gated_sales")
    return load_valid_days(read_sales(spark, data_dir), output_root, tolerance)


def customers_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who appear in transactions but not in sales."""
    return find_unknown_customers(
        read_transactions(spark, data_dir), read_sales(spark, data_dir)
    )
