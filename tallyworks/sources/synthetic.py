"""Seeded synthetic tables of any size, generated on the executors.

Every value is derived from a hash of the row ID and the seed, so the same seed produces the same
table regardless of partitioning, and a retried task regenerates identical rows.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_date_parts
from tallyworks.functions.draws import DEFAULT_SEED, random_choice, random_integer
from tallyworks.operators.sampling import sample_per_group

# Value ranges for the synthetic data. Repeating a value increases its sampling weight.
FIRST_DAY = datetime.date(2026, 1, 1)
SALE_AMOUNTS = (10, 500)
SALE_STATUSES = ("COMPLETED", "COMPLETED", "COMPLETED", "PENDING", "FAILED")
TRANSACTION_AMOUNTS = (1, 5000)
TRANSACTION_STATUSES = ("completed", "pending", "failed")
CHANNELS = ("retail", "wholesale", "online", "partner")


def generate_sales(
    spark: SparkSession,
    days: int = 30,
    customers: int = 9,
    buyers_per_day: tuple[int, int] = (2, 5),
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``customer_sales`` by sampling a few customers per day, with one sale each."""
    row_id = F.col("id")
    candidates = spark.range(0, days * customers, numPartitions=partitions).select(
        row_id.alias("sale_id"),
        (row_id % customers + 1).alias("customer_id"),
        F.date_add(F.lit(FIRST_DAY), (row_id / customers).cast("int")).alias(
            "sale_date"
        ),
    )
    return sample_per_group(
        candidates, "sale_date", "customer_id", buyers_per_day, seed
    ).select(
        "sale_id",
        "customer_id",
        random_integer("sale_id", *SALE_AMOUNTS, seed, "amount")
        .cast("double")
        .alias("amount"),
        "sale_date",
        random_choice("sale_id", SALE_STATUSES, seed, "status").alias("status"),
        F.col("sale_date").cast("timestamp_ntz").alias("ingested_at"),
    )


def generate_transactions(
    spark: SparkSession,
    rows: int = 2_000_000,
    customers: int = 1000,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``raw_transactions``, sampling customers, amounts, dates and channels uniformly."""
    date_str = format_date_parts(
        F.lit(FIRST_DAY.year),
        random_integer("id", 1, 12, seed, "month"),
        random_integer("id", 1, 28, seed, "day"),
    )
    return spark.range(0, rows, numPartitions=partitions).select(
        F.col("id").alias("transaction_id"),
        random_integer("id", 1, customers, seed, "customer").alias("customer_id"),
        random_integer("id", *TRANSACTION_AMOUNTS, seed, "amount")
        .cast("double")
        .alias("amount"),
        random_choice("id", TRANSACTION_STATUSES, seed, "status").alias("status"),
        date_str.alias("transaction_date"),
        random_choice("id", CHANNELS, seed, "channel").alias("channel"),
        date_str.cast("timestamp_ntz").alias("ingested_at"),
    )
