"""Daily sales reports.

``measures`` holds completed sales at any grain that includes customer and day (see
:mod:`tallyworks.plans.sales.totals`). Window functions run after aggregation, so each window
partition is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.draws import DEFAULT_SEED
from tallyworks.functions.money import from_cents, percent_change
from tallyworks.operators.sampling import sample_per_group
from tallyworks.operators.windows import running_sum, top_n_per_group
from tallyworks.plans.sales.totals import completed, roll_up
from tallyworks.sources.tables import read_sales


def customer_day_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by sale day, nulls first."""
    return Window.partitionBy("customer_id").orderBy("sale_day")


def get_top_days(measures: DataFrame, n: int = 5) -> DataFrame:
    """Return each customer's top ``n`` days by total, with the change from the previous active day.

    The lag is computed before the top-N filter, which may drop the previous day. A single range
    repartition by customer serves both windows and the final sort.
    """
    daily_totals = (
        roll_up(measures, "customer_id", "sale_day")
        .repartitionByRange("customer_id")
        .withColumn("previous", F.lag("cents").over(customer_day_window()))
    )
    top_days = top_n_per_group(
        daily_totals, ["customer_id"], [F.desc("cents"), "sale_day"], n
    )
    return top_days.orderBy("customer_id", "place").select(
        "customer_id",
        "sale_day",
        from_cents("cents").alias("daily_total"),
        from_cents("previous").alias("prev_day_total"),
        percent_change("cents", "previous").alias("pct_change"),
    )


def compare_adjacent_days(measures: DataFrame) -> DataFrame:
    """Return each customer's daily totals with those of the previous and next active days."""
    window = customer_day_window()
    return roll_up(measures, "customer_id", "sale_day").select(
        "customer_id",
        "sale_day",
        F.col("txns").alias("txn_count"),
        from_cents("cents").alias("daily_total"),
        from_cents(F.lag("cents").over(window)).alias("prev_day_total"),
        from_cents(F.lead("cents").over(window)).alias("next_day_total"),
        F.datediff(F.lead("sale_day").over(window), "sale_day").alias("days_to_next"),
    )


def build_sales_calendar(measures: DataFrame) -> DataFrame:
    """Return totals, percent change and running total for every day from first sale to last.

    Date gaps are zero-filled by exploding each active day over the gap that follows it, so the
    sales are scanned only once. The windows process one row per calendar day.
    """
    dated_sales = measures.filter(F.isnotnull("sale_day"))
    daily_totals = dated_sales.groupBy("sale_day").agg(
        F.sum("txns").alias("txns"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("cents").alias("cents"),
    )
    window = Window.orderBy("sale_day")
    gap_days = F.zeroifnull(F.datediff(F.lead("sale_day").over(window), "sale_day") - 1)
    is_active = F.col("offset") == 0
    calendar = (
        daily_totals.withColumn("quiet_days", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            F.date_add("sale_day", "offset").alias("sale_day"),
            *[
                F.zeroifnull(F.when(is_active, F.col(name))).alias(name)
                for name in ("txns", "customers", "cents")
            ],
        )
    )
    return calendar.select(
        "sale_day",
        F.col("txns").alias("txn_count"),
        "customers",
        from_cents("cents").alias("daily_total"),
        percent_change("cents", F.lag("cents").over(window)).alias("pct_change"),
        from_cents(running_sum("cents", window)).alias("running_total"),
    )


def sample_daily_customers(
    sales: DataFrame, size_range: tuple[int, int] = (2, 5), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible, uniform random sample of each day's customers."""
    valid_sales = sales.filter(F.isnotnull("sale_date") & F.isnotnull("customer_id"))
    buyers = valid_sales.groupBy("sale_date", "customer_id").agg(
        F.count("*").alias("txns")
    )
    # Referencing txns keeps both `buyers` subplans identical, so Spark reuses the scan and shuffle.
    counts = buyers.groupBy("sale_date").agg(
        F.count_if(F.col("txns") > 0).alias("day_customers")
    )
    return sample_per_group(buyers, "sale_date", "customer_id", size_range, seed).join(
        counts, "sale_date"
    )


def top_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five sales days with the change from the previous active day."""
    return get_top_days(completed(read_sales(spark, data_dir)))


def daily_sales_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily totals with those of the previous and next active days."""
    return compare_adjacent_days(completed(read_sales(spark, data_dir)))


def calendar_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily totals of completed sales, with percent change and running total."""
    return build_sales_calendar(completed(read_sales(spark, data_dir)))


def daily_customer_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of two to five customers per sales day."""
    return sample_daily_customers(read_sales(spark, data_dir), seed=seed)
