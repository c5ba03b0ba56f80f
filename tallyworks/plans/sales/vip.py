"""Sales reports by VIP membership. Nulls and duplicates in the VIP list do not affect results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.money import from_cents
from tallyworks.operators.joins import anti_join, flag_members, semi_join
from tallyworks.operators.windows import with_ranks
from tallyworks.plans.sales.customers import filter_active_customers
from tallyworks.plans.sales.totals import completed, roll_up, with_measures
from tallyworks.sinks.workspace import materialize, output_path
from tallyworks.sinks.writers import write_split
from tallyworks.sources.tables import read_sales, read_table


def count_vip_sales(sales_measures: DataFrame, vips: DataFrame) -> DataFrame:
    """Count sales per VIP customer, aggregating before the join to avoid key skew."""
    return semi_join(_sales_counts(sales_measures), vips, "customer_id")


def count_non_vip_sales(sales_measures: DataFrame, vips: DataFrame) -> DataFrame:
    """Count sales per non-VIP customer. Sales with a null ``customer_id`` form one group."""
    return anti_join(_sales_counts(sales_measures), vips, "customer_id")


def rank_vip_candidates(sales_measures: DataFrame, vips: DataFrame) -> DataFrame:
    """Rank active non-VIP customers by total spend."""
    totals = roll_up(sales_measures.filter(F.isnotnull("customer_id")), "customer_id")
    candidates = materialize(
        anti_join(filter_active_customers(totals), vips, "customer_id"),
        "vip-candidates",
    )
    return with_ranks(candidates, "cents", ties=["customer_id"]).select(
        "customer_id",
        F.col("txns").alias("total_txns"),
        from_cents("cents").alias("total"),
        "avg_amount",
        "rank",
    )


def split_by_segment(sales: DataFrame, vips: DataFrame, path: str) -> DataFrame:
    """Store the sales as the tables ``segment=vip`` and ``segment=regular``; return both."""
    flagged = flag_members(sales, vips, "customer_id", "is_vip")
    segment = F.when(F.col("is_vip"), "vip").otherwise("regular")
    segmented = flagged.withColumn("segment", segment).drop("is_vip")
    return write_split(segmented, path, "segment", ["vip", "regular"])


def vip_customer_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales of any status for each VIP customer."""
    vips = read_table(spark, data_dir, "vip_customers")
    return count_vip_sales(with_measures(read_sales(spark, data_dir)), vips)


def non_vip_customer_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales of any status for each non-VIP customer."""
    vips = read_table(spark, data_dir, "vip_customers")
    return count_non_vip_sales(with_measures(read_sales(spark, data_dir)), vips)


def vip_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active, high-spending customers who are not yet VIPs."""
    vips = read_table(spark, data_dir, "vip_customers")
    return rank_vip_candidates(completed(read_sales(spark, data_dir)), vips)


def vip_sales_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sales partitioned into VIP and regular segments, then read them back."""
    vips = read_table(spark, data_dir, "vip_customers")
    path = output_path(spark, output_dir, "sales_segments")
    return split_by_segment(read_sales(spark, data_dir), vips, path)


def _sales_counts(sales_measures: DataFrame) -> DataFrame:
    return roll_up(sales_measures, "customer_id").select("customer_id", "txns")
