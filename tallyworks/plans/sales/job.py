"""Write the six sales reports and compute control totals for reconciliation."""

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.money import SUM_TYPE, from_cents
from tallyworks.plans.inspection import log_input
from tallyworks.plans.sales import customers, days, running, vip
from tallyworks.plans.sales.totals import is_completed, roll_up, with_measures
from tallyworks.session import run_concurrently
from tallyworks.sinks.workspace import materialize, output_path
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import register_views

SEPARATE, SHARED = "separate", "shared"
# Maps each report to the column summed for its reconciliation control total.
REPORTS = {
    "top_sales_days": "daily_total",
    "running_total_first20": "running_total",
    "customer_total_ranks": "total",
    "active_customers": "avg_amount",
    "vip_customer_txns": "txns",
    "non_vip_customer_txns": "txns",
}


def sales_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scans: str = SEPARATE,
) -> DataFrame:
    """Write the six sales reports and return the counts and control total of each.

    Each report overwrites ``sales_reports/<report>``. Both inputs stay registered as SQL views for
    ad hoc queries. With ``scans="shared"``, five reports read one materialized aggregate and the
    sales are scanned twice instead of six times. This helps when reads are slow or metered, or
    when customers make many purchases per day.
    """
    if scans not in (SEPARATE, SHARED):
        raise ValueError(f"scans must be {SEPARATE} or {SHARED}, not {scans!r}")
    output_root = output_path(spark, output_dir, "sales_reports")
    sales, vips = register_views(spark, data_dir, ["customer_sales", "vip_customers"])
    log_input("customer_sales", sales)

    measures = with_measures(sales).withColumn("completed", is_completed())
    if scans == SHARED:
        # Non-completed sales are only counted per customer, so they do not need a daily grain.
        day = F.when(F.col("completed"), F.col("sale_day")).alias("sale_day")
        measures = materialize(
            roll_up(measures, "customer_id", day, "completed"), "daily-sales"
        )
    completed = measures.filter("completed")
    report_builders = {
        "top_sales_days": lambda: days.get_top_days(completed),
        "running_total_first20": lambda: running.first_running_totals(sales),
        "customer_total_ranks": lambda: customers.rank_customers(completed),
        "active_customers": lambda: customers.list_active_customers(completed),
        "vip_customer_txns": lambda: vip.count_vip_sales(measures, vips),
        "non_vip_customer_txns": lambda: vip.count_non_vip_sales(measures, vips),
    }

    def write_report(name: str) -> DataFrame:
        written = write_table(
            report_builders[name](), posixpath.join(output_root, name)
        )
        return _compute_control_totals(name, written, REPORTS[name])

    return reduce(DataFrame.union, run_concurrently(spark, write_report, REPORTS))


def _compute_control_totals(
    name: str, report: DataFrame, control_column: str
) -> DataFrame:
    cents = F.rint(F.col(control_column) * 100).cast(SUM_TYPE)
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        from_cents(F.zeroifnull(F.sum(cents))).alias("control_total"),
    )
