"""Streaming reports on the sales feed."""

import posixpath
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.money import SUM_TYPE, from_cents
from tallyworks.operators.windows import running_sum
from tallyworks.plans.sales.days import customer_day_window
from tallyworks.plans.sales.totals import completed, roll_up
from tallyworks.session import run_concurrently
from tallyworks.sinks.keyed import KeyedTable
from tallyworks.sinks.workspace import materialize
from tallyworks.sources.tables import read_table
from tallyworks.streaming.runner import StreamingReport, kept_in_memory, start

SOURCE_TABLE = "customer_sales"
CUSTOMER_DAY_KEYS = ["customer_id", "sale_day"]
# `priced` and `cents` store each total exactly, so later sales can be added incrementally.
DAYS_SCHEMA = (
    "customer_id bigint, sale_day date, txn_count bigint, daily_total double, "
    f"running_total double, priced bigint, cents {SUM_TYPE}"
)
TOTALS_SCHEMA = f"customer_id bigint, txns bigint, priced bigint, cents {SUM_TYPE}"
COUNTS_SCHEMA = "customer_id bigint, is_vip boolean, txns bigint, last_sale_date date"


def days_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the sink for :func:`start_running_totals`, sorted for lookups by day or customer."""
    order = [F.trunc("sale_day", "week"), "customer_id"]
    return KeyedTable(
        spark, posixpath.join(output, "days"), DAYS_SCHEMA, CUSTOMER_DAY_KEYS, order
    )


def totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of lifetime customer totals, which avoids rereading history each batch."""
    return KeyedTable(
        spark, posixpath.join(output, "totals"), TOTALS_SCHEMA, ["customer_id"]
    )


def counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the sink for :func:`start_vip_counts`."""
    return KeyedTable(
        spark, posixpath.join(output, "counts"), COUNTS_SCHEMA, ["customer_id"]
    )


def read_affected_days(
    table: KeyedTable, incoming: DataFrame, before: int
) -> DataFrame:
    """Read stored daily totals for the incoming customers, from the earliest incoming date onward.

    Null dates sort first, so customers with a null-dated sale have their full history read.
    """
    day = F.col("sale_day")
    min_day = F.lit(incoming.agg(F.min(day).cast("string")).first()[0]).cast("date")
    customers = incoming.select("customer_id")
    undated = incoming.filter(day.isNull()).select("customer_id")
    is_older = day.isNull() | min_day.isNull() | (day < min_day)
    return table.read(before, customers, day >= min_day).union(
        table.read(before, undated, is_older)
    )


def update_daily_totals(
    existing: DataFrame, incoming: DataFrame, totals: DataFrame
) -> DataFrame:
    """Merge incoming daily sums and return each customer's updated days and all later days.

    A running total is the updated lifetime total minus the later days, so earlier days are not
    needed. Each customer's window is bounded by the number of calendar days, and the aggregation
    and window functions share a single shuffle.
    """
    old = existing.select(
        *CUSTOMER_DAY_KEYS, "txn_count", "priced", "cents", F.lit(0).alias("arrivals")
    )
    new = incoming.select(*CUSTOMER_DAY_KEYS, "txns", "priced", "cents", F.lit(1))
    # Carry each lifetime total in the row with a null `sale_day`, which sorts first.
    lifetime_totals = totals.select(
        "customer_id", F.struct("priced", "cents").alias("whole")
    )
    combined = old.union(new).unionByName(lifetime_totals, allowMissingColumns=True)
    daily_totals = (
        combined.repartition("customer_id")
        .groupBy(*CUSTOMER_DAY_KEYS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("txn_count", "priced", "cents", "arrivals")
            ],
            *[
                F.sum(f"whole.{name}").alias(f"all_{name}")
                for name in ("priced", "cents")
            ],
        )
    )
    day_window = customer_day_window()
    customer_window = Window.partitionBy("customer_id")

    def accumulate(name: str) -> Column:
        value = F.zeroifnull(name)
        prior_total = F.sum(F.zeroifnull(f"all_{name}") - value).over(customer_window)
        return prior_total + running_sum(value, day_window)

    return daily_totals.withColumns(
        {
            "daily_total": from_cents("cents"),
            "running_total": F.when(
                accumulate("priced") > 0, from_cents(accumulate("cents"))
            ),
            "arrivals": running_sum("arrivals", day_window),
        }
    ).filter(F.col("arrivals") > 0)


def start_running_totals(
    sales: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily and running totals. Earlier days are read only for late-arriving sales."""
    spark = sales.sparkSession
    daily_sink = days_table(spark, output)
    totals_sink = totals_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with kept_in_memory(roll_up(batch_df, *CUSTOMER_DAY_KEYS)) as incoming:
            existing = totals_sink.read(batch_id, incoming.select("customer_id"))
            totals = roll_up(
                existing.unionByName(incoming.drop("sale_day")), "customer_id"
            )
            daily = update_daily_totals(
                read_affected_days(daily_sink, incoming, batch_id), incoming, totals
            )
            updates = {totals_sink: totals, daily_sink: daily}
            run_concurrently(
                spark, lambda sink: sink.upsert(updates[sink], batch_id), updates
            )

    completed_sales = completed(sales).select(
        *CUSTOMER_DAY_KEYS, "txns", "priced", "cents"
    )
    return start(completed_sales, output, write_batch, every=every)


def start_vip_counts(
    sales: DataFrame, output: str, every: str | None = None, *, vips: DataFrame
) -> StreamingQuery:
    """Maintain sales counts per customer, flagging customers in a static VIP list.

    The list is materialized once and joined after aggregation, so hot keys do not skew the join.
    """
    sink = counts_table(sales.sparkSession, output)
    lookup = materialize(
        vips.select("customer_id", F.lit(True).alias("is_vip")).distinct(), "vips"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.upsert(
            batch_df.join(lookup, "customer_id", "left").fillna(False, "is_vip"),
            batch_id,
        )

    counts = sales.groupBy("customer_id").agg(
        F.count("*").alias("txns"), F.max("sale_date").alias("last_sale_date")
    )
    return start(counts, output, write_batch, mode="update", every=every)


def stream_daily_running_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily and running totals per customer, updating them for late-arriving sales."""
    columns = ("customer_id", "amount", "sale_date", "status")
    report = StreamingReport(
        "live_running_totals", SOURCE_TABLE, start_running_totals, days_table, columns
    )
    return report.run(spark, data_dir, output_dir, every).drop("priced", "cents")


def stream_vip_txns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain sales counts per customer, flagging customers in the static VIP list."""
    start_counts = partial(
        start_vip_counts, vips=read_table(spark, data_dir, "vip_customers")
    )
    columns = ("customer_id", "sale_date")
    report = StreamingReport(
        "live_sales_counts", SOURCE_TABLE, start_counts, counts_table, columns
    )
    return report.run(spark, data_dir, output_dir, every)
