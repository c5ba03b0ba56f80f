"""Check feed freshness against contract SLAs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import parse_date_strict
from tallyworks.operators.joins import attach
from tallyworks.plans.contracts.validation import valid_contracts
from tallyworks.sinks.workspace import materialize
from tallyworks.sources.tables import read_table


def count_delays(
    feed: DataFrame, event_log: DataFrame, key: str, event_day: Column
) -> DataFrame:
    """Count feed ``rows`` by ``hours``, the largest whole number of hours their delay exceeds.

    Ingestion delay is measured from the event's earliest timestamp in ``event_log``, falling back
    to the end of ``event_day``. Rows with neither are excluded. A row that arrives exactly on a
    deadline is on time.
    """
    times_df = materialize(
        event_log.groupBy(key).agg(F.min("occurred_at").alias("logged")), "times"
    )
    event_time = F.coalesce("logged", F.date_add("event_day", 1).cast("timestamp_ntz"))
    adjusted_delay = (
        F.col("ingested_at") - event_time - F.expr("INTERVAL 1 MICROSECOND")
    )
    hours = F.floor(adjusted_delay.cast("bigint") / 3600).alias("hours")
    projected_df = feed.select(key, "ingested_at", event_day.alias("event_day"))
    delays_df = (
        attach(projected_df, times_df, key)
        .groupBy(hours)
        .agg(F.count("*").alias("rows"))
    )
    return delays_df.filter(F.isnotnull("hours"))


def measure_lateness(
    contracts: DataFrame, delays: Mapping[str, DataFrame]
) -> DataFrame:
    """Count late rows for each feed and each SLA in its valid contracts.

    SLA thresholds are unioned with the delay histograms, so a single running sum evaluates all of
    them. This avoids joining contracts to individual feed rows.
    """
    slas_df = (
        valid_contracts(contracts)
        .filter(F.col("name").isin(*delays))
        .select("name", F.col("sla_hours").alias("hours"), F.lit(None).alias("rows"))
    )
    delay_dfs = [df.select(F.lit(name), "hours", "rows") for name, df in delays.items()]
    histogram_df = (
        reduce(DataFrame.union, delay_dfs, slas_df)
        .groupBy("name", "hours")
        .agg(
            F.count_if(F.isnull("rows")).alias("contracts"),
            F.zeroifnull(F.sum("rows")).alias("rows"),
        )
    )
    window = Window.partitionBy("name")
    total = F.sum("rows").over(window)
    late = F.sum("rows").over(window.orderBy(F.desc("hours")))
    return histogram_df.select(
        "name",
        F.col("hours").alias("sla_hours"),
        "contracts",
        total.alias("dated_rows"),
        late.alias("late_rows"),
        F.try_divide(late, total).alias("late_share"),
    ).filter(F.col("contracts") > 0)


def contract_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving rows in the transaction and sales feeds for each contract SLA."""
    transaction_day = parse_date_strict("transaction_date")
    feeds = {
        "raw_transactions": ("transaction_times", "transaction_id", transaction_day),
        "customer_sales": ("sale_times", "sale_id", F.col("sale_date")),
    }
    delays = {
        name: count_delays(
            read_table(spark, data_dir, name), read_table(spark, data_dir, log), *args
        )
        for name, (log, *args) in feeds.items()
    }
    return measure_lateness(read_table(spark, data_dir, "data_contracts"), delays)
