"""Detect flows scheduled too infrequently to meet downstream data product SLAs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.schedules import max_hours_between_runs
from tallyworks.operators.joins import attach, detect_hot_keys, salted_join
from tallyworks.operators.records import fill_defaults
from tallyworks.plans.catalog.flows import FLOW_DEFAULTS
from tallyworks.plans.lineage.analysis import (
    PRODUCTION,
    propagate_slas,
    build_lineage_edges,
)
from tallyworks.sinks.workspace import materialize
from tallyworks.sources.tables import read_table


def find_slow_flows(
    flows: DataFrame, products: DataFrame, environment: str = PRODUCTION
) -> DataFrame:
    """Return distinct flows whose schedule does not guarantee their target's inherited SLA.

    ``finding`` is ``too_slow``, or ``unknown_schedule`` if the run interval cannot be determined.
    """
    slas = propagate_slas(build_lineage_edges(flows, environment), products).select(
        F.col("table_name").alias("target"),
        F.col("inherited_sla_hours").alias("sla_hours"),
    )
    env_flows = fill_defaults(
        flows.filter(F.col("environment") == environment), FLOW_DEFAULTS
    )
    unique_flows = env_flows.select("name", "source", "target", "schedule").distinct()
    with_sla = salted_join(
        unique_flows, slas.dropna(), "target", detect_hot_keys(env_flows, "target")
    )
    schedules = env_flows.select("schedule").distinct()
    intervals = materialize(
        schedules.withColumn("wait_hours", max_hours_between_runs("schedule")), "waits"
    )

    wait_hours = F.col("wait_hours")
    finding = F.when(wait_hours.isNull(), "unknown_schedule").otherwise("too_slow")
    return (
        attach(with_sla, intervals, "schedule")
        .filter(F.coalesce(wait_hours > F.col("sla_hours"), F.lit(True)))
        .select(
            *unique_flows.columns, wait_hours, "sla_hours", finding.alias("finding")
        )
    )


def lineage_slow_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production flows that are not scheduled often enough to meet a downstream SLA."""
    flows = read_table(spark, data_dir, "flow_definitions")
    return find_slow_flows(flows, read_table(spark, data_dir, "data_products"))
