"""Apply defaults to flow definitions and compare them across environments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.records import compare_sides, fill_defaults
from tallyworks.sources.tables import read_table

# Defaults for unset flow fields, and the catalog used to qualify target tables.
FLOW_DEFAULTS = {"schedule": "daily", "tags": [], "environment": "dev"}
CATALOG = "catalog"

DEFINITION_FIELDS = ("source", "target", "schedule", "tags")


def resolve_flows(flows: DataFrame, catalog: str = CATALOG) -> DataFrame:
    """Apply defaults and add ``full_target``, the catalog-qualified target name."""
    full_target = F.concat(F.lit(f"{catalog}."), "target")
    return fill_defaults(flows, FLOW_DEFAULTS).withColumn("full_target", full_target)


def compare_environments(
    flows: DataFrame, environments: tuple[str, str] = ("dev", "prod")
) -> DataFrame:
    """Compare named flows between two environments, treating unset fields as their defaults."""
    named_df = fill_defaults(flows, FLOW_DEFAULTS).filter(F.isnotnull("name"))
    return compare_sides(
        named_df, ["name"], DEFINITION_FIELDS, "environment", environments
    )


def flows_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flows with defaults applied and fully qualified targets."""
    return resolve_flows(read_table(spark, data_dir, "flow_definitions"))


def flow_environment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that deploying from dev to prod would make to each flow."""
    return compare_environments(read_table(spark, data_dir, "flow_definitions"))
