"""Freshness SLAs and contract coverage for data products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.contracts.validation import valid_contracts
from tallyworks.sources.tables import read_table

CRITICAL_SLA_HOURS = 4


def is_critical(
    sla_col: str = "sla_hours", max_hours: int = CRITICAL_SLA_HOURS
) -> Column:
    """Return whether the SLA is set and at most ``max_hours``. The result is never null."""
    return F.isnotnull(sla_col) & (F.col(sla_col) <= max_hours)


def contract_coverage(products: DataFrame, contracts: DataFrame) -> DataFrame:
    """Report whether each product name has valid contracts and meets all of their SLAs.

    Both tables are aggregated to one row per name before the join.
    """
    product_slas_df = (
        products.filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(F.min("sla_hours").alias("product_sla_hours"))
    )
    contract_slas_df = (
        valid_contracts(contracts)
        .groupBy("name")
        .agg(
            F.count("*").alias("filed"), F.min("sla_hours").alias("contract_sla_hours")
        )
    )
    coverage = (
        F.when(F.isnull("filed"), "no_contract")
        .when(F.col("product_sla_hours") <= F.col("contract_sla_hours"), "covered")
        .otherwise("too_slow")
    )
    return product_slas_df.join(contract_slas_df, "name", "left").select(
        "name",
        "product_sla_hours",
        is_critical("product_sla_hours").alias("critical"),
        F.zeroifnull("filed").alias("contracts"),
        "contract_sla_hours",
        coverage.alias("coverage"),
    )


def critical_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data products with a freshness SLA of four hours or less."""
    return read_table(spark, data_dir, "data_products").filter(is_critical())


def product_contract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products with no valid contract or with a looser SLA than their contracts require."""
    products = read_table(spark, data_dir, "data_products")
    return contract_coverage(products, read_table(spark, data_dir, "data_contracts"))
