"""Apply defaults to catalog datasets, deduplicate and validate them, and publish them together."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.records import fill_defaults
from tallyworks.plans.catalog.connections import CONNECTION_DEFAULTS
from tallyworks.plans.catalog.flows import FLOW_DEFAULTS
from tallyworks.plans.catalog.products import is_critical
from tallyworks.plans.contracts.validation import check_contracts, valid_contracts
from tallyworks.plans.loads.requests import REQUEST_DEFAULTS
from tallyworks.sinks.workspace import output_path
from tallyworks.sinks.writers import write_tables
from tallyworks.sources.tables import inline_table, read_table


def catalog_publish_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the six ``catalog`` datasets and return the input and output row count of each."""
    products = read_table(spark, data_dir, "data_products")
    flows = read_table(spark, data_dir, "flow_definitions")
    connections = read_table(spark, data_dir, "connection_configs")
    loads = read_table(spark, data_dir, "load_configs")
    contracts = read_table(spark, data_dir, "data_contracts")
    quarantined_df = (
        check_contracts(contracts).filter(~F.col("accepted")).drop("accepted")
    )
    datasets = {
        "critical_products": (products, products.filter(is_critical())),
        "flows": (flows, fill_defaults(flows, FLOW_DEFAULTS).distinct()),
        "connections": (
            connections,
            fill_defaults(connections, CONNECTION_DEFAULTS).distinct(),
        ),
        "loads": (loads, fill_defaults(loads, REQUEST_DEFAULTS).distinct()),
        "contracts_accepted": (contracts, valid_contracts(contracts)),
        "contracts_quarantined": (contracts, quarantined_df),
    }
    path = output_path(spark, output_dir, "catalog")
    written_tables = write_tables(
        {name: df for name, (_, df) in datasets.items()}, path
    )

    # Seed each dataset with zero counts so that empty datasets still appear in the result.
    schema = "dataset string, rows_read bigint, rows_written bigint"
    count_dfs = [inline_table(spark, [(name, 0, 0) for name in datasets], schema)]
    for name, (source_df, _) in datasets.items():
        count_dfs.append(source_df.select(F.lit(name), F.lit(1), F.lit(0)))
        count_dfs.append(written_tables[name].select(F.lit(name), F.lit(0), F.lit(1)))
    aggregates = [
        F.sum(column).alias(column) for column in ("rows_read", "rows_written")
    ]
    return reduce(DataFrame.union, count_dfs).groupBy("dataset").agg(*aggregates)
