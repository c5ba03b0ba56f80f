"""Downstream impact, refresh order, cycles and inherited SLAs in production, at any graph depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import graph
from tallyworks.operators.joins import anti_join, detect_hot_keys, salted_join
from tallyworks.plans.catalog.products import is_critical
from tallyworks.sources.tables import read_table

PRODUCTION = "prod"


def build_lineage_edges(flows: DataFrame, environment: str = PRODUCTION) -> DataFrame:
    """Return an environment's distinct lineage edges, excluding self-loops and null endpoints."""
    is_valid_edge = (F.col("environment") == environment) & (
        F.col("source") != F.col("target")
    )
    return flows.filter(is_valid_edge).select("source", "target").distinct()


def find_downstream_tables(edges: DataFrame) -> DataFrame:
    """Return every upstream-downstream table pair with its shortest path length in hops."""
    return graph.reachable_pairs(edges).toDF(
        "upstream_table", "downstream_table", "hops"
    )


def compute_refresh_levels(edges: DataFrame) -> DataFrame:
    """Compute each table's topological level as ``wave``; null if in or downstream of a cycle."""
    levels_df = graph.longest_path_lengths(graph.reverse_edges(edges)).toDF(
        "table_name", "wave"
    )
    level = F.col("wave")
    return levels_df.select(
        "table_name", level.cast("int"), level.isNull().alias("blocked")
    )


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Group mutually dependent tables into components, each named by its minimum table name."""
    members_df = graph.cycle_groups(edges)
    components_df = members_df.groupBy("group").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    joined_df = salted_join(
        members_df, components_df, "group", detect_hot_keys(members_df, "group")
    )
    return joined_df.select(
        F.col("node").alias("table_name"), "group_name", "group_size"
    )


def propagate_slas(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Return each table's strictest direct SLA and the strictest SLA inherited from downstream."""
    slas_df = products.select(
        F.explode("tables").alias("node"), F.col("sla_hours").alias("own")
    )
    slas_df = slas_df.filter(F.isnotnull("node"))
    labels_df = slas_df.groupBy("node").agg(F.min("own").alias("value"))
    combined_df = slas_df.unionByName(
        graph.get_nodes(edges), allowMissingColumns=True
    ).unionByName(
        graph.min_reachable_labels(edges, labels_df), allowMissingColumns=True
    )
    return (
        combined_df.groupBy(F.col("node").alias("table_name"))
        .agg(
            F.min("own").alias("own_sla_hours"),
            F.min("value").alias("inherited_sla_hours"),
        )
        .withColumn("critical", is_critical("inherited_sla_hours"))
    )


def find_tables_without_upstream(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Return product tables with no incoming edge, with their product count and strictest SLA."""
    table_names = F.array_distinct(F.array_compact("tables"))
    tables_df = (
        products.select(F.explode(table_names).alias("table_name"), "sla_hours")
        .groupBy("table_name")
        .agg(F.count("*").alias("products"), F.min("sla_hours").alias("sla_hours"))
    )
    targets_df = edges.select(F.col("target").alias("table_name"))
    return anti_join(tables_df, targets_df, "table_name").withColumn(
        "critical", is_critical()
    )


def lineage_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all downstream dependents of each production table, for impact analysis."""
    return find_downstream_tables(_read_production_edges(spark, data_dir))


def lineage_refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each production table's refresh level, flagging tables blocked by a cycle."""
    return compute_refresh_levels(_read_production_edges(spark, data_dir))


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of production tables with circular dependencies."""
    return find_cyclic_components(_read_production_edges(spark, data_dir))


def lineage_inherited_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SLA each table must meet to satisfy its downstream products."""
    products = read_table(spark, data_dir, "data_products")
    return propagate_slas(_read_production_edges(spark, data_dir), products)


def unfed_product_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables declared by data products that no production flow populates."""
    products = read_table(spark, data_dir, "data_products")
    return find_tables_without_upstream(
        products, _read_production_edges(spark, data_dir)
    )


def _read_production_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_lineage_edges(read_table(spark, data_dir, "flow_definitions"))
