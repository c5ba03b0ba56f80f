"""Tests that multi-stage queries do not depend on executor-local state."""

import pytest
from pyspark.sql import DataFrameWriter

from tallyworks.registry import expected_sql, find_queries
from tests.support import assert_matches_sql

MULTI_STAGE_QUERIES = [
    "customer_total_ranks",
    "lineage_refresh_order",
    "running_total_by_customer",
    "stream_contract_registry",
]


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as if every executor had been replaced."""
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in sc._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", MULTI_STAGE_QUERIES)
def test_query_tolerates_executor_loss_after_every_write(
    spark, awkward_dir, monkeypatch, name
):
    query = find_queries()[name]
    original_write = DataFrameWriter.parquet

    def write_then_lose_executors(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executors)
    result = query(spark, awkward_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, awkward_dir, expected_sql(query))
