"""Build debug copies of connection configs without modifying the originals."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.records import fill_defaults, replace_fields
from tallyworks.sources.tables import read_table

# Connection defaults and the overrides applied to debug copies. Timeouts are in seconds.
CONNECTION_DEFAULTS = {"timeout": 30}
DEBUG_OVERRIDES = {"host": "localhost", "timeout": 999}


def with_debug_copies(
    connections: DataFrame, overrides: Mapping[str, Any] = DEBUG_OVERRIDES
) -> DataFrame:
    """Return each config as an ``original`` variant and a ``debug`` variant with ``overrides``."""
    original_df = fill_defaults(connections, CONNECTION_DEFAULTS)
    debug_df = replace_fields(original_df, overrides)
    return _as_variant(original_df, "original").union(_as_variant(debug_df, "debug"))


def connection_debug_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection config along with a debug copy that points to localhost."""
    return with_debug_copies(read_table(spark, data_dir, "connection_configs"))


def _as_variant(connections: DataFrame, variant: str) -> DataFrame:
    address = F.concat("host", F.lit(":"), F.col("port").cast("string"))
    return connections.select(
        F.lit(variant).alias("variant"), "*", address.alias("address")
    )
