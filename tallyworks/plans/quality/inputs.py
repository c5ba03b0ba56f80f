"""Profile all input tables to show where data quality rules are needed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.profile import profile_columns
from tallyworks.sources.tables import SCHEMAS, read_table


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and invalid values in every column of every input table."""
    profiles = [
        profile_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in SCHEMAS
    ]
    return reduce(DataFrame.union, profiles)
