"""Column profiling: counts of null and unusable values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructField

from tallyworks.functions.money import is_finite


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with ``row_count``, ``nulls`` and ``unusable``, in a single pass.

    Unusable values are empty or space-only strings, empty arrays and non-finite numbers.
    """
    row_count = F.count("*")
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - F.count(field.name)).alias("nulls"),
            F.count_if(_is_unusable(field)).alias("unusable"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _is_unusable(field: StructField) -> Column:
    match field.dataType:
        case StringType():
            return F.trim(field.name) == ""
        case ArrayType():
            return F.array_size(field.name) == 0
        case DoubleType() | FloatType():
            return ~is_finite(field.name)
    return F.lit(False)
