"""Row-, batch- and table-level validation that reports errors instead of raising them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import matching_labels


def required(*columns: str) -> dict[str, Column]:
    """Build a not-null check for each column, with the error message ``<column> required``."""
    return {f"{column} required": F.isnull(column) for column in columns}


def check_rows(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Add an ``accepted`` flag and an ``errors`` array of each row's violation messages."""
    validated_df = df.withColumn("errors", matching_labels(violations))
    return validated_df.select(
        *df.columns, (F.size("errors") == 0).alias("accepted"), "errors"
    )


def validate_nulls(
    df: DataFrame,
    columns: Sequence[str],
    *,
    by: Sequence[str] = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Check null rates in one pass, returning a ``verdict`` for the table or each ``by`` group.

    The verdict is a struct of ``passed``, ``errors``, ``error_count`` and ``row_count``; select
    ``verdict.*`` to flatten it. A column fails with ``nulls in <column>`` if its null rate
    exceeds ``tolerance``.
    """
    row_count = F.count("*")
    errors = matching_labels(
        {
            f"nulls in {column}": F.try_divide(row_count - F.count(column), row_count)
            > tolerance
            for column in columns
        }
    )
    summary_df = df.groupBy(*by).agg(
        errors.alias("errors"), row_count.alias("row_count")
    )
    error_count = F.size("errors")
    verdict = F.struct(
        (error_count == 0).alias("passed"),
        "errors",
        error_count.alias("error_count"),
        "row_count",
    )
    return summary_df.select(*by, verdict.alias("verdict"))
