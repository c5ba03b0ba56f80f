"""Record-level operations: defaults, field updates, fingerprints, deduplication and diffs.

Two records are equal if all their fields are. Null equals null and NaN equals NaN, while case,
whitespace and array order are all significant.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tallyworks.functions.columns import (
    ColumnOrName,
    as_column,
    matching_labels,
    empty_string_array,
)
from tallyworks.operators.windows import top_n_per_group


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with defaults, and add any column in ``defaults`` that is missing."""
    filled = {}
    for name, default in defaults.items():
        value = empty_string_array() if default == [] else F.lit(default)
        if name in df.columns:
            value = F.coalesce(name, value.cast(df.schema[name].dataType))
        filled[name] = value
    return df.withColumns(filled)


def replace_fields(df: DataFrame, changes: Mapping[str, Any]) -> DataFrame:
    """Set the given fields to new values in every row. Raise ``ValueError`` for unknown fields."""
    unknown = sorted(set(changes) - set(df.columns))
    if unknown:
        raise ValueError(
            f"cannot replace unknown fields {unknown}; the fields are {df.columns}"
        )
    return df.withColumns(
        {
            name: F.lit(value).cast(df.schema[name].dataType)
            for name, value in changes.items()
        }
    )


def with_fingerprint(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``fingerprint``: the SHA-256 of the fields, as 64 hexadecimal digits.

    The fields are hashed as JSON, where names and quoting delimit adjacent values. Spark's built-in
    multi-column hashes skip nulls and so cannot distinguish ``(a, null)`` from ``(null, a)``.
    """

    def canonicalize(name: str) -> Column:
        # Adding zero turns -0.0, which equals 0.0 but serializes differently, into 0.0.
        is_float = isinstance(df.schema[name].dataType, DoubleType | FloatType)
        return (F.col(name) + 0.0).alias(name) if is_float else F.col(name)

    record_json = F.to_json(
        F.struct(*map(canonicalize, fields)),
        {
            "ignoreNullFields": "false",
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        },
    )
    return df.withColumn("fingerprint", F.sha2(record_json, 256))


def deduplicate_with_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per distinct record, with its number of ``copies`` and its ``fingerprint``."""
    return with_fingerprint(
        df.groupBy(*fields).agg(F.count("*").alias("copies")), fields
    )


def find_new_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct records of ``incoming`` that are not in ``existing``.

    ``subtract`` is equivalent, but shuffles every duplicate of a record to one task before joining.
    """
    combined = incoming.withColumn("_new", F.lit(True)).union(
        existing.withColumn("_new", F.lit(False))
    )
    records = combined.groupBy(*incoming.columns).agg(F.bool_and("_new").alias("_new"))
    return records.filter("_new").drop("_new")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Keep the row with the largest ``order_col`` for each key.

    Ties are resolved by ``tiebreakers`` ascending, nulls last. Each task keeps one row per key
    before the shuffle, so a hot key shuffles little data.
    """
    order = [F.desc(order_col), *map(F.asc_nulls_last, tiebreakers)]
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def changed_fields(
    before: ColumnOrName, after: ColumnOrName, fields: Sequence[str]
) -> Column:
    """Return the names of the fields that differ between two structs, in ``fields`` order."""
    old, new = as_column(before), as_column(after)
    return matching_labels({name: ~old[name].eqNullSafe(new[name]) for name in fields})


def compare_sides(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    side_col: str,
    sides: tuple[str, str],
) -> DataFrame:
    """Compare records by key across two values of the column ``side_col``.

    ``outcome`` is ``ambiguous`` if a side has several distinct records, otherwise ``only_<side>``,
    ``equal`` or ``changed``; ``changed_fields`` lists what changed. Each side is aggregated to its
    minimum and maximum record, so a hot key costs no more to shuffle than any other.
    """
    first, second = sides
    min_max_aggs = []
    for alias, value in (("_first", first), ("_second", second)):
        record = F.when(F.col(side_col) == value, F.struct(*fields))
        min_max_aggs += [
            F.min(record).alias(alias),
            F.max(record).alias(f"{alias}_max"),
        ]
    left, right = F.col("_first"), F.col("_second")
    outcome = (
        F.when(
            (left != F.col("_first_max")) | (right != F.col("_second_max")), "ambiguous"
        )
        .when(right.isNull(), f"only_{first}")
        .when(left.isNull(), f"only_{second}")
        .when(left == right, "equal")
        .otherwise("changed")
    )
    changes = F.when(F.col("outcome") == "changed", changed_fields(left, right, fields))
    return (
        df.filter(F.col(side_col).isin(first, second))
        .groupBy(*keys)
        .agg(*min_max_aggs)
        .withColumn("outcome", outcome)
        .select(
            *keys,
            "outcome",
            changes.otherwise(empty_string_array()).alias("changed_fields"),
        )
    )


def diff_tables(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run :func:`compare_sides` on two tables with the same columns, as ``left`` and ``right``."""
    fields = [name for name in left.columns if name not in keys]
    combined = left.withColumn("_side", F.lit("left")).unionByName(
        right.withColumn("_side", F.lit("right"))
    )
    return compare_sides(combined, keys, fields, "_side", ("left", "right"))
