"""Small helpers shared by the column builders."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def empty_string_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return F.array().cast("array<string>")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order. Never null.

    Concatenates single-element arrays because ``concat`` supports codegen and ``filter`` does not.
    """
    empty_array = empty_string_array()
    label_arrays = [
        F.when(condition, F.array(F.lit(label))).otherwise(empty_array)
        for label, condition in conditions.items()
    ]
    return F.concat(empty_array, *label_arrays)
