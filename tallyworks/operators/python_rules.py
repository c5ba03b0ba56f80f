"""User-defined Python rules run as Arrow UDFs, for logic that built-in functions cannot express.

Row and batch rules send only their input columns to Python, in Arrow batches, and all rules share
one round trip. Built-in expressions are fastest, followed by batch rules and then row rules.
"""

import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PythonRule(ABC):
    """A rule that computes the column ``output`` by applying ``function`` to ``inputs``."""

    output: str
    function: Callable[..., Any]
    inputs: tuple[str, ...]
    result_type: DataType | str = "string"

    @abstractmethod
    def column(self) -> Column:
        """Return the rule as a column expression."""

    def _arrow_type(self) -> pa.DataType:
        data_type = self.result_type
        return to_arrow_type(
            DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
        )


class RowRule(PythonRule):
    """``function`` is called once per row with the values of ``inputs``; null is ``None``."""

    def column(self) -> Column:
        function = self.function
        arrow_type = self._arrow_type()

        def row_rule(*batches: pa.Array) -> pa.Array:
            return pa.array(
                list(map(function, *map(_to_python_values, batches))), arrow_type
            )

        return F.arrow_udf(row_rule, self.result_type)(*self.inputs)


class BatchRule(PythonRule):
    """``function`` takes one pandas Series per input and returns one result per row.

    Integers always arrive as ``Int64`` and booleans as ``boolean``, with or without nulls in the
    batch. Floating-point nulls are NaN in both input and output. Batch boundaries are arbitrary,
    so each result must depend only on its own row.
    """

    def column(self) -> Column:
        function = self.function
        arrow_type = self._arrow_type()

        def batch_rule(*batches: pa.Array) -> pa.Array:
            return pa.array(pd.Series(function(*map(_to_pandas_series, batches)))).cast(
                arrow_type
            )

        return F.arrow_udf(batch_rule, self.result_type)(*self.inputs)


def override_rules(
    defaults: Iterable[PythonRule], overrides: Iterable[PythonRule]
) -> list[PythonRule]:
    """Replace defaults with the overrides for the same output, and append the other overrides."""
    return list({rule.output: rule for rule in (*defaults, *overrides)}.values())


def resolve_rule_dependencies(
    outputs: Iterable[str], rules: Sequence[PythonRule]
) -> tuple[list[PythonRule], list[str]]:
    """Return the rules and source columns required to compute ``outputs``."""
    required_rules, inputs = [], set(outputs)
    for rule in reversed(rules):
        if rule.output in inputs:
            required_rules.insert(0, rule)
            inputs = inputs - {rule.output} | set(rule.inputs)
    return required_rules, sorted(inputs)


def apply_rules(df: DataFrame, rules: Iterable[PythonRule]) -> DataFrame:
    """Add each rule's output column. A rule may read the output of an earlier one."""
    for rule in rules:
        df = df.withColumn(rule.output, rule.column())
    return df


def _to_python_values(batch: pa.Array) -> Iterable:
    """Convert the batch to Python values, using a NumPy fast path for numbers and strings."""
    dtype = batch.type
    if not (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_string(dtype)
    ):
        return batch.to_pylist()
    values = np.full(len(batch), None, dtype=object)
    values[np.asarray(batch.is_valid())] = np.asarray(batch.drop_null())
    return values


def _to_pandas_series(batch: pa.Array) -> pd.Series:
    """Convert the batch to a pandas Series whose dtype is the same with or without nulls."""
    if pa.types.is_nested(batch.type):
        return pd.Series(batch.to_pylist(), dtype=object)
    if pa.types.is_integer(batch.type):
        batch = batch.cast(pa.int64())
    nullable_dtypes = {pa.int64(): pd.Int64Dtype(), pa.bool_(): pd.BooleanDtype()}
    return batch.to_pandas(types_mapper=nullable_dtypes.get)
