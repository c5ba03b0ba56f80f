"""Tests that bit-packed distinct counts match Spark's ``count_distinct`` across data types."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.distinct import count_distinct_by_group
from tests.support import to_multiset

VALUES_BY_TYPE = {
    "bigint": [*range(-130, 130), -(2**63), 2**63 - 1, 2**32, 2**32 + 64, 2**53 + 1],
    "tinyint": list(range(-128, 128)),
    "date": [
        date.min,
        date.max,
        *(date(1969, 10, 1) + timedelta(days) for days in range(200)),
    ],
    "string": ["", " ", "a", "A", "ß"],
    "double": [0.0, -0.0, math.nan, math.inf, 0.5],
}


@pytest.mark.parametrize("kind", VALUES_BY_TYPE)
@pytest.mark.parametrize("by", [[], ["team"]], ids=["overall", "per_team"])
def test_matches_builtin_count_distinct(table, kind, by):
    choice = random.Random(6).choice
    rows = [
        (choice([None, "a", "a", "b"]), choice([None, *VALUES_BY_TYPE[kind]]))
        for _ in range(3000)
    ]
    df = table([*rows, ("blank", None)], f"team string, value {kind}")
    expected = df.groupBy(*by).agg(F.count_distinct("value"), F.count("*"))
    assert to_multiset(
        count_distinct_by_group(df, "value", "values", by=by, rows=F.lit(1))
    ) == to_multiset(expected)


def test_empty_table_has_zero_distinct_count(spark):
    assert to_multiset(
        count_distinct_by_group(spark.range(0), "id", "ids")
    ) == to_multiset([(0,)])
