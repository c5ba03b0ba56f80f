"""Table-level data quality rules, each checking an aggregate metric against a threshold."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.money import is_finite
from tallyworks.operators.distinct import count_distinct_by_group
from tallyworks.operators.joins import anti_join


@dataclass(frozen=True, eq=False)
class QualityRule:
    """Passes if the aggregate ``measure`` is at most ``threshold``, or at least if ``at_least``.

    A null measure, such as a fraction of zero rows, fails. ``prepare`` transforms the table before
    aggregation; all rules without one share a single scan.
    """

    name: str
    measure: Column
    threshold: float
    at_least: bool = False
    prepare: Callable[[DataFrame], DataFrame] | None = None


def is_null_or_not_in(column: str, allowed: Sequence) -> Column:
    """Return a condition that is true if the column is null or not in ``allowed``."""
    return F.isnull(column) | ~F.col(column).isin(*allowed)


def max_row_fraction(name: str, condition: Column, threshold: float) -> QualityRule:
    """Require the fraction of rows matching ``condition`` to be at most ``threshold``."""
    return QualityRule(
        name, F.try_divide(F.count_if(condition), F.count("*")), threshold
    )


def max_row_count(name: str, condition: Column, threshold: float = 0) -> QualityRule:
    """Allow at most ``threshold`` rows to match ``condition``."""
    return QualityRule(name, F.count_if(condition), threshold)


def max_value(name: str, column: str, threshold: float) -> QualityRule:
    """Require every finite value to be at most ``threshold``."""
    return QualityRule(name, F.max(F.when(is_finite(column), F.col(column))), threshold)


def min_value(name: str, column: str, threshold: float) -> QualityRule:
    """Require every finite value to be at least ``threshold``."""
    return QualityRule(
        name, F.min(F.when(is_finite(column), F.col(column))), threshold, at_least=True
    )


def min_row_count(name: str, threshold: float = 1) -> QualityRule:
    """Require the table to have at least ``threshold`` rows."""
    return QualityRule(name, F.count("*"), threshold, at_least=True)


def max_duplicate_keys(name: str, key: str, threshold: float = 0) -> QualityRule:
    """Allow at most ``threshold`` rows to duplicate another row's key. Null counts as a key."""
    duplicate_count = F.col("rows") - F.col("keys") - (F.col("nulls") > 0).cast("int")

    def count_keys(df: DataFrame) -> DataFrame:
        return count_distinct_by_group(
            df, key, "keys", rows=F.lit(1), nulls=F.isnull(key).cast("int")
        )

    return QualityRule(
        name, F.zeroifnull(F.sum(duplicate_count)), threshold, prepare=count_keys
    )


def orphans(
    name: str, key: str, parents: DataFrame, threshold: float = 0
) -> QualityRule:
    """Allow at most ``threshold`` rows whose non-null foreign key is missing from ``parents``.

    Rows are counted per key before the join, so hot keys do not skew it.
    """

    def find_orphan_keys(df: DataFrame) -> DataFrame:
        return anti_join(df.filter(F.isnotnull(key)).groupBy(key).count(), parents, key)

    return QualityRule(
        name, F.zeroifnull(F.sum("count")), threshold, prepare=find_orphan_keys
    )


def check_table(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return one row per rule with ``rule_name``, ``passed``, ``value`` and ``threshold``."""
    if not rules:
        raise ValueError("at least one rule is needed")
    rules_by_prepare = defaultdict(list)
    for rule in rules:
        rules_by_prepare[rule.prepare].append(rule)
    results = [
        (prepare(df) if prepare else df)
        .agg(_rule_results_array(rule_group))
        .select(F.inline("results"))
        for prepare, rule_group in rules_by_prepare.items()
    ]
    return reduce(DataFrame.unionByName, results)


def check_groups(
    df: DataFrame, rules: Sequence[QualityRule], group_cols: Sequence[str]
) -> DataFrame:
    """Return :func:`check_table` results and ``row_count`` per group. Supports streaming input."""
    if not rules or any(rule.prepare for rule in rules):
        raise ValueError(
            "groups are checked by one or more rules without a prepare step"
        )
    aggregated = df.groupBy(*group_cols).agg(
        _rule_results_array(rules), F.count("*").alias("row_count")
    )
    return aggregated.select(*group_cols, F.inline("results"), "row_count")


def _rule_results_array(rules: Sequence[QualityRule]) -> Column:
    return F.array(*map(_rule_result_struct, rules)).alias("results")


def _rule_result_struct(rule: QualityRule) -> Column:
    value = rule.measure.cast("double")
    threshold = F.lit(float(rule.threshold))
    passed = value >= threshold if rule.at_least else value <= threshold
    return F.struct(
        F.lit(rule.name).alias("rule_name"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
        value.alias("value"),
        threshold.alias("threshold"),
    )
