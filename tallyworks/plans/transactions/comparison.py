"""Compare the runtime and output of the Python rule sets against the base rules."""

import time
from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.python_rules import PythonRule
from tallyworks.plans.transactions.enrichment import (
    base_columns,
    enrich,
    enrich_with_rules,
)
from tallyworks.plans.transactions.scoring import completed
from tallyworks.plans.transactions.tiers import summarize_enriched
from tallyworks.plans.transactions.user_rules import BATCH_RISK, BATCH_RULES, ROW_RULES
from tallyworks.sources.tables import inline_table, read_transactions

RuleSets = Mapping[str, Sequence[PythonRule]]

BASE = "base"
PYTHON_RULE_SETS: RuleSets = {"row": ROW_RULES, "batch": BATCH_RULES}
# Add a risk score to the batch rules so that all benchmarked rule sets do comparable work.
TIMED_RULE_SETS: RuleSets = {"row": ROW_RULES, "batch": (*BATCH_RULES, BATCH_RISK)}
TIMED_RUNS = 3


def count_mismatches(
    transactions: DataFrame, rule_sets: RuleSets = PYTHON_RULE_SETS
) -> DataFrame:
    """Count completed rows for each distinct mismatch between a rule's output and its base column.

    All rules are evaluated in a single pass, which avoids joining on IDs that may be duplicated.
    """
    columns, mismatch_exprs = base_columns(), []
    for rule_set, rules in rule_sets.items():
        for rule in rules:
            rule_col = f"{rule_set}_{rule.output}"
            columns[rule_col] = rule.column()
            mismatch_exprs.append(_mismatch_struct(rule_set, rule.output, rule_col))
    compared = (
        completed(transactions)
        .withColumns(columns)
        .select(F.inline(F.array(*mismatch_exprs)))
    )
    mismatches = compared.filter(F.isnotnull("rule_set"))
    return mismatches.groupBy(*mismatches.columns).agg(F.count("*").alias("txns"))


def benchmark_rule_sets(
    transactions: DataFrame,
    rule_sets: RuleSets = TIMED_RULE_SETS,
    runs: int = TIMED_RUNS,
) -> DataFrame:
    """Time the tier summary for each rule set and report its slowdown relative to the base rules.

    Every rule set is evaluated on every row. Runs are interleaved so that cluster load affects all
    rule sets equally, and each run builds a new query plan to prevent shuffle reuse. The first run
    includes warm-up overhead, which ``best_seconds`` excludes.
    """
    all_rule_sets = {BASE: None, **rule_sets}
    timings = {name: [] for name in all_rule_sets}
    txn_counts = {}
    for _ in range(runs):
        for name, rules in all_rule_sets.items():
            enriched = (
                enrich_with_rules(transactions, rules)
                if rules
                else enrich(transactions)
            )
            summary = summarize_enriched(enriched)
            start_time = time.perf_counter()
            txn_counts[name] = sum(row.txns for row in summary.collect())
            timings[name].append(time.perf_counter() - start_time)
    return inline_table(
        transactions.sparkSession,
        [
            (
                name,
                runs,
                txn_counts[name],
                fmean(durations),
                min(durations),
                fmean(durations) / fmean(timings[BASE]),
            )
            for name, durations in timings.items()
        ],
        "rule_set string, runs int, txns bigint, mean_seconds double, best_seconds double, "
        "slowdown double",
    )


def rule_set_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value where the row or batch rules differ from the base rules, with its count."""
    return count_mismatches(read_transactions(spark, data_dir))


def rule_set_timing(
    spark: SparkSession, data_dir: str, runs: int = TIMED_RUNS
) -> DataFrame:
    """Benchmark the tier summary with the base, row and batch rules (three runs by default)."""
    return benchmark_rule_sets(read_transactions(spark, data_dir), runs=runs)


def _mismatch_struct(rule_set: str, base_col: str, rule_col: str) -> Column:
    """Return a struct with ``base_col`` and ``rule_col`` cast to strings, or null if they match."""
    base_value = F.col(base_col)
    other_value = F.col(rule_col)
    return F.when(
        ~base_value.eqNullSafe(other_value),
        F.struct(
            F.lit(rule_set).alias("rule_set"),
            F.lit(base_col).alias("field"),
            base_value.cast("string").alias("base_value"),
            other_value.cast("string").alias("other_value"),
        ),
    )
