"""Per-tier summaries of completed transactions for each rule set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.text import extract_ascii_letters
from tallyworks.operators.python_rules import (
    PythonRule,
    RowRule,
    apply_rules,
    resolve_rule_dependencies,
)
from tallyworks.plans.transactions.scoring import BASE_SCORING, Scoring, completed
from tallyworks.plans.transactions.user_rules import BATCH_RULES, ROW_RULES
from tallyworks.sources.tables import read_transactions

SUMMARY_INPUT_COLUMNS = ("tier", "risk_score", "channel_norm")


def tier_counts(transactions: DataFrame, scoring: Scoring = BASE_SCORING) -> DataFrame:
    """Count completed transactions by tier, risk score and channel. Supports streaming DataFrames.

    Channels are normalized after aggregation, once per group rather than once per row.
    """
    counts = (
        scoring.apply(completed(transactions))
        .groupBy("tier", "risk_score", "channel")
        .count()
    )
    return counts.withColumn("channel_norm", extract_ascii_letters("channel"))


def weighted_mean_score(risk_score: ColumnOrName = "risk_score") -> Column:
    """Build an aggregate for the mean of non-null ``risk_score`` values, weighted by ``count``.

    The mean is clamped to the min and max score, so floating-point error cannot change it when
    all scores are equal.
    """
    score = as_column(risk_score).cast("double")
    count = F.col("count")
    mean = F.try_divide(F.sum(score * count), F.sum(F.when(score.isNotNull(), count)))
    return F.least(F.greatest(mean, F.min(score)), F.max(score)).alias("avg_risk_score")


def summarize_counts(counts: DataFrame) -> DataFrame:
    """Compute mean risk score (if available), transaction count and distinct channels per tier."""
    measures = [
        F.sum("count").alias("txns"),
        F.count_distinct("channel_norm").alias("channels"),
    ]
    if "risk_score" in counts.columns:
        measures.insert(0, weighted_mean_score())
    return counts.groupBy("tier").agg(*measures)


def summarize_enriched(enriched: DataFrame) -> DataFrame:
    """Summarize rows that have ``tier``, ``channel_norm`` and optionally ``risk_score``."""
    group_keys = [name for name in SUMMARY_INPUT_COLUMNS if name in enriched.columns]
    return summarize_counts(enriched.groupBy(*group_keys).count())


def summarize(
    transactions: DataFrame, rules: Sequence[PythonRule] | None = None
) -> DataFrame:
    """Summarize raw transactions by tier using ``rules``, or the base rules by default.

    For row rules, the data is pre-aggregated by the rules' input columns so that each UDF runs once
    per distinct combination. Batch rules skip this step, as they cost less than the aggregation.
    """
    if rules is None:
        return summarize_counts(tier_counts(transactions))
    if not any(isinstance(rule, RowRule) for rule in rules):
        return summarize_enriched(apply_rules(completed(transactions), rules))
    required_rules, input_columns = resolve_rule_dependencies(
        {rule.output for rule in rules} & set(SUMMARY_INPUT_COLUMNS), rules
    )
    return summarize_counts(
        apply_rules(
            completed(transactions).groupBy(*input_columns).count(), required_rules
        )
    )


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean risk score, count and distinct channels of completed transactions per tier."""
    return summarize(read_transactions(spark, data_dir))


def tier_summary_by_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tier summary using the Python row rules."""
    return summarize(read_transactions(spark, data_dir), ROW_RULES)


def tier_summary_by_batch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tier summary using the Python batch rules, which produce no risk score."""
    return summarize(read_transactions(spark, data_dir), BATCH_RULES)
