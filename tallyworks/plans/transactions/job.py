"""Transaction job that writes three enriched tables, a flagged table and a summary."""

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.python_rules import PythonRule, override_rules
from tallyworks.plans.inspection import log_input
from tallyworks.plans.transactions.comparison import BASE
from tallyworks.plans.transactions.enrichment import (
    enrich,
    enrich_with_rules,
    flag_revenue,
)
from tallyworks.plans.transactions.scoring import BASE_SCORING
from tallyworks.plans.transactions.tiers import weighted_mean_score
from tallyworks.plans.transactions.user_rules import BATCH_RULES, ROW_RULES
from tallyworks.sinks.workspace import materialize, output_path
from tallyworks.sinks.writers import write_table, write_tables
from tallyworks.sources.tables import read_transactions

_TIER_KEYS = ("rule_set", "tier")
_SUMMARY_COLUMNS = (*_TIER_KEYS, "txns", "channels", "avg_risk_score", "row_keys")
_BY_CHANNEL, _BY_KEY, _BY_BASE_TIER = range(3)
# A row key can occur in several base tiers, so each tier gets its own bit in a bitmask.
_BASE_TIER_FLAGS = {
    tier: 1 << bit for bit, tier in enumerate(BASE_SCORING.tiers.labels)
}


def transaction_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    row_rules: Sequence[PythonRule] = (),
    batch_rules: Sequence[PythonRule] = (),
) -> DataFrame:
    """Write enriched transactions for all three rule sets and return their combined tier summary.

    Overwrites ``enriched_<rule set>``, ``flagged`` and ``summary`` in ``transaction_reports``. A
    custom rule overrides the default with the same output column, or is added if there is none.
    """
    path = output_path(spark, output_dir, "transaction_reports")
    reports = write_reports(
        read_transactions(spark, data_dir), path, row_rules, batch_rules
    )
    return reports["summary"]


def write_reports(
    transactions: DataFrame,
    path: str,
    row_rules: Sequence[PythonRule] = (),
    batch_rules: Sequence[PythonRule] = (),
    *,
    by_base_tier: bool = False,
) -> dict[str, DataFrame]:
    """Write the job's five tables under ``path`` using two source scans and return them by name.

    If ``by_base_tier`` is set, the summary pass also materializes a ``tiers`` workspace table. It
    extends each summary row with a ``base_tiers`` array (``txns`` and ``avg_risk_score`` per
    ``base_tier``) and one struct column per base tier (``row_keys`` and ``first_key``).
    """
    log_input("raw_transactions", transactions)
    rule_sets = {
        "row": override_rules(ROW_RULES, row_rules),
        "batch": override_rules(BATCH_RULES, batch_rules),
    }
    base_tables = {
        f"enriched_{BASE}": enrich(transactions),
        "flagged": flag_revenue(transactions),
    }
    reports = write_tables(base_tables, path)
    # Reuse the written base table: it holds only completed records, which is all the rules need.
    enriched_base = reports[f"enriched_{BASE}"]
    python_rule_tables = {
        f"enriched_{name}": enrich_with_rules(enriched_base, rules)
        for name, rules in rule_sets.items()
    }
    reports |= write_tables(python_rule_tables, path)
    tiers = _summarize_rule_sets(
        union_rule_sets(reports, [BASE, *rule_sets]), by_base_tier
    )
    if by_base_tier:
        tiers = reports["tiers"] = materialize(tiers, "tiers")
    summary = tiers.select(*_SUMMARY_COLUMNS)
    return reports | {"summary": write_table(summary, posixpath.join(path, "summary"))}


def union_rule_sets(
    reports: Mapping[str, DataFrame], names: Sequence[str]
) -> DataFrame:
    """Union the enriched tables of the named rule sets, tagging each row with its ``rule_set``."""
    tables = [
        reports[f"enriched_{name}"].withColumn("rule_set", F.lit(name))
        for name in names
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _summarize_rule_sets(enriched: DataFrame, by_base_tier: bool = False) -> DataFrame:
    """Summarize by rule set and tier, computing both distinct counts in a single scan.

    Each row is exploded into one row for its channel and one for its row key. ``by_base_tier``
    adds a third for its base tier. A bitmask tracks the base tiers in which each key occurs, so
    the base tier metrics need no additional shuffle of the keys.
    """
    dimensions = [F.col(name).cast("string") for name in ("channel_norm", "row_key")]
    if by_base_tier:
        dimensions.append(F.col("base_tier"))
    is_channel = F.col("kind") == _BY_CHANNEL
    is_key = F.col("kind") == _BY_KEY
    tier_flags = [
        F.when(F.col("base_tier") == tier, flag)
        for tier, flag in _BASE_TIER_FLAGS.items()
    ]
    value_counts = (
        enriched.withColumn("base_tier", BASE_SCORING.tier())
        .withColumn("flag", F.coalesce(*tier_flags))
        .select(
            *_TIER_KEYS,
            "risk_score",
            "flag",
            F.posexplode(F.array(dimensions)).alias("kind", "value"),
        )
        .withColumn("risk_score", F.when(~is_key, F.col("risk_score").cast("double")))
        .groupBy(*_TIER_KEYS, "kind", "value")
        .agg(
            F.count("*").alias("rows"),
            F.count("risk_score").alias("count"),
            F.try_divide(F.sum("risk_score"), F.count("risk_score")).alias(
                "risk_score"
            ),
            F.bit_or("flag").alias("flags"),
        )
    )
    has_value = F.isnotnull("value")
    return value_counts.groupBy(*_TIER_KEYS).agg(
        F.sum(F.when(is_channel, F.col("rows"))).alias("txns"),
        F.count_if(is_channel & has_value).alias("channels"),
        weighted_mean_score(F.when(is_channel, F.col("risk_score"))),
        F.nullifzero(F.count_if(is_key & has_value)).alias("row_keys"),
        *(_base_tier_aggregates() if by_base_tier else ()),
    )


def _base_tier_aggregates() -> Iterator[Column]:
    """Yield aggregates that break a tier down into totals and row key statistics per base tier.

    Alongside ``collect_list``, Spark computes the string ``min`` with hash-based aggregation
    instead of sorting all keys.
    """
    totals = F.struct(
        F.col("value").alias("base_tier"),
        F.col("rows").alias("txns"),
        F.col("risk_score").alias("avg_risk_score"),
    )
    yield F.collect_list(F.when(F.col("kind") == _BY_BASE_TIER, totals)).alias(
        "base_tiers"
    )
    for tier, flag in _BASE_TIER_FLAGS.items():
        in_tier = F.col("flags").bitwiseAND(flag) > 0
        key = F.when((F.col("kind") == _BY_KEY) & in_tier, F.col("value"))
        yield F.struct(
            F.count(key).alias("row_keys"), F.min(key).alias("first_key")
        ).alias(tier)
