"""Run the transaction job with custom rules that score by monetary exposure.

This module is also a template for custom rules: write plain functions, wrap them as row or batch
rules and pass them to the job. The channel rule is not overridden, so its default applies.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import KEY_SEPARATOR, UNKNOWN
from tallyworks.operators.python_rules import BatchRule, RowRule
from tallyworks.plans.transactions.job import write_reports
from tallyworks.plans.transactions.scoring import BASE_SCORING
from tallyworks.sinks.workspace import output_path
from tallyworks.sources.tables import read_transactions

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIGH_AMOUNT = 1500


def exposure_of(amount: float | None) -> float | None:
    """Return the absolute amount, or None if it is null or non-finite."""
    return abs(amount) if amount is not None and math.isfinite(amount) else None


def level_of(amount: float | None) -> str | None:
    """Classify the amount as high or low, or return None if it is null or non-finite."""
    if exposure_of(amount) is None:
        return None
    return "high" if amount > HIGH_AMOUNT else "low"


def id_key_of(*ids: int | None) -> str:
    """Build a composite key from full-precision IDs, using ``UNKNOWN`` for nulls."""
    return KEY_SEPARATOR.join(UNKNOWN if value is None else str(value) for value in ids)


def exposures_of(amounts: pd.Series) -> pd.Series:
    """Vectorized version of :func:`exposure_of`."""
    return amounts.abs().where(np.isfinite(amounts))


def levels_of(amounts: pd.Series) -> pd.Series:
    """Vectorized version of :func:`level_of`."""
    return (
        (amounts > HIGH_AMOUNT)
        .map({True: "high", False: "low"})
        .where(np.isfinite(amounts))
    )


def id_keys_of(*ids: pd.Series) -> pd.Series:
    """Vectorized version of :func:`id_key_of`."""
    first, *rest = (series.astype("string").fillna(UNKNOWN) for series in ids)
    return first.str.cat(rest, sep=KEY_SEPARATOR)


_IDS = ("customer_id", "transaction_id")
EXPOSURE_ROW_RULES = (
    RowRule("tier", level_of, ("amount",)),
    RowRule("risk_score", exposure_of, ("amount",), "double"),
    RowRule("row_key", id_key_of, _IDS),
)
EXPOSURE_BATCH_RULES = (
    BatchRule("tier", levels_of, ("amount",)),
    BatchRule("risk_score", exposures_of, ("amount",), "double"),
    BatchRule("row_key", id_keys_of, _IDS),
)


def count_tier_transitions(tiers: DataFrame) -> DataFrame:
    """Count the transactions that move from each base tier to each custom tier, per rule set.

    Expects the ``tiers`` table returned by :func:`write_reports`.
    """
    labels = BASE_SCORING.tiers.labels
    key_stats = F.coalesce(
        *[F.when(F.col("base_tier") == label, F.col(label)) for label in labels]
    )
    return (
        tiers.select("rule_set", "tier", *labels, F.inline("base_tiers"))
        .withColumn("keys", key_stats)
        .select("rule_set", "base_tier", "tier", "txns", "avg_risk_score", "keys.*")
    )


def caller_rules_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the transaction job with the exposure rules and return the tier transitions.

    Overwrites the job's five tables in ``exposure_reports``.
    """
    path = output_path(spark, output_dir, "exposure_reports")
    transactions = read_transactions(spark, data_dir)
    reports = write_reports(
        transactions, path, EXPOSURE_ROW_RULES, EXPOSURE_BATCH_RULES, by_base_tier=True
    )
    return count_tier_transitions(
        reports["tiers"].where(F.col("rule_set").isin("row", "batch"))
    )
