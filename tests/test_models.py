"""Tests for the ML models: holdout metrics, edge-case inputs and scoring from a saved model."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tallyworks.plans.models import customer_tiers, failure_risk
from tests import awkward_data
from tests.support import to_multiset, run_sql, values

SETTLED_TRANSACTIONS_SQL = """
    SELECT
        transaction_id, amount, channel, status = 'failed' AS failed,
        if(amount > 3000 AND channel = 'online', 0.9, if(amount > 1000, 0.5, 0.1))::DOUBLE
            AS risk_score
    FROM raw_transactions
    WHERE status IN ('completed', 'failed') AND ingested_at {} '2026-10-01'
"""
PROFILE_SCHEMA = "customer_id bigint, total_txns bigint, avg_amount double"


def roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def squared_error(scores, labels):
    return ((scores - labels) ** 2).mean()


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    """Train the failure risk model and return the scored holdout set and the output directory."""
    output_dir = str(tmp_path_factory.mktemp("risk"))
    scored = failure_risk.learned_failure_risk(spark, medium_dir, output_dir)
    return scored, f"{output_dir}/failure_risk"


def test_risk_model_outperforms_rule_based_score_on_holdout(spark, medium_dir, trained):
    columns, rows = run_sql(medium_dir, SETTLED_TRANSACTIONS_SQL.format("<"))
    failure_rates = (
        pd.DataFrame(rows, columns=columns).groupby("risk_score").failed.mean()
    )
    holdout = trained[0].toPandas()
    predictions = holdout.failure_probability
    labels = holdout.failed
    baseline = holdout.risk_score.map(failure_rates)

    assert roc_auc(predictions, labels) > roc_auc(baseline, labels) + 0.02
    assert squared_error(predictions, labels) < squared_error(baseline, labels)
    reported = {
        row.score: row[1:]
        for row in spark.read.parquet(f"{trained[1]}/quality").collect()
    }
    for name in ("failure_probability", "risk_score"):
        scores = holdout[name]
        expected = len(scores), roc_auc(scores, labels), squared_error(scores, labels)
        assert reported[name] == pytest.approx(expected, abs=1e-4)


def test_roc_auc_is_exact_for_near_zero_scores(table):
    counts = table(
        [(True, 3, 4e-5), (False, 900, 1e-5)], "failed boolean, count int, rare double"
    )
    assert failure_risk.evaluate_scores(counts, ["rare"]).first().roc_auc == 1.0


def test_saved_model_scores_without_retraining_or_labels(trained):
    scored, output_dir = trained
    rescored = failure_risk.score(
        scored.select("amount", "channel"), f"{output_dir}/model"
    )
    assert to_multiset(rescored) == to_multiset(scored.select(*rescored.columns))


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_holdout_row_gets_valid_probability(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored = failure_risk.learned_failure_risk(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in scored) == to_multiset(
        run_sql(data_dir, SETTLED_TRANSACTIONS_SQL.format(">="))[1]
    )
    assert all(0 < row.failure_probability < 1 for row in scored)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    train_row = (1, 1, 10.0, "completed", None, "retail", datetime(2026, 9, 30, 23, 59))
    holdout_row = (2, 1, 10.0, "failed", None, "retail", datetime(2026, 10, 1))
    rows = {"raw_transactions": [train_row] * 200 + [holdout_row] * 200}
    scored = failure_risk.learned_failure_risk(
        spark, awkward_data.write_folder(tmp_path, rows)
    )
    assert all(
        0 < probability < 0.05 for probability in values(scored, "failure_probability")
    )


def test_tier_clusters_are_compact_and_ordered_by_average_amount(
    spark, medium_dir, tmp_path
):
    tiered = customer_tiers.learned_customer_tiers(spark, medium_dir, str(tmp_path))
    customers = tiered.toPandas().sort_values("customer_id")
    _, expected_profiles = run_sql(
        medium_dir,
        """
        SELECT customer_id, count(*), avg(amount) FROM customer_sales
        WHERE status = 'COMPLETED' AND customer_id IS NOT NULL AND isfinite(amount) AND amount > 0
        GROUP BY ALL ORDER BY ALL
        """,
    )
    np.testing.assert_allclose(
        customers.drop(columns="tier"), expected_profiles, rtol=1e-12
    )

    log_features = np.log(customers[["total_txns", "avg_amount"]])
    points = (log_features - log_features.mean()) / log_features.std()
    centroids = points.groupby(customers.tier).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), customers.tier - 1]
    assert list(centroids.index) == [1, 2, 3]
    assert customers.groupby("tier").avg_amount.mean().is_monotonic_increasing
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() > 0.98
    assert assigned_sq_distances.sum() < 0.6 * (points**2).sum().sum()

    model = spark.read.parquet(f"{tmp_path}/customer_tier_model")
    assert to_multiset(
        customer_tiers.assign_tiers(tiered.drop("tier"), model)
    ) == to_multiset(tiered)


@pytest.mark.parametrize(
    ("amounts", "tiers"),
    [
        ([], []),
        ([5.0] * 3, [1] * 3),
        ([9.0, 5.0, 9.0], [2, 1, 2]),
        ([3.0, 99.0, 1.0], [2, 3, 1]),
        ([500.0, 500.01, 1.0], [2, 3, 1]),
    ],
)
def test_tier_model_handles_few_or_identical_profiles(table, amounts, tiers):
    profiles = table(
        [(n, 4, amount) for n, amount in enumerate(amounts)], PROFILE_SCHEMA
    )
    model = customer_tiers.fit_tier_model(profiles)
    assert values(customer_tiers.assign_tiers(profiles, model), "tier") == tiers
