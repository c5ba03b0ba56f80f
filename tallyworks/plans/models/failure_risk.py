"""Predict the probability that a transaction fails from its amount and channel.

The inputs are bucketed into categorical features, so the training rows aggregate into weighted
examples in a single pass. Logistic regression then iterates over those examples, whose number is
bounded regardless of table size.
"""

import posixpath

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import ingested_before
from tallyworks.functions.money import is_finite
from tallyworks.plans.transactions.scoring import BASE_SCORING, COMPLETED, FAILED
from tallyworks.sinks.workspace import materialize, output_path
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import inline_table, read_transactions

HOLD_OUT_FROM = "2026-10-01"
# Width and number of the amount bins. Larger amounts share one overflow bin.
AMOUNT_BIN_WIDTH = 500
AMOUNT_BINS = 10
# Channels have a growing long tail of spellings and tags, so hash them into this many buckets.
CHANNEL_BUCKETS = 2048
# The rule-based score is also a feature: it captures the interaction of amount and channel.
FEATURES = ("amount_band", "channel_group", "risk_score")
HASH_BUCKETS = 2**14
# L2 regularization strength, in units of rows. Limits overfitting on rare channels.
REGULARIZATION_STRENGTH = 4.0
MIN_PROBABILITY = 1e-6


def filter_settled(transactions: DataFrame) -> DataFrame:
    """Keep completed and failed transactions and add the boolean label ``failed``."""
    status = F.col("status")
    return transactions.filter(status.isin(COMPLETED, FAILED)).withColumn(
        "failed", status == FAILED
    )


def with_features(transactions: DataFrame) -> DataFrame:
    """Add the feature columns, which depend only on ``amount`` and ``channel``."""
    amount = F.col("amount")
    bin_id = F.ceil(F.least(amount / AMOUNT_BIN_WIDTH, F.lit(AMOUNT_BINS + 1))).cast(
        "string"
    )
    return transactions.withColumns(
        {
            "amount_band": F.when(is_finite(amount) & (amount > 0), bin_id).otherwise(
                "unusable"
            ),
            "channel_group": F.pmod(F.xxhash64("channel"), F.lit(CHANNEL_BUCKETS)),
            "risk_score": BASE_SCORING.risk_score(),
        }
    )


def train_model(counts: DataFrame) -> LogisticRegressionModel:
    """Fit the model on combinations of the features and ``failed``, weighted by ``count``."""
    # Add one featureless row per class so the fit is defined even if a class never occurs.
    prior = inline_table(
        counts.sparkSession, [(False, 1), (True, 1)], "failed boolean, count int"
    )
    examples = counts.unionByName(prior, allowMissingColumns=True)
    row_count = examples.agg(F.sum("count")).first()[0]
    estimator = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION_STRENGTH / row_count,
        standardization=False,
        maxIter=60,
        tol=1e-6,
    )
    labeled = _hash_features(examples).withColumn(
        "label", F.col("failed").cast("double")
    )
    return estimator.fit(labeled.hint("rebalance"))


def predict(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Add ``failure_probability``, clipped to lie strictly between 0 and 1, to featurized rows."""
    probability = vector_to_array("probability")[1]
    clipped = F.greatest(
        F.least(probability, F.lit(1 - MIN_PROBABILITY)), F.lit(MIN_PROBABILITY)
    )
    scored = model.transform(_hash_features(features))
    return scored.select(*features.columns, clipped.alias("failure_probability"))


def score(transactions: DataFrame, model_path: str) -> DataFrame:
    """Score transactions with a saved model, without retraining."""
    model = LogisticRegressionModel.load(model_path)
    scored = predict(model, with_features(transactions))
    return scored.select(*transactions.columns, "failure_probability")


def evaluate_scores(predictions: DataFrame, score_columns: list[str]) -> DataFrame:
    """Compute ROC AUC and mean squared error for each score column, weighted by ``count``.

    The window processes one row per distinct score, so its size is bounded by the aggregated input.
    """
    count = F.col("count").cast("double")
    failed = F.col("failed")
    value = F.col("value")
    score_stats = (
        predictions.unpivot(["failed", "count"], score_columns, "score", "value")
        .groupBy("score", value.alias("level"))
        .agg(
            F.sum(F.when(failed, count).otherwise(0)).alias("bad"),
            F.sum(F.when(failed, 0).otherwise(count)).alias("good"),
            F.sum(count * (value - failed.cast("double")) ** 2).alias("squared_error"),
        )
    )
    n_pos, n_neg = F.col("bad"), F.col("good")
    n_neg_below = (
        F.sum(n_neg).over(Window.partitionBy("score").orderBy("level")) - n_neg / 2
    )
    return (
        score_stats.withColumn("ordered_pairs", n_pos * n_neg_below)
        .groupBy("score")
        .agg(
            F.sum(n_pos + n_neg).cast("bigint").alias("txns"),
            F.try_divide(F.sum("ordered_pairs"), F.sum(n_pos) * F.sum(n_neg)).alias(
                "roc_auc"
            ),
            (F.sum("squared_error") / F.sum(n_pos + n_neg)).alias("mean_squared_error"),
        )
    )


def learned_failure_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_from: str = HOLD_OUT_FROM,
) -> DataFrame:
    """Train on rows ingested before ``hold_out_from`` and predict failure for the holdout set.

    Save the ``model`` under ``failure_risk``, along with a ``quality`` table that compares its
    holdout metrics with those of the rule-based score.
    """
    output_root = output_path(spark, output_dir, "failure_risk")
    labeled = with_features(filter_settled(read_transactions(spark, data_dir)))
    labeled = labeled.withColumn("held_out", ~ingested_before(hold_out_from))
    counts = materialize(
        labeled.groupBy("held_out", *FEATURES, "failed").count(), "risk-cells"
    )

    model = train_model(counts.filter(~F.col("held_out")))
    model.write().overwrite().save(posixpath.join(output_root, "model"))
    predictions = predict(model, counts.filter("held_out"))
    metrics = evaluate_scores(predictions, ["failure_probability", "risk_score"])
    write_table(metrics, posixpath.join(output_root, "quality"))

    # Safe to broadcast: at most 3 * (AMOUNT_BINS + 2) * CHANNEL_BUCKETS feature combinations.
    probabilities = F.broadcast(
        predictions.select(*FEATURES, "failure_probability").distinct()
    )
    scored = labeled.filter("held_out").join(probabilities, list(FEATURES))
    return scored.select(
        "transaction_id",
        "amount",
        "channel",
        "failed",
        "risk_score",
        "failure_probability",
    )


def _hash_features(features: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=HASH_BUCKETS,
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        outputCol="features",
    )
    return hasher.transform(features)
