"""Cluster customers into tiers by purchase frequency and spend.

The features are the standardized logarithms of a customer's sale count and average sale amount.
Feature vectors are binned on a fine grid and k-means runs on the weighted cells, so the cost of
an iteration does not grow with the number of customers. The model is a table with one row per tier.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.money import from_cents
from tallyworks.plans.sales.totals import completed, roll_up
from tallyworks.session import run_concurrently
from tallyworks.sinks.workspace import materialize, output_path
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import inline_table, read_sales

TIER_COUNT = 3
MEASURES = ("total_txns", "avg_amount")
CELLS_PER_STDDEV = 50
# k-means can converge to a poor local optimum, so keep the best fit across several seeds.
SEEDS = (1, 2, 3)
MODEL_SCHEMA = (
    "tier int, centre array<double>, means array<double>, scales array<double>"
)

Point = list[float]


def customer_profiles(sales: DataFrame) -> DataFrame:
    """Compute ``total_txns`` and ``avg_amount`` per customer over positive completed sales."""
    paid_sales = completed(sales).filter(
        F.isnotnull("customer_id") & (F.col("cents") > 0)
    )
    return roll_up(paid_sales, "customer_id").select(
        "customer_id",
        F.col("txns").alias("total_txns"),
        from_cents(F.col("cents").cast("double") / F.col("txns")).alias("avg_amount"),
    )


def fit_tier_model(profiles: DataFrame, num_tiers: int = TIER_COUNT) -> DataFrame:
    """Fit the centroids and scaling parameters, numbering tiers by ascending average sale."""
    means, scales = _fit_scaler(profiles)
    features = _scale_features(means, scales)
    cells = _aggregate_grid_cells(profiles, features)
    rows = []
    if not cells.isEmpty():
        centroids = _fit_centroids(cells, num_tiers)
        cluster_id = _nearest_centroid(features, dict(enumerate(centroids)))
        clusters = profiles.groupBy(cluster_id).avg("avg_amount").collect()
        by_spend = sorted(
            clusters, key=lambda cluster: (cluster[1], centroids[cluster[0]])
        )
        rows = [
            (tier, centroids[idx], means, scales)
            for tier, (idx, _) in enumerate(by_spend, 1)
        ]
    return inline_table(profiles.sparkSession, rows, MODEL_SCHEMA)


def assign_tiers(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``tier`` of the nearest centroid, including for customers unseen in training."""
    tiers = model.collect()
    if not tiers:
        return profiles.withColumn("tier", F.lit(None).cast("int"))
    features = _scale_features(tiers[0].means, tiers[0].scales)
    return profiles.withColumn(
        "tier", _nearest_centroid(features, {row.tier: row.centre for row in tiers})
    )


def learned_customer_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each paying customer to one of three tiers learned from activity and spend.

    The model is saved as the table ``customer_tier_model`` for use with :func:`assign_tiers`.
    """
    profiles = materialize(
        customer_profiles(read_sales(spark, data_dir)), "customer-profiles"
    )
    model_path = output_path(spark, output_dir, "customer_tier_model")
    return assign_tiers(
        profiles, write_table(fit_tier_model(profiles).coalesce(1), model_path)
    )


def _fit_scaler(profiles: DataFrame) -> tuple[Point, Point]:
    """Return the means and unit-variance scale factors (0 if constant) of the log features."""
    logs = [F.log(measure) for measure in MEASURES]
    scales = [
        F.when(F.min(log) < F.max(log), F.try_divide(F.lit(1.0), F.stddev_pop(log)))
        for log in logs
    ]
    means = F.array(*[F.zeroifnull(F.mean(log)) for log in logs])
    return tuple(profiles.agg(means, F.array(*map(F.zeroifnull, scales))).first())


def _scale_features(means: Point, scales: Point) -> list[Column]:
    scaler_params = zip(MEASURES, means, scales, strict=True)
    return [(F.log(measure) - mean) * scale for measure, mean, scale in scaler_params]


def _aggregate_grid_cells(profiles: DataFrame, features: list[Column]) -> DataFrame:
    """Return the mean feature values and customer count of each grid cell.

    The minimum and maximum profiles get their own cells, so three distinct points always produce
    three cells, however close together they are.
    """
    profile = F.struct(*MEASURES)
    min_max_flags = [
        profile == profiles.agg(agg_fn(profile)).scalar() for agg_fn in (F.min, F.max)
    ]
    cell = F.struct(
        *[F.floor(feature * CELLS_PER_STDDEV) for feature in features], *min_max_flags
    )
    cell_stats = (
        profiles.withColumn("cell", cell)
        .groupBy("cell")
        .agg(
            *[
                F.mean(feature).alias(name)
                for name, feature in zip(MEASURES, features, strict=True)
            ],
            F.count("*").alias("customers"),
        )
    )
    return materialize(cell_stats.drop("cell"), "customer-cells")


def _fit_centroids(cells: DataFrame, num_tiers: int) -> list[Point]:
    training_data = cells.withColumn("features", array_to_vector(F.array(*MEASURES)))

    def fit_kmeans(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_tiers, weightCol="customers", maxIter=50, tol=2e-3, solver="row"
        )
        return kmeans.setSeed(seed).fit(training_data)

    models = run_concurrently(cells.sparkSession, fit_kmeans, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(features: list[Column], centroids: dict[int, Point]) -> Column:
    """Return the label of the nearest centroid by Euclidean distance."""
    candidates = [
        F.struct(
            F.hypot(*[x - c for x, c in zip(features, centroid, strict=True)]).alias(
                "distance"
            ),
            F.lit(label).alias("label"),
        )
        for label, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))["label"]
