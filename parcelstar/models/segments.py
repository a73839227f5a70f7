"""K-means clustering of sellers by order volume, processing time and late delivery rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.geometry import nearest_centre
from parcelstar.functions.measures import HOURS_BLOCK, share_of
from parcelstar.operators.quantiles import compute_medians
from parcelstar.plans.mart import Mart
from parcelstar.schemas import SELLER
from parcelstar.session import run_concurrently
from parcelstar.sources.tables import TableProvider, literal_table, materialize
from parcelstar.sources.warehouse import Load

SCALING_TABLE = "seller_segment_scaling"
CENTROIDS_TABLE = "seller_segment_centres"

# SQL expressions for the clustering features, before standardization.
FEATURES = {
    "volume": "ln(order_count)",
    "speed": "median_processing_hours",
    "lateness": "late_rate",
}

# K-means converges to a local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4)


def seller_profiles(mart: Mart, min_orders: int = 5) -> DataFrame:
    """Compute order count, median processing hours and late rate for sellers meeting ``min_orders``."""
    hours_col = "seller_processing_hours"
    facts_df = materialize(
        mart.facts.select("seller_id", hours_col, "is_late_delivery_flag"), "sales"
    )
    seller_stats_df = facts_df.groupBy("seller_id").agg(
        F.count("*").alias("order_count"),
        share_of("is_late_delivery_flag").alias("late_rate"),
    )
    return (
        mart.of_known_party(
            seller_stats_df.where(F.col("order_count") >= min_orders), SELLER
        )
        .join(
            compute_medians(facts_df, ["seller_id"], hours_col, HOURS_BLOCK),
            "seller_id",
        )
        .selectExpr(
            "seller_id", "order_count", "median AS median_processing_hours", "late_rate"
        )
    )


def train_segments(load: Load, profiles_df: DataFrame, num_segments: int = 5) -> None:
    """Fit k-means and write the feature means, standard deviations and centroids to ``load``."""
    spark = load.warehouse.spark
    scaling_df = profiles_df.selectExpr(
        *(f"avg({expr}) AS {feature}_mean" for feature, expr in FEATURES.items()),
        *(
            f"stddev_pop({expr}) AS {feature}_spread"
            for feature, expr in FEATURES.items()
        ),
    )
    load.replace(SCALING_TABLE, scaling_df)
    features_df = _standardize_features(load, profiles_df).select(
        array_to_vector(F.array(*FEATURES)).alias("features")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than clusters.
        return KMeans(
            k=num_segments, seed=seed, maxIter=30, tol=1e-2, solver="row"
        ).fit(features_df)

    centroids = []
    if not profiles_df.isEmpty():
        best_model = min(
            run_concurrently(spark, fit_kmeans, SEEDS),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    centroids_df = literal_table(
        spark, enumerate(centroids, 1), "segment int, centre array<double>"
    )
    load.replace(CENTROIDS_TABLE, centroids_df.coalesce(1))


def assign_segments(tables: TableProvider, profiles_df: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest stored centroid. Segments are numbered by volume."""
    centroids = [centroid for _, centroid in sorted(tables[CENTROIDS_TABLE].collect())]
    segment = (
        nearest_centre(list(FEATURES), centroids)
        if centroids
        else F.lit(None).cast("int")
    )
    return (
        _standardize_features(tables, profiles_df)
        .withColumn("segment", segment)
        .drop(*FEATURES)
    )


def _standardize_features(tables: TableProvider, profiles_df: DataFrame) -> DataFrame:
    scaling = tables[SCALING_TABLE].first()
    scaled_cols = {}
    for feature, expr in FEATURES.items():
        mean = scaling[f"{feature}_mean"]
        stddev = scaling[f"{feature}_spread"]
        scaled_cols[feature] = (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
    return profiles_df.withColumns(scaled_cols)
