"""Marketing segmentation: k-means clustering of subscribers by usage features."""

from decimal import Decimal
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
)

from tollbook.functions.numbers import safe_divide
from tollbook.rules import DEFAULT_THRESHOLD
from tollbook.schemas import PHONE, Table
from tollbook.session import checkpoint_preserving_order, materialize, run_concurrently
from tollbook.usage.qualification import meets_threshold

USAGE_FEATURES = ("call_share", "sms_share", "qualifying_share")
SEGMENTS = Table(
    "usage_segments",
    "segment INT, subscribers BIGINT, "
    + ", ".join(f"{name} DOUBLE" for name in USAGE_FEATURES),
)

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_subscribers(
    subscriber_weeks: DataFrame,
    num_segments: int = 4,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each active subscriber's call, SMS and qualifying-week shares, and assign a zero-based ``segment``."""
    features = subscriber_weeks.groupBy(PHONE).agg(
        safe_divide("sum(total_call_count)", "sum(event_count)").alias("call_share"),
        safe_divide("sum(total_sms_count)", "sum(event_count)").alias("sms_share"),
        (count_if(meets_threshold(threshold)) / count("*")).alias("qualifying_share"),
    )
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("segment", lit(0))

    distances = [
        sum(
            F.pow(col(name) - value, 2)
            for name, value in zip(USAGE_FEATURES, centroid, strict=True)
        )
        for centroid in _fit_centroids(features, num_segments)
    ]
    nearest_index = array_position(array(*distances), array_min(array(*distances))) - 1
    return features.withColumn("segment", nearest_index.cast("int"))


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's subscriber count and feature means."""
    means = [avg(name).alias(name) for name in USAGE_FEATURES]
    return segmented.groupBy("segment").agg(count("*").alias("subscribers"), *means)


def _fit_centroids(features: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means and return sorted centroids. Duplicate vectors become one weighted point to keep iterations cheap."""
    points = features.groupBy(*USAGE_FEATURES).count().orderBy(*USAGE_FEATURES)
    vectors = checkpoint_preserving_order(
        VectorAssembler(inputCols=list(USAGE_FEATURES), outputCol="features").transform(
            points
        )
    )
    # Only the row solver handles having fewer distinct points than clusters.
    estimators = [
        KMeans(
            k=num_segments,
            weightCol="count",
            seed=seed,
            maxIter=50,
            tol=1e-3,
            solver="row",
        )
        for seed in _SEEDS
    ]
    models = run_concurrently(
        features.sparkSession,
        *[partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
