"""Training and evaluation of probabilistic binary classifiers."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, inline, lit, struct

from tollbook.schemas import Table
from tollbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "model_quality",
    "metric STRING, value DOUBLE, model STRING",
    partition_by=("model",),
)

# Just enough regularization to keep the weights finite when the classes are perfectly separable.
_L2_PENALTY = 1e-3
# Coarse enough to mask noise in the weights caused by floating-point summation order.
_PROBABILITY_DECIMALS = 7


def fit_logistic_regression(
    training_data: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the feature columns.

    Newton's method needs only a few passes over the training data. If the data has a single class or
    only constant features, the result is the smoothed base rate.
    """
    variance_checks = [(F.min(name) < F.max(name)).alias(name) for name in feature_cols]
    summary = training_data.agg(
        count("*").alias("rows"),
        count_if(label_col).alias("positives"),
        *variance_checks
    ).first()
    varying_cols = [name for name in feature_cols if summary[name]]
    if not varying_cols or summary.positives in (0, summary.rows):
        return lit((summary.positives + 1) / (summary.rows + 2))

    vectors = VectorAssembler(inputCols=varying_cols, outputCol="features").transform(
        training_data
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-3
    )
    model = regression.fit(
        vectors.select("features", col(label_col).cast("double").alias("label"))
    )
    terms = (
        float(weight) * col(name)
        for name, weight in zip(varying_cols, model.coefficients, strict=True)
    )
    return F.round(
        1 / (1 + exp(-sum(terms, lit(model.intercept)))), _PROBABILITY_DECIMALS
    )


def evaluate_probabilities(
    scored: DataFrame, probability_col: str, label_col: str
) -> dict[str, float | None]:
    """Compute ranking and calibration metrics. ROC AUC is ``None`` unless both classes are present."""
    labelled = scored.select(
        col(probability_col).alias("score"),
        col(label_col).cast("double").alias("label"),
    )
    metrics = labelled.selectExpr(
        "count(*) AS rows",
        "avg(label) AS positive_share",
        "avg(score) AS mean_probability",
        "avg(pow(score - label, 2)) AS brier_score",
    ).first()
    has_both_classes = metrics.rows > 0 and 0 < metrics.positive_share < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
        if has_both_classes
        else None
    )
    return {**metrics.asDict(), "area_under_roc": auc}


def record_model_metrics(
    warehouse: Warehouse, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's metrics and overwrite its partition of the model quality table."""
    log.info("Quality of %s: %s", model_name, dict(metrics))
    metric_structs = [
        struct(lit(metric).alias("metric"), lit(value).cast("double").alias("value"))
        for metric, value in metrics.items()
    ]
    metrics_df = warehouse.spark.range(1, numPartitions=1).select(
        inline(array(*metric_structs))
    )
    warehouse.reload_partition(MODEL_QUALITY, metrics_df, model_name)
