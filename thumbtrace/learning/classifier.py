"""Binary classifier training and evaluation."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, exp, expr, floor, lit, unwrap_udt

_HISTOGRAM_BINS = 1000


class ModelResult(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    quality: dict[str, float | None]


def fit_logistic_regression(
    train_df: DataFrame, reg_param: float
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression on the `features`, `label` and `weight` columns.

    Returns a scoring function that adds `chance`, the probability of label 1, to a DataFrame with `features`. If the
    training set is empty, the probability is 0.5.
    """
    if train_df.isEmpty():
        return lambda df: df.withColumn("chance", lit(0.5))
    estimator = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=reg_param,
        standardization=False,
        maxIter=50,
        tol=1e-3,
    )
    model = estimator.fit(train_df)
    # Send only the coefficients to the executors. The model references the session, which is not always serializable.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="weighted"
    )
    margin = aggregate(
        unwrap_udt("weighted")["values"], lit(model.intercept), lambda acc, x: acc + x
    )
    return lambda df: scaler.transform(df).withColumn("chance", 1 / (1 + exp(-margin)))


def held_out_quality(predictions: DataFrame) -> dict[str, float | None]:
    """Compute accuracy, ROC AUC and calibration of `chance` against `label`, weighted by `weight`.

    All metrics are derived from a single fixed-size histogram of the predicted probabilities.
    """
    histogram = sorted(
        predictions.groupBy(floor(col("chance") * _HISTOGRAM_BINS).alias("step"))
        .agg(
            expr("sum(if(label = 1, weight, 0)) AS yes"),
            expr("sum(if(label = 0, weight, 0)) AS no"),
            expr("sum(chance * weight) AS expected"),
        )
        .collect()
    )
    positives = negatives = correct = concordant_pairs = 0
    for bucket in histogram:
        concordant_pairs += bucket.yes * (negatives + bucket.no / 2)
        correct += bucket.yes if bucket.step >= _HISTOGRAM_BINS / 2 else bucket.no
        positives = positives + bucket.yes
        negatives = negatives + bucket.no
    return {
        "held_out_rows": positives + negatives,
        "accuracy": safe_divide(correct, positives + negatives),
        "area_under_roc": safe_divide(concordant_pairs, positives * negatives),
        "observed_share": safe_divide(positives, positives + negatives),
        "predicted_share": safe_divide(
            sum(bucket.expected for bucket in histogram), positives + negatives
        ),
    }


def safe_divide(numerator: float, denominator: float) -> float | None:
    """Return the quotient, or None if the denominator is zero."""
    return numerator / denominator if denominator else None
