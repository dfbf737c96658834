"""Predict the probability of a thumbs down for both rated and unrated model calls."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from thumbtrace.functions.times import time_before
from thumbtrace.learning.classifier import (
    ModelResult,
    fit_logistic_regression,
    held_out_quality,
)
from thumbtrace.operators.traces import get_model_calls
from thumbtrace.reports.ratings import select_ratings
from thumbtrace.sources.scratch import Scratch

# Durations are converted to seconds, log-transformed and rounded to the nearest 0.1.
_FEATURES = {
    "model": "model",
    "prompt_version": "prompt_version",
    "trace_state": "trace_state",
    "log_duration": "coalesce(round(ln((abs(double(execution_duration_ms)) + 1) / 1000), 1), 0)",
    "untimed": "execution_duration_ms IS NULL",
}
_REG_PARAM = 0.003


def score_displeasure(
    feedback: DataFrame, traces: DataFrame, train_before: datetime, scratch: Scratch
) -> ModelResult:
    """Return `training_examples` and `p_negative` for every trace, training on ratings ingested before `train_before`.

    Calls with identical features are aggregated into weighted examples, so the training set stays small regardless of
    how many calls were rated.
    """
    is_train = col("ingested_at") < time_before(train_before, 0)
    is_up = col("feedback_boolean")
    conditions = {
        "early_up": is_train & is_up,
        "early_down": is_train & ~is_up,
        "late_up": ~is_train & is_up,
        "late_down": ~is_train & ~is_up,
    }
    count_exprs = [count_if(cond).alias(name) for name, cond in conditions.items()]
    rating_counts = select_ratings(feedback).groupBy("trace_id").agg(*count_exprs)
    call_features = get_model_calls(traces).selectExpr(
        "trace_id", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    )
    calls = scratch.keep(
        call_features.join(rating_counts, "trace_id", "left").fillna(
            0, subset=list(conditions)
        )
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=4096
    )

    def build_examples(period: str) -> DataFrame:
        labelled = calls.selectExpr(
            *_FEATURES,
            f"stack(2, 1D, {period}_down, 0D, {period}_up) AS (label, weight)",
        )
        grouped = labelled.filter("weight > 0").groupBy(*_FEATURES, "label")
        return hasher.transform(grouped.agg(F.sum("weight").alias("weight")))

    predict = fit_logistic_regression(scratch.keep(build_examples("early")), _REG_PARAM)
    predictions = predict(hasher.transform(calls)).selectExpr(
        "trace_id", "early_up + early_down AS training_examples", "chance AS p_negative"
    )
    return ModelResult(predictions, held_out_quality(predict(build_examples("late"))))
