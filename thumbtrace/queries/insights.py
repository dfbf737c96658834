"""Analytics and ML queries that use linked feedback to assess model quality and link quality."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from thumbtrace.learning.classifier import ModelResult
from thumbtrace.learning.displeasure import score_displeasure
from thumbtrace.learning.link_choice import predict_trace_links
from thumbtrace.learning.themes import themes_by_model
from thumbtrace.learning.verdicts import predict_sentiment
from thumbtrace.operators.traces import get_model_calls
from thumbtrace.queries.dataset import Dataset
from thumbtrace.reports import links, ratings
from thumbtrace.sources.journal import EventLogger

# Train/test split times: each model is trained on feedback ingested before its split and evaluated on the rest.
DISSATISFACTION_SPLIT = datetime(2026, 3, 27, tzinfo=timezone.utc)
VERDICT_SPLIT = datetime(2026, 3, 22, tzinfo=timezone.utc)
LINK_CHOICE_SPLIT = datetime(2026, 2, 24, tzinfo=timezone.utc)


def model_feedback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feedback counts and ratings by model and prompt version."""
    data = Dataset(spark, data_dir)
    return ratings.model_scores(data.feedback, get_model_calls(data.traces))


def feedback_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up satisfaction metrics per site, per system and overall."""
    return ratings.satisfaction_rollup(Dataset(spark, data_dir).feedback)


def approx_feedback_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users and conversations with feedback, per system and week and over all time."""
    return ratings.estimate_reach(Dataset(spark, data_dir).feedback)


def link_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link rate and counts by link mode, per day and system."""
    return links.daily_coverage(Dataset(spark, data_dir).feedback)


def tracking_fallback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the tracking id fallback would select the correct trace, by conversation length."""
    data = Dataset(spark, data_dir)
    return links.fallback_accuracy(data.feedback, data.trace_index)


def approx_feedback_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between a model call and its feedback."""
    data = Dataset(spark, data_dir)
    return links.feedback_delay(data.feedback, data.trace_index)


def predict_negative_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a thumbs down for every logged trace."""
    data = Dataset(spark, data_dir)
    result = score_displeasure(
        data.feedback, data.traces, DISSATISFACTION_SPLIT, data.scratch
    )
    return _report_predictions(data, "displeasure", result)


def infer_verdict_from_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of each feedback row that has a comment, using only its text."""
    data = Dataset(spark, data_dir)
    return _report_predictions(
        data, "verdicts", predict_sentiment(data.feedback, VERDICT_SPLIT, data.scratch)
    )


def learn_link_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely trace for each recent feedback row whose conversation has multiple traces."""
    data = Dataset(spark, data_dir)
    result = predict_trace_links(
        data.feedback, data.trace_index, LINK_CHOICE_SPLIT, data.scratch
    )
    return _report_predictions(data, "link_choice", result)


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring complaint themes by model and prompt version."""
    data = Dataset(spark, data_dir)
    return themes_by_model(data.feedback, data.traces, data.scratch)


def _report_predictions(data: Dataset, model: str, result: ModelResult) -> DataFrame:
    EventLogger(data.spark, data.scratch.path("journal")).record(
        "held_out_quality", model=model, **result.quality
    )
    return result.predictions
