"""Tests for model quality on held-out feedback and for handling of unusual or missing training examples."""

import json
import logging
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean
from threading import get_ident

import pytest

from tests.brute_force import nulls_first_key
from tests.support import (
    NOW,
    collect_by_key,
    make_df,
    read_rows,
    collect_rows,
    stored,
    trace,
)
from thumbtrace.learning.themes import NO_THEME, themes_by_model
from thumbtrace.learning.verdicts import predict_sentiment
from thumbtrace.queries import insights
from thumbtrace.schemas import FEEDBACK_SCHEMA, TRACES_SCHEMA


@pytest.fixture
def reported_quality(caplog):
    """Return a getter for the evaluation metrics logged by this thread. Other threads may be running other queries."""
    caplog.set_level(logging.INFO, "thumbtrace")

    def get_logged_metrics() -> dict:
        thread_messages = (
            record.getMessage()
            for record in caplog.records
            if record.thread == get_ident()
        )
        (message,) = (
            message for message in thread_messages if "held_out_quality" in message
        )
        return json.loads(message)

    return get_logged_metrics


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    ranked = sorted(negatives)
    return mean(
        (bisect_left(ranked, score) + bisect_right(ranked, score)) / 2
        for score in positives
    ) / len(ranked)


def test_predicts_negative_feedback_on_held_out_data(
    spark, large_sample_dir, reported_quality
):
    predictions = collect_rows(
        insights.predict_negative_feedback(spark, large_sample_dir)
    )
    probabilities = {row["trace_id"]: row["p_negative"] for row in predictions}

    held_out = defaultdict(list)
    training_counts = Counter()
    for row in read_rows(large_sample_dir, "feedback"):
        is_linked = (
            row["link_mode"] != "no_match"
            and row["link_target_trace_id"] in probabilities
        )
        if is_linked and row["ingested_at"] >= insights.DISSATISFACTION_SPLIT:
            held_out[row["feedback_boolean"]].append(
                probabilities[row["link_target_trace_id"]]
            )
        elif is_linked and row["feedback_boolean"] is not None:
            training_counts[row["link_target_trace_id"]] += 1
    assert (
        Counter({row["trace_id"]: row["training_examples"] for row in predictions})
        == training_counts
    )
    down_scores = held_out[False]
    up_scores = held_out[True]
    assert area_under_roc(down_scores, up_scores) >= 0.65
    assert reported_quality()["area_under_roc"] == pytest.approx(
        area_under_roc(down_scores, up_scores), abs=0.005
    )
    assert mean(down_scores + up_scores) == pytest.approx(
        len(down_scores) / len(down_scores + up_scores), abs=0.05
    )


def test_predicted_sentiment_matches_ratings(spark, large_sample_dir, reported_quality):
    labels = {
        row["feedback_id"]: row["feedback_boolean"]
        for row in read_rows(large_sample_dir, "feedback")
    }
    held_out = collect_rows(
        insights.infer_verdict_from_comments(spark, large_sample_dir).filter(
            "data_split = 'test'"
        )
    )
    accuracy = mean(row["verdict"] == labels[row["feedback_id"]] for row in held_out)
    assert accuracy >= 0.75 and reported_quality()["accuracy"] == pytest.approx(
        accuracy
    )


def test_link_model_outperforms_latest_trace_baseline(
    spark, large_sample_dir, reported_quality
):
    traces_by_tracking_id = defaultdict(list)
    for row in read_rows(large_sample_dir, "trace_index"):
        traces_by_tracking_id[row["tracking_id"]].append(row)
    result_df = insights.learn_link_choice(spark, large_sample_dir)
    predictions = collect_by_key(
        result_df, "feedback_id", "candidate_count", "chosen_trace_id"
    )

    gains = []
    for row in read_rows(large_sample_dir, "feedback"):
        index_rows = traces_by_tracking_id[row["tracking_id"]]
        candidates = {entry["trace_id"] for entry in index_rows}
        if len(candidates) > 1 and row["ingested_at"] >= insights.LINK_CHOICE_SPLIT:
            candidate_count, predicted_id = predictions.pop(row["feedback_id"])
            assert candidate_count == len(candidates) and predicted_id in candidates
            if row["trace_id"] in candidates:
                latest = max(
                    index_rows,
                    key=lambda entry: nulls_first_key(
                        entry["request_time"], entry["trace_id"]
                    ),
                )
                gains.append(
                    (predicted_id == row["trace_id"])
                    - (latest["trace_id"] == row["trace_id"])
                )
    assert not predictions
    assert mean(gains) >= 0.05
    assert reported_quality()["hit_rate"] - reported_quality()[
        "latest_trace_hit_rate"
    ] == pytest.approx(mean(gains))


def test_scores_every_trace_in_edge_case_data(spark, hostile_dir):
    probabilities = collect_by_key(
        insights.predict_negative_feedback(spark, hostile_dir), "trace_id", "p_negative"
    )
    assert probabilities.keys() == {
        row["trace_id"] for row in read_rows(hostile_dir, "traces")
    } - {None}
    assert all(0 <= probability <= 1 for probability in probabilities.values())


@pytest.mark.parametrize(
    "thumbs",
    [(), (True,), (True, False)],
    ids=["no_examples", "one_kind", "both_kinds"],
)
def test_sentiment_depends_only_on_comments(spark, scratch, thumbs):
    # The comments are synthetic test data.
    rows = [
        stored(
            f"rated-{label}",
            feedback_boolean=label,
            feedback_comment_1="good" if label else "bad",
        )
        for label in thumbs
    ]
    comments = {
        "lower": "good one",
        "upper": "GOOD One",
        "odd": "\x00\U0001f642中",
        "no_words": "...",
    }
    rows += [
        stored(name, feedback_comment_2=text) for name, text in comments.items()
    ] + [stored("silent")]

    result = predict_sentiment(make_df(spark, rows, FEEDBACK_SCHEMA), NOW, scratch)

    probabilities = collect_by_key(
        result.predictions.filter("data_split = 'unlabelled'"),
        "feedback_id",
        "p_positive",
    )
    assert probabilities.keys() == comments.keys()
    assert probabilities["lower"] == probabilities["upper"]
    assert all(0 <= probability <= 1 for probability in probabilities.values())


def test_finds_known_complaint_themes_per_model(spark, scratch):
    # The comments are synthetic test data.
    samples = [
        *[("m1", False, "The dose was wrong. Sent from my phone")] * 12,
        *[("m1", False, "again the dose was wrong today")] * 2,
        *[("m2", False, "far too slow!")] * 10,
        ("m1", False, "The dose was"),
        *[("m2", False, "要点が抜けています。")] * 10,
        *[("m2", False, "too rare to tell. " * 20)] * 3,
        *[("m2", True, "Sent from my phone")] * 12,
    ]
    rows = [
        stored(
            str(i),
            link_target_trace_id=model,
            feedback_boolean=label,
            feedback_comment_1=text,
        )
        for i, (model, label, text) in enumerate(samples)
    ]
    traces_df = make_df(
        spark,
        [trace(model, tags={"model": model}) for model in ("m1", "m1", "m2")],
        TRACES_SCHEMA,
    )

    themes = collect_rows(
        themes_by_model(make_df(spark, rows, FEEDBACK_SCHEMA), traces_df, scratch)
    )

    complaint_counts = {
        (row["theme"], row["model"]): row["complaints"] for row in themes
    }
    assert complaint_counts == {
        ("the dose was wrong", "m1"): 15,
        ("far too slow", "m2"): 10,
        ("要点が抜けています", "m2"): 10,
        (NO_THEME, "m2"): 3,
    }


def test_every_theme_meets_minimum_frequency(spark, large_sample_dir):
    complaint_counts = Counter()
    for row in collect_rows(insights.complaint_themes(spark, large_sample_dir)):
        complaint_counts[row["theme"]] += row["complaints"]
    assert len(complaint_counts) > 10 and min(complaint_counts.values()) >= 9
