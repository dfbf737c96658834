"""Predict thumbs up or down from comment text alone."""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, isnull, lit, when

from thumbtrace.functions.text import is_non_empty
from thumbtrace.functions.times import time_before
from thumbtrace.functions.words import comment_text, word_ngrams, words
from thumbtrace.learning.classifier import (
    ModelResult,
    fit_logistic_regression,
    held_out_quality,
)
from thumbtrace.sources.scratch import Scratch

_REG_PARAM = 0.003


def predict_sentiment(
    feedback: DataFrame, train_before: datetime, scratch: Scratch
) -> ModelResult:
    """Return `data_split`, `p_positive` and `verdict` for each row with a comment.

    The model is trained on ratings ingested before `train_before`. Features are unigrams and bigrams of the full text;
    bigrams distinguish "not bad" from "not right". Feature hashing avoids building a vocabulary.
    """
    data_split = (
        when(isnull("feedback_boolean"), "unlabelled")
        .when(col("ingested_at") < time_before(train_before, 0), "train")
        .otherwise("test")
    )
    tokenized = feedback.filter(
        is_non_empty("feedback_comment_1") | is_non_empty("feedback_comment_2")
    ).select(
        "feedback_id",
        data_split.alias("data_split"),
        expr("double(feedback_boolean) AS label"),
        lit(1).alias("weight"),
        words(comment_text()).alias("words"),
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**16, binary=True
    )
    hashed = hasher.transform(
        tokenized.withColumn("terms", concat("words", word_ngrams("words", 2)))
    )
    examples = scratch.keep(hashed.drop("words", "terms"))

    scored = fit_logistic_regression(
        examples.filter("data_split = 'train'"), _REG_PARAM
    )(examples)
    predictions = scored.selectExpr(
        "feedback_id", "data_split", "chance AS p_positive", "chance >= 0.5 AS verdict"
    )
    return ModelResult(
        predictions, held_out_quality(scored.filter("data_split = 'test'"))
    )
