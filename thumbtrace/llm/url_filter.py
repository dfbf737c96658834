"""Classify URLs with allow/block rules, falling back to a model trained on the URLs that match a rule.

Two character-level Markov models are fitted, one on allowed URLs and one on blocked URLs. Both are variable-order: a
long context is kept wherever it recurs, and Witten-Bell smoothing interpolates it with shorter ones. A URL's score is
its per-character log-likelihood ratio. All row-level processing uses built-in Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    left,
    lit,
    log,
    md5,
    pmod,
    regexp_extract,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from thumbtrace.llm.frames import (
    Checkpoints,
    evaluate_once,
    nest_columns,
    lowercase_ascii,
    repartition_by,
    unnest_columns,
)
from thumbtrace.llm.training import PlattScaler
from thumbtrace.operators.joins import skew_safe_join

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
# Base probability for a character not seen in training.
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# One in every N rule-matched URLs is held out of training to calibrate the score.
_CALIBRATION_SHARE = 5
# N-grams seen only once are pruned and back off to the shorter context, regardless of table size.
_MIN_COUNT = 2
# Use several URL buckets per task to balance task sizes.
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"a rule's verdict must be one of {VERDICTS}")

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_probability` for each row's `url`.

    The longest matching rule applies, with ties going to the first. An unmatched URL is blocked if its block
    probability, assuming equal class priors, exceeds `threshold`. That probability is 0.5 unless the rules yield
    examples of both verdicts. URLs are deduplicated for training and are never truncated. The models store every
    recurring n-gram in a distributed table, which need not fit on one machine.

    Null URLs are treated as empty. URLs without `://` have an empty host and path. Other columns are preserved unless
    they share a name with an output column. Empty input returns an empty result.
    """
    checkpoints = Checkpoints(pages.sparkSession)
    url = coalesce("url", lit(""))
    pages_with_rules = _with_matching_rule(
        nest_columns(pages, url=url, key=unhex(md5(url))), rules
    )
    urls = pages_with_rules.select("key", "url", "ruling.verdict").distinct()
    urls = urls.withColumn(
        "calibrates", pmod(xxhash64("url"), lit(_CALIBRATION_SHARE)) == 0
    )
    urls = checkpoints.keep(urls)

    model = checkpoints.keep(
        _fit_ngram_model(
            urls.filter(isnotnull("verdict") & ~col("calibrates")), order, checkpoints
        )
    )
    scores = checkpoints.keep(_score_urls(urls, model, order, checkpoints))
    calibration = _calibrate(scores.filter("calibrates AND verdict IS NOT NULL"))

    probability = 1 / (
        1 + exp(-calibration.slope * col("log_ratio") - calibration.intercept)
    )
    return unnest_columns(
        skew_safe_join(pages_with_rules, scores.select("key", "log_ratio"), "key"),
        host=col("host"),
        path=col("path"),
        rule=col("ruling.rule"),
        verdict=coalesce(
            "ruling.verdict", when(probability > threshold, "block").otherwise("allow")
        ),
        log_ratio=col("log_ratio"),
        block_probability=probability,
    )


def _with_matching_rule(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = (
        regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    dotted_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    df = df.withColumns({"host": lowercase_ascii(host), "path": path})
    return df.withColumn("ruling", coalesce(*rule_matches, no_match))


def _char_ngrams(order: int) -> Column:
    """Return one n-gram for each URL character and the end marker, including the `order` preceding characters."""

    def build_ngrams(chars: Column) -> Column:
        starts = sequence(lit(0), size(chars) - order - 1)
        return transform(
            starts,
            lambda start: concat(
                *(chars[start + offset] for offset in range(order + 1))
            ),
        )

    padded = concat(lit(_START * order), lowercase_ascii(col("url")), lit(_END))
    return evaluate_once(split(padded, ""), build_ngrams)


def _ngram_context(ngram: Column) -> Column:
    return left(ngram, F.length(ngram) - 1)


def _fit_ngram_model(
    examples: DataFrame, order: int, checkpoints: Checkpoints
) -> DataFrame:
    """Estimate the discounted probability of each recurring n-gram's last character given its context, per verdict.

    Each context's remaining probability mass backs off to the next shorter context.
    """
    max_order_ngrams = examples.select(
        "verdict", explode(_char_ngrams(order)).alias("gram")
    ).groupBy("gram")
    max_order_ngrams = max_order_ngrams.agg(
        *(count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS)
    )
    suffixes = explode(
        array(*(right("gram", lit(length + 1)) for length in range(order + 1)))
    )
    counts = max_order_ngrams.select(suffixes.alias("gram"), *VERDICTS).groupBy("gram")
    counts = checkpoints.keep(
        counts.agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
    )
    counts = counts.withColumn("context", _ngram_context(col("gram")))

    denominators = counts.groupBy("context").agg(
        *(
            (F.sum(verdict) + count_if(col(verdict) > 0)).alias(f"{verdict}_mass")
            for verdict in VERDICTS
        )
    )
    recurring = skew_safe_join(
        counts.filter(col("allow") + col("block") >= _MIN_COUNT),
        denominators,
        "context",
    )
    probs = (
        (col(verdict) / greatest(f"{verdict}_mass", lit(1))).alias(verdict)
        for verdict in VERDICTS
    )
    return recurring.select("gram", *probs)


def _score_urls(
    urls: DataFrame, model: DataFrame, order: int, checkpoints: Checkpoints
) -> DataFrame:
    """Compute the mean log-likelihood ratio of each URL's n-grams.

    A plain join would shuffle one row per character. Instead, URLs are hashed into buckets (the `bundle` column), each
    bucket looks up its distinct n-grams, and the ratios are matched to characters within the bucket's partition.
    """
    n_buckets = _BUCKETS_PER_TASK * int(
        urls.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    urls = urls.withColumn("bundle", pmod(xxhash64("key"), lit(n_buckets)))
    bucket_ngrams = repartition_by(urls, "bundle").select(
        "bundle", explode(_char_ngrams(order)).alias("gram")
    )
    bucket_ngrams = checkpoints.keep(bucket_ngrams.distinct())
    ratios = checkpoints.keep(
        _score_ngrams(
            checkpoints.keep(bucket_ngrams.select("gram").distinct()), model, order
        )
    )

    urls_and_ratios = repartition_by(
        urls.unionByName(
            skew_safe_join(bucket_ngrams, ratios, "gram"), allowMissingColumns=True
        ),
        "bundle",
    )
    ngrams = when(isnull("key"), array("gram")).otherwise(_char_ngrams(order))
    return (
        urls_and_ratios.select(
            "bundle",
            "key",
            "verdict",
            "calibrates",
            "ratio",
            explode(ngrams).alias("gram"),
        )
        .withColumn("ratio", F.max("ratio").over(Window.partitionBy("bundle", "gram")))
        .filter("key IS NOT NULL")
        .groupBy("bundle", "key", "verdict", "calibrates")
        .agg(F.round(avg("ratio"), 9).alias("log_ratio"))
        .drop("bundle")
    )


def _score_ngrams(ngrams: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Compute the log-likelihood `ratio` of each n-gram's last character by interpolating over distinct suffixes."""
    discounted_probs = model.select("gram", struct(*VERDICTS).alias("direct"))
    backoff_weights = model.groupBy(_ngram_context(col("gram")).alias("context"))
    backoff_weights = backoff_weights.agg(
        struct(*((1 - F.sum(verdict)).alias(verdict) for verdict in VERDICTS)).alias(
            "escape"
        )
    )
    interpolated = [
        expr(f"coalesce(direct.{v}, 0) + coalesce(escape.{v}, 1) * {v}").alias(v)
        for v in VERDICTS
    ]

    likelihoods = None
    for length in range(1, order + 2):
        suffixes = ngrams.select(right("gram", lit(length)).alias("gram")).distinct()
        suffixes = skew_safe_join(suffixes, discounted_probs, "gram").withColumn(
            "context", _ngram_context(col("gram"))
        )
        suffixes = skew_safe_join(suffixes, backoff_weights, "context").withColumn(
            "shorter", right("gram", lit(length - 1))
        )
        if likelihoods is None:
            suffixes = suffixes.withColumns(
                dict.fromkeys(VERDICTS, lit(_UNSEEN_CHAR_PROBABILITY))
            )
        else:
            suffixes = skew_safe_join(
                suffixes, likelihoods.withColumnRenamed("gram", "shorter"), "shorter"
            )
        likelihoods = suffixes.select("gram", *interpolated)
    return likelihoods.select("gram", log(col("block") / col("allow")).alias("ratio"))


def _calibrate(scores: DataFrame) -> PlattScaler:
    """Fit a Platt scaler on scores binned to 0.01. Mean log-ratios are small, so there are few bins at any scale."""
    bins = scores.groupBy(
        F.round("log_ratio", 2), (col("verdict") == "block").cast("int")
    ).count()
    ratios, blocked, counts = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    if len(set(blocked)) < 2:
        return PlattScaler(slope=0.0, intercept=0.0)
    class_sizes = np.where(blocked == 1, counts @ blocked, counts @ (1 - blocked))
    return PlattScaler.fit(ratios, blocked, counts * counts.sum() / (2 * class_sizes))
