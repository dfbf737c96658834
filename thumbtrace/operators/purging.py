"""Match feedback against a purge rule or a queue of purge requests."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lead,
    try_variant_get,
    unix_micros,
)

from thumbtrace.functions.json_values import json_string
from thumbtrace.functions.times import DAY, epoch_micros, period_start, time_before
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.parsing import with_json
from thumbtrace.schemas import FEEDBACK_KEY_COLUMNS
from thumbtrace.settings import PurgeRule

# The columns a purge can filter on. A scope has a value for each, with the empty string as a wildcard.
SCOPE_COLUMNS = ("tracking_id", "user_id", "pims")
_NO_MIN_AGE = -(2**62)


def matches_rule(rule: PurgeRule, now: datetime) -> Column:
    """Return whether a feedback row meets all of the rule's conditions. Never null, so it is safe to negate."""
    conditions = [
        col(name).eqNullSafe(getattr(rule, name))
        for name in SCOPE_COLUMNS
        if getattr(rule, name)
    ]
    if rule.retention_days is not None:
        cutoff = time_before(now, rule.retention_days * DAY)
        conditions.append(isnotnull("ingested_at") & (col("ingested_at") < cutoff))
    return reduce(and_, conditions)


def extract_rejected_senders(outcomes: DataFrame) -> DataFrame:
    """Return the `submission_id` of each purgeable outcome with the columns that purge rules filter on.

    Scope columns come from the top-level string fields of `rejected_payload`, and are null if it is malformed JSON.
    """
    parsed = with_json(
        outcomes.selectExpr("submission_id", "received_at", "rejected_payload"),
        "rejected_payload",
    )
    scope_cols = (
        json_string(try_variant_get("json", f"$.{name}", "variant")).alias(name)
        for name in SCOPE_COLUMNS
    )
    return parsed.select(
        "submission_id",
        "received_at",
        col("received_at").alias("ingested_at"),
        *scope_cols,
    )


def normalize_purge_requests(requests: DataFrame) -> DataFrame:
    """Fill null scope columns with the wildcard, add `min_age` in days, and flag unconditional requests as `refused`."""
    scoped = requests.fillna("", subset=list(SCOPE_COLUMNS))
    return scoped.selectExpr(
        "*",
        f"coalesce(retention_days, {_NO_MIN_AGE}) AS min_age",
        f"retention_days IS NULL AND concat({', '.join(SCOPE_COLUMNS)}) = '' AS refused",
    )


def find_deletions(
    df: DataFrame,
    requests: DataFrame,
    now: datetime,
    key: Sequence[str] = FEEDBACK_KEY_COLUMNS,
) -> DataFrame:
    """Return the key of each row to delete, with the `purge_id` of the earliest matching request.

    Each scope's requests are reduced to disjoint age ranges, each with its earliest request. A row therefore joins to
    at most one range per scope, even if requests are duplicated or overlap.
    """
    age_window = Window.partitionBy(*SCOPE_COLUMNS).orderBy("min_age")
    age_ranges = (
        normalize_purge_requests(requests)
        .filter("NOT refused AND NOT dry_run")
        .groupBy(*SCOPE_COLUMNS, "min_age")
        .agg(expr("min(struct(requested_at, purge_id)) AS request"))
        .withColumn("first_so_far", F.min("request").over(age_window))
        .filter("request = first_so_far")
        .withColumn("next_age", lead("min_age").over(age_window))
    )
    return (
        skew_safe_join(
            _explode_scopes(df, now, key), age_ranges, *SCOPE_COLUMNS, how="inner"
        )
        .filter("age >= min_age AND (next_age IS NULL OR age < next_age)")
        .groupBy(*key)
        .agg(expr("min(request).purge_id AS purge_id"))
    )


def preview_purge(feedback: DataFrame, requests: DataFrame, now: datetime) -> DataFrame:
    """Evaluate each request independently, returning whether it is refused and the count and time range of its matches.

    Rows are pre-aggregated by scope and age in days, so individual rows are never joined to requests.
    """
    requests = normalize_purge_requests(requests)
    conditions = (
        requests.filter("NOT refused").select(*SCOPE_COLUMNS, "min_age").distinct()
    )
    daily_stats = (
        _explode_scopes(feedback, now)
        .groupBy(*SCOPE_COLUMNS, "age")
        .agg(
            expr("count(*) AS size"),
            expr("min(ingested_at) AS oldest"),
            expr("max(ingested_at) AS newest"),
        )
    )
    match_stats = (
        skew_safe_join(daily_stats, conditions, *SCOPE_COLUMNS, how="inner")
        .filter("age >= min_age")
        .groupBy(*SCOPE_COLUMNS, "min_age")
        .agg(
            expr("sum(size) AS size"),
            expr("min(oldest) AS oldest"),
            expr("max(newest) AS newest"),
        )
    )
    return skew_safe_join(requests, match_stats, *SCOPE_COLUMNS, "min_age").selectExpr(
        "purge_id",
        "refused",
        "coalesce(size, 0) AS matched_rows",
        "oldest AS oldest_ingested_at",
        "newest AS newest_ingested_at",
    )


def _explode_scopes(
    df: DataFrame, now: datetime, key: Sequence[str] = FEEDBACK_KEY_COLUMNS
) -> DataFrame:
    """Explode each row into its matching scopes, at most eight, so that requests can be matched with an equi-join.

    `age` is the longest retention, in days, that would delete the row.
    """
    age_days = (
        period_start(epoch_micros(now) - 1 - unix_micros("ingested_at"), DAY) / DAY
    )
    df = df.select(*key, *SCOPE_COLUMNS, age_days.cast("bigint").alias("age"))
    for name in SCOPE_COLUMNS:
        df = df.withColumn(
            name, expr(f"explode(if({name} != '', array('', {name}), array('')))")
        )
    return df
