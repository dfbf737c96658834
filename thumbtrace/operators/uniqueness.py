"""Enforce at most one feedback record per conversation, system and user within a time window.

The rule is asymmetric: an anonymous submission conflicts with any user's feedback, while an identified submission
conflicts only with feedback from the same user.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    isnull,
    lit,
    to_json,
    unix_micros,
    when,
)

from thumbtrace.functions.text import is_non_empty
from thumbtrace.functions.times import MINUTE, SECOND, period_start
from thumbtrace.operators.gates import (
    NEVER,
    STORED_PAYLOAD,
    ConversationUniquenessLimiter,
)
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.ordered_scan import find_rejected_requests
from thumbtrace.operators.quotas import TieredRateLimiter
from thumbtrace.sources.scratch import Scratch

_TIMELINE_KEY = ("tracking_id", "pims", "audience")


def with_last_collision(
    submissions: DataFrame,
    window_seconds: int | None,
    feedback: DataFrame | None = None,
    newly_stored: DataFrame | None = None,
) -> DataFrame:
    """Add `last_collision_at`: when the latest conflicting row was stored, if within the window ending at arrival.

    Rows in `feedback` can conflict from their `ingested_at` onward. `newly_stored` submissions conflict only with those
    that arrive after them. If no window is set, the column is always null.
    """
    if not window_seconds:
        return submissions.withColumn("last_collision_at", lit(None).cast("timestamp"))
    window_micros = window_seconds * SECOND
    event_time_expr = "unix_micros(received_at) AS at"
    events = submissions.selectExpr(
        "*",
        "coalesce(user_id, '') AS audience",
        event_time_expr,
        "bigint(NULL) AS latest",
        "submission_id AS turn",
    ).filter("submission_id IS NOT NULL")
    if feedback is not None:
        cutoff = submissions.select(
            F.min("received_at") - expr(f"INTERVAL {window_seconds} SECONDS")
        ).scalar()
        recent_feedback = feedback.filter(col("ingested_at") >= cutoff)
        events = _add_stored_events(
            events,
            recent_feedback,
            "unix_micros(ingested_at) AS at",
            "unix_micros(ingested_at) AS latest",
        )
    if newly_stored is not None:
        # Within the same microsecond, a newly stored row conflicts only with higher submission ids.
        tiebreaker_expr = f"coalesce(submission_id, {2**63 - 1}) AS turn"
        events = _add_stored_events(
            events,
            newly_stored,
            event_time_expr,
            "unix_micros(received_at) AS latest",
            tiebreaker_expr,
        )
    annotated = _with_last_stored_time(
        events.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in (*_TIMELINE_KEY, "at"))
        ),
        window_micros,
    )
    return annotated.filter("submission_id IS NOT NULL").selectExpr(
        *submissions.columns,
        f"if(latest >= at - {window_micros}, timestamp_micros(latest), NULL) AS last_collision_at",
    )


def stored_under_uniqueness(
    submissions: DataFrame,
    feedback: DataFrame,
    window_seconds: int,
    scratch: Scratch,
    rate_limiter: TieredRateLimiter | None = None,
) -> DataFrame:
    """Return the submissions to store when conflicts are rejected. Only stored submissions block later ones.

    Submissions need `judged_at` and `payload` columns. `payload` is the payload hash, `STORED_PAYLOAD` if it is already
    in the table, or null if duplicates do not matter. With a `rate_limiter`, they also need a `user_key` and are stored
    only if its user tier admits them.

    Anonymous rows never block identified ones, so identified rows are resolved first.
    """
    window_micros = window_seconds * SECOND
    has_payload_hash = coalesce(col("payload") != STORED_PAYLOAD, lit(False))
    hashed = submissions.filter(has_payload_hash)
    duplicate_aggs = F.max(unix_micros("received_at")).alias("last_copy"), count(
        "*"
    ).alias("copies")
    hashed = skew_safe_join(
        hashed,
        hashed.groupBy("payload")
        .agg(*duplicate_aggs)
        .filter("copies > 1")
        .drop("copies"),
        "payload",
    )
    eligible = hashed.unionByName(
        submissions.filter(~has_payload_hash), allowMissingColumns=True
    )
    eligible = with_last_collision(eligible, window_seconds, feedback).filter(
        "last_collision_at IS NULL"
    )
    conversation_key = to_json(
        array("tracking_id", "pims", coalesce("user_id", lit("")))
    ).alias("conversation")
    eligible = scratch.keep(
        eligible.select(*submissions.columns, "last_copy", conversation_key)
    )
    eligible = eligible.withColumn("owner", col("conversation"))

    def filter_accepted(
        df: DataFrame, conflict_candidates: DataFrame, *limiter_args
    ) -> DataFrame:
        rejected = find_rejected_requests(
            conflict_candidates,
            partial(ConversationUniquenessLimiter, *limiter_args),
            ConversationUniquenessLimiter.DETAILS,
        )
        new_submissions = df.filter(~col("payload").eqNullSafe(STORED_PAYLOAD))
        return new_submissions.join(
            scratch.keep(rejected.select("submission_id")), "submission_id", "left_anti"
        )

    identified = eligible.filter(is_non_empty("user_id"))
    if rate_limiter is None:
        identified = filter_accepted(
            identified,
            _find_conflict_candidates(identified, window_micros),
            window_micros,
        )
    else:
        with_owners = scratch.keep(_assign_quota_owners(identified, rate_limiter))
        identified = filter_accepted(
            identified,
            _find_conflict_candidates(
                with_owners, max(window_micros, rate_limiter.window)
            ),
            window_micros,
            rate_limiter.gate("user"),
        )

    anonymous = with_last_collision(
        eligible.filter(~is_non_empty("user_id")),
        window_seconds,
        newly_stored=identified,
    )
    anonymous = scratch.keep(
        anonymous.filter("last_collision_at IS NULL").drop("last_collision_at")
    )
    anonymous = filter_accepted(
        anonymous, _find_conflict_candidates(anonymous, window_micros), window_micros
    )
    return identified.unionByName(anonymous).select(submissions.columns)


def _add_stored_events(events: DataFrame, stored: DataFrame, *exprs: str) -> DataFrame:
    """Add each stored row to the timeline checked by anonymous submissions and to its own user's timeline."""
    audience_expr = (
        "explode(array_distinct(array('', coalesce(user_id, '')))) AS audience"
    )
    return events.unionByName(
        stored.selectExpr("tracking_id", "pims", audience_expr, *exprs),
        allowMissingColumns=True,
    )


def _with_last_stored_time(events: DataFrame, window_micros: int) -> DataFrame:
    """Forward-fill `latest` with the most recent stored time on each event's timeline, where it is within the window.

    Events are bucketed by minute so that no task processes a whole timeline. A single carry-over row per bucket
    summarizes all earlier buckets.
    """
    bucketed = events.withColumn("minute", period_start(col("at"), MINUTE))
    preceding_window = (
        Window.partitionBy(*_TIMELINE_KEY)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        bucketed.groupBy(*_TIMELINE_KEY, "minute")
        .agg(F.max("latest").alias("latest"), bool_or(isnull("latest")).alias("asked"))
        .withColumn("latest", F.max("latest").over(preceding_window))
        .filter(f"asked AND latest >= minute - {window_micros}")
        .drop("asked")
    )
    bucket_window = Window.partitionBy("minute", *_TIMELINE_KEY).orderBy(
        "at", "turn", "latest"
    )
    running_max = F.max("latest").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return bucketed.unionByName(carry_over, allowMissingColumns=True).withColumn(
        "latest", running_max
    )


def _find_conflict_candidates(df: DataFrame, gap_micros: int) -> DataFrame:
    """Return submissions that can affect another with the same `owner`, with their `lane` and the limiter's columns.

    A lane is a session that ends once the owner is inactive for more than `gap_micros` and none of its payloads has a
    later duplicate. Most lanes contain a single submission, which cannot conflict, so they are filtered out.
    """
    events = df.withColumns(
        {"at": unix_micros("judged_at"), "arrived": unix_micros("received_at")}
    )
    events = events.withColumns(
        {name: coalesce(name, lit(NEVER)) for name in ("arrived", "last_copy")}
    )
    events = events.withColumn("period", period_start(col("at"), gap_micros))
    owner_window = Window.partitionBy("owner").orderBy("period")
    previous_end = F.max("reach").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        events.groupBy("owner", "period")
        .agg(
            count("*").alias("size"), F.max(greatest("at", "last_copy")).alias("reach")
        )
        .withColumn(
            "opens",
            when(col("period") - previous_end <= gap_micros, None).otherwise(
                col("period")
            ),
        )
        .withColumn("start", F.max("opens").over(owner_window))
        .withColumn("size", F.sum("size").over(Window.partitionBy("owner", "start")))
        .filter("size > 1")
        .select("owner", "period", concat_ws(" ", "start", "owner").alias("lane"))
    )
    return skew_safe_join(events, sessions, "owner", "period", how="inner")


def _assign_quota_owners(
    identified: DataFrame, rate_limiter: TieredRateLimiter
) -> DataFrame:
    """Set `owner` to the user key for conversations that compete for the same user's quota.

    A conflicting submission consumes no quota and a rate-limited one causes no conflicts, so both checks must be
    evaluated together. Requests admitted by previous runs, which have no id, are added to their user's submissions.
    """
    contested = rate_limiter.contested("user")
    contested_by_conversation = identified.join(
        contested, "submission_id", "left_semi"
    ).groupBy("conversation")
    with_owners = skew_safe_join(
        identified,
        contested_by_conversation.agg(F.min("user_key").alias("competing_user")),
        "conversation",
    )
    prior_usage = contested.filter("submission_id IS NULL").selectExpr(
        "quota_key AS owner", "judged_at"
    )
    with_owners = with_owners.withColumn("owner", coalesce("competing_user", "owner"))
    return with_owners.unionByName(prior_usage, allowMissingColumns=True)
