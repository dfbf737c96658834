"""Deduplication of requests by submission ID and of payloads by content hash."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, timestamp_micros

from thumbtrace.functions.identity import (
    feedback_id,
    payload_hash,
    sorted_json,
    with_canonical_escapes,
)
from thumbtrace.operators.joins import skew_safe_join, filter_by_keys, bloom_prefilter
from thumbtrace.operators.validation import filter_valid
from thumbtrace.schemas import ARRIVAL_ORDER


def filter_unprocessed(requests: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the requests whose `submission_id` is not in `processed`.

    An ID-only join first finds the time range where processed and unprocessed requests overlap. All earlier requests
    are processed and all later ones are unprocessed, so only the payloads within that range are shuffled.
    """
    received_at = col("received_at")
    processed_ids = processed.selectExpr("submission_id", "true AS known").distinct()
    flagged = requests.select(*ARRIVAL_ORDER).join(
        processed_ids, "submission_id", "left"
    )
    processed_count, *overlap_bounds = flagged.selectExpr(
        "count(known)",
        "unix_micros(min(received_at) FILTER (WHERE known IS NULL))",
        "unix_micros(max(received_at) FILTER (WHERE known))",
    ).first()
    if not processed_count:
        return requests
    first_unprocessed, last_processed = (
        timestamp_micros(lit(micros).cast("long")) for micros in overlap_bounds
    )
    in_overlap = requests.filter(
        received_at.between(first_unprocessed, last_processed) | received_at.isNull()
    )
    after_overlap = requests.filter(
        received_at.isNotNull()
        & ((received_at > last_processed) | last_processed.isNull())
    )
    return after_overlap.unionByName(
        in_overlap.join(processed, "submission_id", "left_anti")
    )


def with_canonical_payload(df: DataFrame) -> DataFrame:
    """Add `canonical_payload`, the JSON string whose hash identifies a valid submission or a stored row."""
    serialized = df.withColumn("canonical_payload", sorted_json())
    return serialized.withColumn(
        "canonical_payload", with_canonical_escapes(col("canonical_payload"))
    )


def with_feedback_ids(submissions: DataFrame) -> DataFrame:
    """Filter to valid submissions and add `canonical_payload`, `payload_hash` and `feedback_id`."""
    return (
        with_canonical_payload(filter_valid(submissions))
        .withColumn("payload_hash", payload_hash("canonical_payload"))
        .withColumn("feedback_id", feedback_id("payload_hash"))
    )


def count_payload_copies(submissions: DataFrame) -> DataFrame:
    """Return the first submission, last arrival time and delivery count per `payload_hash`. Supports streaming."""
    return (
        submissions.groupBy("payload_hash")
        .agg(
            expr("min(struct(received_at, submission_id)) AS earliest"),
            expr("max(received_at) AS last_received_at"),
            expr("count(*) AS deliveries"),
        )
        .selectExpr(
            "payload_hash",
            "earliest.submission_id AS first_submission_id",
            "earliest.received_at AS first_received_at",
            "last_received_at",
            "deliveries",
        )
    )


def find_stored_payloads(submissions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return each submitted `payload_hash` that already exists in the feedback table, with its `stored_at` time.

    The two sides usually share few hashes, so each is prefiltered against the other before the shuffle.
    """
    feedback = bloom_prefilter(feedback, submissions, "payload_hash")
    stored = feedback.groupBy("payload_hash").agg(expr("min(ingested_at) AS stored_at"))
    return filter_by_keys(
        stored, bloom_prefilter(submissions, feedback, "payload_hash"), "payload_hash"
    )


def with_duplicate_status(submissions: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `already_stored`, `first_submission_id`, `was_duplicate` and `ingested_at` to hashed submissions.

    `stored` is the output of `find_stored_payloads`. For a payload not yet stored, every copy except the first to
    arrive is a duplicate. Most payloads are new and occur once, so the lookup side of the join excludes them.
    """
    payload_counts = count_payload_copies(submissions).join(
        stored, "payload_hash", "left"
    )
    duplicates = payload_counts.filter("deliveries > 1 OR stored_at IS NOT NULL")
    first_id_expr = "if(deliveries IS NULL, submission_id, first_submission_id)"
    return skew_safe_join(submissions, duplicates, "payload_hash").selectExpr(
        *submissions.columns,
        "stored_at IS NOT NULL AS already_stored",
        f"{first_id_expr} AS first_submission_id",
        f"stored_at IS NOT NULL OR submission_id != {first_id_expr} AS was_duplicate",
        "coalesce(stored_at, if(deliveries IS NULL, received_at, first_received_at)) AS ingested_at",
    )
