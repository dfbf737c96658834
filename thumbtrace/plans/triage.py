"""Classify requests as usable or unusable without modifying the feedback table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, when

from thumbtrace.operators.deduplication import with_feedback_ids
from thumbtrace.operators.membership import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    with_might_contain,
)
from thumbtrace.operators.parsing import parse_bodies
from thumbtrace.operators.validation import validate
from thumbtrace.sources.inputs import repartition_for_parallelism
from thumbtrace.sources.tables import Table


def triage_bodies(requests: DataFrame, output_path: str) -> DataFrame:
    """Write parsed requests to `<output>/verdict=parsed` and the others, with body and reason, to `verdict=unparsable`.

    Returns both as written. Authorization headers are left out.
    """
    parsed = parse_bodies(repartition_for_parallelism(requests.drop("auth_header")))
    parsed = parsed.withColumn("body", when(isnotnull("parse_error"), col("body")))
    return _write_partitioned_by_verdict(
        parsed, "if(parse_error IS NULL, 'parsed', 'unparsable')", output_path
    )


def triage_submissions(submissions: DataFrame, output_path: str) -> DataFrame:
    """Validate submissions and write them to the `verdict=valid` or `verdict=rejected` partition of `output_path`.

    Rejected rows include their validation errors. Authorization headers are dropped. Returns all written rows.
    """
    return _write_partitioned_by_verdict(
        validate(submissions.drop("auth_header")),
        "if(is_valid, 'valid', 'rejected')",
        output_path,
    )


def write_hash_bloom_filter(feedback: DataFrame, bloom_filter_path: str) -> None:
    """Write a Bloom filter of all payload hashes (under 3 bytes per hash), replacing the previous filter."""
    Table(feedback.sparkSession, bloom_filter_path, BLOOM_FILTER_SCHEMA).replace(
        build_bloom_filter(feedback, "payload_hash")
    )


def probe_payload_hashes(submissions: DataFrame, bloom_filter_path: str) -> DataFrame:
    """Return each valid `payload_hash` with its `submission_count` and `maybe_stored` (false means definitely new)."""
    table = Table(
        submissions.sparkSession, bloom_filter_path, BLOOM_FILTER_SCHEMA
    ).require()
    payload_counts = (
        with_feedback_ids(repartition_for_parallelism(submissions))
        .groupBy("payload_hash")
        .agg(count("*").alias("submission_count"))
    )
    return with_might_contain(
        payload_counts, "payload_hash", table.read(), "maybe_stored"
    )


def _write_partitioned_by_verdict(
    df: DataFrame, verdict_expr: str, output_path: str
) -> DataFrame:
    """Write both `verdict` partitions in a single pass over the input and read them back."""
    classified = df.withColumn("verdict", expr(verdict_expr))
    classified.write.partitionBy("verdict").parquet(output_path)
    return df.sparkSession.read.schema(classified.schema).parquet(output_path)
