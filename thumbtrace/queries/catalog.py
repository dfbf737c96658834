"""Query registry for looking up queries by name."""

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from thumbtrace.queries import (
    audits,
    housekeeping,
    ingestion,
    insights,
    linking,
    requests,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's `(spark, data_dir)` functions, keyed by name, in request lifecycle order."""
    return {
        name: member
        for module in (
            requests,
            ingestion,
            linking,
            streams,
            housekeeping,
            audits,
            insights,
        )
        for name, member in vars(module).items()
        if isfunction(member)
        and list(signature(member).parameters) == ["spark", "data_dir"]
    }
