"""Apply a limiter to requests in arrival order, even when traffic is heavily skewed towards one sender.

A *lane* is a group of requests that can affect each other, such as a burst from one IP address. Lanes are independent
and are evaluated in parallel. Work within a lane is also parallelized where possible: each second's requests are sorted
and packed into one row, and separate tasks explode the decisions. The lane's own task only scans the packed arrays.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)

from thumbtrace.functions.times import SECOND, period_start
from thumbtrace.operators.gates import AdmissionLimiter, judge_blocks
from thumbtrace.schemas import ARRIVAL_ORDER

_BLOCK_KEY = ["lane", "block"]
_DECISION_SCHEMA = (
    "lane string, block long, request array<{}>, closed_until array<long>"
)


def find_rejected_requests(
    requests: DataFrame,
    limiter_factory: Callable[[], AdmissionLimiter],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return `submission_id`, `at` and `closed_until` for each request that its lane's limiter does not admit.

    Requests need a `lane`, a time `at` that is non-decreasing in arrival order, and the limiter's `extra_columns`.
    """
    sorted_requests = sort_array(
        collect_list(struct("at", *ARRIVAL_ORDER, *extra_columns))
    )
    keyed = requests.withColumn("block", period_start(col("at"), SECOND)).filter(
        "block IS NOT NULL"
    )
    blocks = keyed.groupBy(_BLOCK_KEY).agg(sorted_requests.alias("requests"))
    request_expr = "arrays_zip(requests.submission_id, requests.at) AS request"
    limiter_input = blocks.selectExpr(
        *_BLOCK_KEY,
        request_expr,
        *(f"requests.{name}" for name in ("at", *extra_columns)),
    )
    partitioned = limiter_input.repartition("lane").sortWithinPartitions(_BLOCK_KEY)
    output_schema = _DECISION_SCHEMA.format(
        limiter_input.schema["request"].dataType.elementType.simpleString()
    )
    decisions = partitioned.mapInArrow(
        partial(judge_blocks, limiter_factory, carried=["request"]), output_schema
    )
    return (
        decisions.filter("array_max(closed_until) IS NOT NULL")
        .repartition(*_BLOCK_KEY)
        .select(inline(arrays_zip("request", "closed_until")))
        .filter("closed_until IS NOT NULL")
        .select("request.submission_id", "request.at", "closed_until")
    )
