"""Sliding-window rate limits over a table of requests."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    greatest,
    lag,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from thumbtrace import schemas
from thumbtrace.functions.times import SECOND, period_start
from thumbtrace.operators.gates import SlidingWindowLimiter
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.ordered_scan import find_rejected_requests
from thumbtrace.schemas import ARRIVAL_ORDER, BIGINT, INT, STRING
from thumbtrace.sources.inputs import create_empty_df
from thumbtrace.sources.scratch import Scratch

_REJECTION_SCHEMA = schemas.schema(
    submission_id=BIGINT, refused_by=STRING, retry_after=INT
)
# A sender's requests are counted in time slices of this many windows. Only each slice's last window is shuffled twice.
_WINDOWS_PER_SLICE = 8


def with_effective_time(requests: DataFrame, watermark: int | None = None) -> DataFrame:
    """Add `judged_at`, the later of the request's arrival time and the watermark from previous runs.

    Rate limits use this time. It is monotonic, so a late-arriving request cannot consume quota in a closed window.
    """
    return requests.withColumn(
        "judged_at",
        greatest("received_at", timestamp_micros(lit(watermark).cast("long"))),
    )


def explode_quota_keys(
    requests: DataFrame, keys: dict[str, Column], *extra_cols: str
) -> DataFrame:
    """Unpivot to one row per request and tier with a non-null key: the arrival columns, `tier` and `quota_key`."""
    keyed = requests.select(
        *ARRIVAL_ORDER, *extra_cols, *(key.alias(tier) for tier, key in keys.items())
    )
    return keyed.unpivot(
        [*ARRIVAL_ORDER, *extra_cols], list(keys), "tier", "quota_key"
    ).filter("quota_key IS NOT NULL")


def tier_limit(limits: dict[str, int]) -> Column:
    """Return the limit for each row's `tier`."""
    return _value_for_tier({tier: lit(limit) for tier, limit in limits.items()})


class TieredRateLimiter:
    """Apply rate limit tiers in sequence and collect the rejections. Requests must have a `judged_at` column.

    A tier admits a request if it admitted fewer than its limit for the same key in the window ending at that time, both
    bounds inclusive. A rejected request consumes no quota at that tier or at later ones.

    Most requests need no sequential processing, because the total request count in their window is within the limit.
    The rest are returned by `contested`, with each burst of a key in its own independently processed `lane`.
    """

    def __init__(
        self,
        requests: DataFrame,
        keys: dict[str, Column],
        limits: dict[str, int],
        window_seconds: int,
        scratch: Scratch,
        spent: DataFrame | None = None,
    ) -> None:
        if min([window_seconds, *limits.values()]) < 1:
            raise ValueError("a quota needs a window and a limit of at least 1")
        self._requests = requests
        self._keys = keys
        self._spent = spent
        self._scratch = scratch
        self._limits = {tier: limits[tier] for tier in keys}
        self.window = window_seconds * SECOND
        bursts = _bursts(self._claims(*keys), self._limits, self.window)
        self._bursts, metrics = scratch.keep_measured(bursts, tiers=collect_set("tier"))
        self._crowded_tiers = metrics["tiers"]
        self.refusals = create_empty_df(requests.sparkSession, _REJECTION_SCHEMA)

    def contested(self, tier: str) -> DataFrame:
        """Return the requests that this tier could reject, or that could cause another's rejection, with their `lane`."""
        bursts = self._bursts.filter(col("tier") == tier).drop("tier")
        burst_requests = skew_safe_join(
            self._claims(tier), bursts, "sender", "period", how="inner"
        )
        return burst_requests.withColumn("lane", concat_ws(" ", "burst", "quota_key"))

    def gate(self, tier: str) -> Callable[[], SlidingWindowLimiter]:
        """Return a factory for this tier's per-key limiter."""
        return partial(SlidingWindowLimiter, self._limits[tier], self.window)

    def apply(self, tier: str, rejected: DataFrame | None = None) -> None:
        """Append this tier's rejections to `refusals`, skipping requests rejected by an earlier tier or in `rejected`."""
        if tier not in self._crowded_tiers:
            return
        excluded_ids = self.refusals.select("submission_id")
        excluded_ids = (
            excluded_ids
            if rejected is None
            else excluded_ids.union(rejected.select("submission_id"))
        )
        candidates = self.contested(tier).join(
            excluded_ids.hint("merge"), "submission_id", "left_anti"
        )
        tier_rejections = find_rejected_requests(candidates, self.gate(tier))
        tier_rejections = tier_rejections.filter("submission_id IS NOT NULL").select(
            "submission_id",
            lit(tier).alias("refused_by"),
            expr(f"int((closed_until - at) DIV {SECOND} + 1) AS retry_after"),
        )
        self.refusals = self.refusals.union(self._scratch.keep(tier_rejections))

    def _claims(self, *tiers: str) -> DataFrame:
        """Return one row per request and tier, with its timestamp `at` and the start of its tumbling window, `period`.

        `sender` is a short hash of the key. Hash collisions only overestimate traffic and never change a decision.
        """
        tier_requests = explode_quota_keys(
            self._requests, {tier: self._keys[tier] for tier in tiers}, "judged_at"
        )
        if self._spent is not None:
            # Replay previously admitted requests. Their arrival columns are null, so they sort first on timestamp ties.
            tier_requests = tier_requests.unionByName(
                self._spent.filter(col("tier").isin(*tiers)), allowMissingColumns=True
            )
        event_time = unix_micros("judged_at")
        key_hash = xxhash64("quota_key")
        return tier_requests.withColumns(
            {
                "at": event_time,
                "period": period_start(event_time, self.window),
                "sender": key_hash,
            }
        )


def rate_limit(
    requests: DataFrame,
    keys: dict[str, Column],
    limits: dict[str, int],
    window_seconds: int,
    scratch: Scratch,
    spent: DataFrame | None = None,
    watermark: int | None = None,
) -> DataFrame:
    """Apply the tiers of `keys` in order. Adds `judged_at`, plus `refused_by` and `retry_after` (null and 0 if admitted)."""
    requests = with_effective_time(requests, watermark)
    limiter = TieredRateLimiter(requests, keys, limits, window_seconds, scratch, spent)
    for tier in keys:
        limiter.apply(tier)
    return requests.join(limiter.refusals, "submission_id", "left").fillna(
        {"retry_after": 0}
    )


def _value_for_tier(values: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("tier") == tier, value) for tier, value in values.items())
    )


def _bursts(
    tier_requests: DataFrame, limits: dict[str, int], window_micros: int
) -> DataFrame:
    """Return the periods in which a sender's requests need sequential processing, each with the start of its `burst`.

    A request's window lies within its own time slice and the preceding period, so counting there is exact. A burst is
    a run of consecutive periods in which that count exceeds the limit, plus the period before them. Every request in
    that leading period is admitted regardless of earlier traffic, so the bursts of a hot key are independent.
    """
    event_time = col("at")
    slice_micros = _WINDOWS_PER_SLICE * window_micros
    current_slice = period_start(event_time, slice_micros)
    next_slice = period_start(event_time + window_micros, slice_micros)
    sliced = tier_requests.select(
        "tier",
        "sender",
        "at",
        explode(array(current_slice, nullif(next_slice, current_slice))).alias("slice"),
    )
    slice_window = Window.partitionBy("sender", "tier", "slice").orderBy("at")
    lagged_time = _value_for_tier(
        {tier: lag("at", limit).over(slice_window) for tier, limit in limits.items()}
    )
    spans = sliced.filter("slice IS NOT NULL").withColumn(
        "span", event_time - lagged_time
    )
    over_limit = spans.filter(f"at >= slice AND span <= {window_micros}").withColumn(
        "period", period_start(event_time, window_micros)
    )
    period_window = Window.partitionBy("tier", "sender").orderBy("period")
    is_consecutive = col("period") - lag("period").over(period_window) == window_micros
    return (
        over_limit.select("tier", "sender", "period")
        .distinct()
        .withColumn("opens", when(is_consecutive, None).otherwise(col("period")))
        .withColumn("burst", F.max("opens").over(period_window))
        .selectExpr(
            "tier",
            "sender",
            "burst",
            f"explode(array_compact(array(opens - {window_micros}, period))) AS period",
        )
    )
