"""Configurable job settings. Invalid values are rejected at construction time."""

from dataclasses import dataclass

OFF, WARN, STRICT = "off", "warn", "strict"
POLICY_MODES = (OFF, WARN, STRICT)


def _require_at_least(minimum: int, **values: int | None) -> None:
    for name, value in values.items():
        if value is not None and value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")


@dataclass(frozen=True)
class RateLimits:
    """Maximum number of requests admitted per IP address, bearer token and user within one window."""

    window_seconds: int = 60
    per_ip: int = 300
    per_token: int = 120
    per_user: int = 60

    def __post_init__(self) -> None:
        _require_at_least(1, **vars(self))

    @property
    def limits(self) -> dict[str, int]:
        """The limit for each tier, in evaluation order."""
        return {"ip": self.per_ip, "token": self.per_token, "user": self.per_user}


@dataclass(frozen=True)
class IdValidationPolicies:
    """Checks on a submission's trace id and tracking id, and whether failures are ignored, reported or rejected.

    A check is disabled if its setting is None, empty or zero. Patterns are Java regular expressions that must match
    at the start of the id.
    """

    trace_mode: str = WARN
    trace_pattern: str | None = None
    trace_max_age_seconds: int | None = None
    tracking_mode: str = WARN
    tracking_pattern: str | None = None
    uniqueness_seconds: int | None = None

    def __post_init__(self) -> None:
        for mode in (self.trace_mode, self.tracking_mode):
            if mode not in POLICY_MODES:
                raise ValueError(
                    f"unknown policy mode {mode!r}; choose one of {', '.join(POLICY_MODES)}"
                )
        _require_at_least(
            0,
            trace_max_age_seconds=self.trace_max_age_seconds,
            uniqueness_seconds=self.uniqueness_seconds,
        )

    @property
    def has_checks(self) -> bool:
        """Whether any check is configured."""
        return any(
            (
                self.trace_pattern,
                self.trace_max_age_seconds,
                self.tracking_pattern,
                self.uniqueness_seconds,
            )
        )

    @property
    def uniqueness_mode(self) -> str:
        """The policy mode for repeated feedback on a conversation within the uniqueness window."""
        return self.tracking_mode if self.uniqueness_seconds else OFF


@dataclass(frozen=True)
class BacklogLimits:
    """Lookback window and per-pass row limit for reconciliation. None means unlimited."""

    lookback_hours: int | None = None
    max_rows: int | None = None

    def __post_init__(self) -> None:
        _require_at_least(0, **vars(self))


STREAM_BACKLOG_LIMITS = BacklogLimits(lookback_hours=168, max_rows=100_000)
SWEEP_BACKLOG_LIMITS = BacklogLimits(lookback_hours=720, max_rows=1_000_000)
NO_BACKLOG_LIMITS = BacklogLimits()

LINKER_TRIGGER_SECONDS = 60


@dataclass(frozen=True)
class PurgeRule:
    """Filters a feedback row must all match to be deleted. Empty strings are ignored, but `retention_days=0` is not."""

    retention_days: int | None = None
    tracking_id: str | None = None
    user_id: str | None = None
    pims: str | None = None

    def __post_init__(self) -> None:
        if self.retention_days is None and not (
            self.tracking_id or self.user_id or self.pims
        ):
            raise ValueError("a purge without any condition would delete everything")
