"""Conversions between timestamps, UTC dates, ISO strings and epoch microseconds."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_ZONE = r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))"


def current_time() -> datetime:
    """Return the current UTC time, the default for jobs run without an explicit time."""
    return datetime.now(timezone.utc)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def time_before(dt: datetime, micros: int) -> Column:
    """Return a constant timestamp `micros` microseconds before `dt`."""
    return timestamp_micros(lit(epoch_micros(dt) - micros))


def period_start(micros: Column, period_micros: int) -> Column:
    """Round down to a multiple of `period_micros`, including for negative values."""
    return micros - pmod(micros, lit(period_micros))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from `start` to `end`, negative if `end` is earlier."""
    return micros_between(start, end) / SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date. Midnight counts as the start of the day."""
    return date_from_unix_date(
        (period_start(unix_micros(timestamp), DAY) / DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(period_start(unix_micros(timestamp), HOUR))


def utc_monday(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    date = utc_date(timestamp)
    return date_sub(date, weekday(date))


def format_utc(epoch_seconds: Column) -> Column:
    """Format epoch seconds as `YYYY-MM-DD hh:mm:ss` in UTC."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 SECOND") * epoch_seconds
    ).cast("string")


def is_iso_time(text: Column, zone_required: bool = False) -> Column:
    """Check whether the text is a valid ISO timestamp.

    Spark's cast also accepts a bare year or padded text, so it is only used to validate the calendar date.
    """
    zone_pattern = _ZONE if zone_required else f"{_ZONE}?"
    return text.rlike(rf"\A{_DATE}[T ]{_TIME}{zone_pattern}\z") & isnotnull(
        text.substr(1, 10).try_cast("date")
    )


def has_zero_offset(text: Column) -> Column:
    """Check whether an ISO timestamp string has a zero UTC offset."""
    return text.endswith("Z") | text.endswith("+00:00") | text.endswith("-00:00")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp string, assuming UTC if it has no time zone. Return null for invalid input."""
    text_with_zone = when(text.rlike(rf"{_ZONE}\z"), text).otherwise(
        concat(text, lit("Z"))
    )
    return when(is_iso_time(text), text_with_zone.try_cast("timestamp"))
