"""UTC timestamp arithmetic on epoch microseconds, independent of the Spark session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from karatline.rules import RUN_INTERVAL, SESSION_DURATION

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex fragments for ISO 8601 timestamps.
_DATE = r"^\d{4}-\d\d-\d\d"
_MINUTES = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def from_micros(micros: int | None) -> datetime | None:
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def start_of_day(dt: datetime | None) -> datetime | None:
    """Truncate a timezone-aware datetime to UTC midnight."""
    return None if dt is None else EPOCH + (dt - EPOCH) // DAY * DAY


def timestamp_literal(dt: datetime | None) -> Column:
    """Build a timestamp literal, treating naive datetimes as UTC."""
    if dt is None:
        return F.lit(None).cast("timestamp")
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - EPOCH)))


def shift_time(
    timestamp: Column | str, interval: timedelta, periods: Column | int = 1
) -> Column:
    """Shift `timestamp` by `periods * interval`."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(to_micros(interval)).cast("long") * periods
    )


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `width`, aligned to the Unix epoch (UTC midnight)."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(width))))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / float(to_micros(SECOND))


def periods_between(start: Column | str, end: Column | str, width: timedelta) -> Column:
    """Return the number of whole periods of length `width` between two timestamps."""
    return F.call_function("div", micros_between(start, end), F.lit(to_micros(width)))


def period_number(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the period of length `width` that contains `timestamp`, counted from the Unix epoch."""
    return F.call_function(
        "div", F.unix_micros(floor_time(timestamp, width)), F.lit(to_micros(width))
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def session_ends(timestamp: Column | str) -> Column:
    """Return an array of the end times of the twelve half-hourly sliding sessions that contain `timestamp`."""
    step = to_micros(RUN_INTERVAL)
    start = F.unix_micros(floor_time(timestamp, RUN_INTERVAL))
    return F.array(
        *(
            F.timestamp_micros(start + offset)
            for offset in range(step, to_micros(SESSION_DURATION) + 1, step)
        )
    )


def format_utc_timestamp(
    timestamp: Column | str, suffix: str = "+00:00", separator: str = " "
) -> Column:
    """Format a timestamp in UTC with exactly six fractional digits, e.g. `2025-01-31 08:05:09.120000+00:00`."""
    wall_clock = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + (
        F.lit(SECOND) * period_number(timestamp, SECOND)
    )
    fraction = F.pmod(F.unix_micros(timestamp), F.lit(to_micros(SECOND))).cast("string")
    return F.concat(
        F.replace(wall_clock.cast("string"), F.lit(" "), F.lit(separator)),
        F.lit("."),
        F.lpad(fraction, 6, "0"),
        F.lit(suffix),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input."""

    def matches(*patterns: str) -> Column:
        return text.rlike("".join(patterns) + r"\z")

    # Spark needs seconds and an offset. Check the most common format first so most rows evaluate one regex.
    normalized = (
        F.when(matches(_DATE, _MINUTES, _SECONDS), F.concat(text, F.lit("Z")))
        .when(matches(_DATE, _MINUTES, _SECONDS, _UTC_OFFSET_PATTERN), text)
        .when(matches(_DATE, _MINUTES), F.concat(text, F.lit(":00Z")))
        .when(
            matches(_DATE, _MINUTES, _UTC_OFFSET_PATTERN),
            F.regexp_replace(text, _DATE + _MINUTES, "$0:00"),
        )
        .when(matches(_DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")
