"""Column expressions for timetable times and capture timestamps.

Timetable times are wall-clock times, so they use `TIMESTAMP_NTZ` and are unaffected by daylight
saving. No expression depends on the session time zone or raises on malformed strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    split_part,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from lateline.functions.columns import ColumnOrName, as_column

# The timetable's time zone.
TIME_ZONE = "Europe/Zurich"
# Placeholder shown in messages for an unknown time.
NO_TIME = "N/A"

# H:M:S with one or two digits each. The hour may exceed 23 in service times, but not clock times.
_SERVICE_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5]?[0-9]:[0-5]?[0-9]\z"
_CLOCK_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def _parse_seconds_if_matches(pattern: str, time: ColumnOrName) -> Column:
    text = as_column(time)
    hours = substring_index(text, ":", 1).try_cast("int")
    minutes = split_part(text, lit(":"), lit(2)).try_cast("int")
    seconds = substring_index(text, ":", -1).try_cast("int")
    return when(text.rlike(pattern), hours * 3600 + minutes * 60 + seconds)


def service_seconds(time: ColumnOrName) -> Column:
    """Parse H:M:S as seconds since midnight of the service day (below 360,000); null if invalid."""
    return _parse_seconds_if_matches(_SERVICE_TIME_PATTERN, time)


def clock_seconds(time: ColumnOrName) -> Column:
    """Parse a time like `service_seconds`, but also return null for 24:00:00 or later."""
    return _parse_seconds_if_matches(_CLOCK_TIME_PATTERN, time)


def apply_delay(scheduled: ColumnOrName, delay_s: ColumnOrName) -> Column:
    """Add signed seconds to a timestamp, possibly changing its date; null if either is null."""
    return as_column(scheduled) + expr("INTERVAL 1 SECOND") * as_column(delay_s)


def time_after_midnight(day: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the wall-clock timestamp `seconds` after the start of `day`."""
    return apply_delay(as_column(day).cast("timestamp_ntz"), seconds)


def scheduled_time(day: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine `day` with a timetable time; null if the time is invalid or is 24:00:00 or later."""
    return time_after_midnight(day, clock_seconds(time))


def local_time(instant: ColumnOrName, zone: str = TIME_ZONE) -> Column:
    """Convert an instant to wall-clock time in `zone`."""
    # Offsetting from the epoch avoids a cast via the session time zone, where an hour can repeat.
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    micros = unix_micros(from_utc_timestamp(instant, zone))
    return epoch + expr("INTERVAL '0.000001' SECOND") * micros


def service_date(captured_at: ColumnOrName, zone: str = TIME_ZONE) -> Column:
    """Return a poll's local date, used instead of the current date to keep replays deterministic."""
    seconds = unix_seconds(from_utc_timestamp(captured_at, zone))
    return date_from_unix_date(floor(seconds / 86_400).cast("int"))


def day_number(instant: ColumnOrName) -> Column:
    """Return the number of days from the Unix epoch to an instant, in UTC."""
    return floor(unix_seconds(instant) / 86_400)


def calendar_date(start_date: ColumnOrName) -> Column:
    """Parse an eight-digit yyyyMMdd date; null if it is invalid or before year 1."""
    text = as_column(start_date)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def format_clock_time(time: ColumnOrName) -> Column:
    """Format a wall-clock time as HH:MM, truncating seconds, or as N/A if it is null."""
    # `date_format` would shift a time that falls in the session time zone's daylight saving gap.
    time_of_day = substring_index(as_column(time).cast("string"), " ", -1)
    return coalesce(time_of_day.substr(1, 5), lit(NO_TIME))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def time_bucket_start(instant: ColumnOrName, bucket_size_s: int) -> Column:
    """Return the start of the epoch-aligned, fixed-size time bucket that contains an instant."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(bucket_size_s * 1_000_000)))
