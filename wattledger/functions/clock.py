"""Timestamp arithmetic that is independent of the session time zone.

Spark's calendar functions interpret timestamps in the session time zone. These helpers use epoch time
instead, so keys, hours and durations are the same in every session.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.domain import DEFAULT_ZONE

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)


def epoch_period(ts: Column | str, hours: float = 1) -> Column:
    """Return the index of the ``hours``-long period containing ``ts``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / (3600 * hours))


def truncate_to_hour(ts: Column | str) -> Column:
    return F.timestamp_seconds(epoch_period(ts) * 3600)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + hours * MICROS_PER_HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def whole_units_between(
    start: Column | str, end: Column | str, unit_micros: int = MICROS_PER_HOUR
) -> Column:
    """Return the elapsed time in whole units, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(unit_micros)
    )


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(epoch_period(ts, 24).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(epoch_period(ts), F.lit(24))


def format_utc_timestamp(ts: Column | str, with_minutes: bool = False) -> Column:
    """Format a timestamp as ``yyyyMMddHH`` or ``yyyyMMddHHmm`` in UTC."""
    date = utc_date(ts)
    date_digits = F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    digits = date_digits.cast("bigint") * 100 + utc_hour(ts)
    if with_minutes:
        digits = digits * 100 + F.pmod(F.floor(F.unix_seconds(ts) / 60), F.lit(60))
    return F.lpad(digits.cast("string"), 12 if with_minutes else 10, "0")


def local_date(ts: Column | str, zone: Column | str = DEFAULT_ZONE) -> Column:
    return utc_date(F.from_utc_timestamp(ts, zone))


def local_hour(ts: Column | str, zone: Column | str = DEFAULT_ZONE) -> Column:
    return utc_hour(F.from_utc_timestamp(ts, zone))


def local_time_to_utc(
    date: Column | str, time: dt.time = dt.time(), zone: Column | str = DEFAULT_ZONE
) -> Column:
    """Convert a local ``date`` and ``time`` in ``zone`` to a UTC timestamp."""
    seconds = time.hour * 3600 + time.minute * 60 + time.second
    local_ts = F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86_400 + seconds)
    return F.to_utc_timestamp(local_ts, zone)


def day_ahead_cutoff(
    hour: Column | str, due: dt.time, zone: str = DEFAULT_ZONE
) -> Column:
    """Return the day-ahead forecast deadline for an hour: local time ``due`` on the previous day."""
    return local_time_to_utc(F.date_sub(local_date(hour, zone), 1), due, zone)


def local_day_end(date: Column | str, zone: Column | str = DEFAULT_ZONE) -> Column:
    return local_time_to_utc(F.date_add(date, 1), zone=zone)


def local_day_hours(date: Column | str, zone: Column | str = DEFAULT_ZONE) -> Column:
    """Return the number of hours in a local day, which is 23 or 25 on DST transitions."""
    return whole_units_between(
        local_time_to_utc(date, zone=zone), local_day_end(date, zone)
    )


def timestamp_literal(value: dt.datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.UTC))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string to a timestamp, returning null for malformed input or invalid dates.

    Seconds and fractional seconds are optional. Strings without an offset are treated as UTC.
    """
    offset = F.right(text, F.lit(6))
    sign = F.when(offset.startswith("+"), 1).when(offset.startswith("-"), -1)
    offset_minutes = sign * (
        offset.substr(2, 2).cast("bigint") * 60 + offset.substr(5, 2).cast("int")
    )
    suffix_length = F.when(sign.isNotNull(), 6).when(text.endswith("Z"), 1).otherwise(0)
    utc_suffix = F.when(text.substr(17, 1) == ":", "Z").otherwise(":00Z")
    local_ts = F.concat(
        F.left(text, F.length(text) - suffix_length), utc_suffix
    ).try_cast("timestamp")
    micros = (
        F.unix_micros(local_ts)
        - F.coalesce(offset_minutes, F.lit(0)) * MICROS_PER_MINUTE
    )
    # Spark can cast the common format, with seconds and an offset, directly.
    direct_cast = F.when(
        text.substr(20, 1).isin("+", "-", "Z"), text.try_cast("timestamp")
    )
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.coalesce(direct_cast, F.timestamp_micros(micros)),
    )
