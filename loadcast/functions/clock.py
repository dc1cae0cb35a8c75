"""Conversions between timestamps and wall-clock times.

Spark extracts timestamp fields in the session time zone. To avoid depending on that setting, wall-clock times are
represented as *wall-clock seconds*: seconds since 1970-01-01 00:00 on the local clock.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    raise_error,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

LOCAL_ZONE = "America/New_York"
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_DATE_HOUR_PATTERN = r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3])"

DstPolicy = Literal["null", "earlier", "later", "raise"]


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / HOUR_SECONDS)


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Convert an ``epoch_hour`` to the timestamp at the start of that hour."""
    return timestamp_seconds(hour * HOUR_SECONDS)


def floor_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return epoch_hour_to_timestamp(epoch_hour(timestamp))


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + hours * (HOUR_SECONDS * 1_000_000))


def is_whole_hour(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls exactly on a UTC hour boundary."""
    return unix_micros(timestamp) % (HOUR_SECONDS * 1_000_000) == 0


def to_wall_clock(timestamp: Column | str, zone: Column | str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock seconds in the given time zone."""
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def wall_clock_date(wall_clock: Column) -> Column:
    """Extract the date from wall-clock seconds."""
    return date_from_unix_date(floor(wall_clock / DAY_SECONDS).cast("int"))


def wall_clock_hour(wall_clock: Column) -> Column:
    """Extract the hour of day (0-23) from wall-clock seconds."""
    return (pmod(wall_clock, DAY_SECONDS) / HOUR_SECONDS).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return wall_clock_date(unix_seconds(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def local_date(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the timestamp's date in the given time zone."""
    return wall_clock_date(to_wall_clock(timestamp, zone))


def format_hour(wall_clock: Column) -> Column:
    """Format wall-clock seconds as ``yyyy-MM-ddTHH``."""
    return concat(
        wall_clock_date(wall_clock).cast("string"),
        lit("T"),
        _zero_pad(wall_clock_hour(wall_clock)),
    )


def format_minute(wall_clock: Column) -> Column:
    """Format wall-clock seconds as ``yyyy-MM-ddTHH:mm``."""
    return concat(
        format_hour(wall_clock),
        lit(":"),
        _zero_pad((pmod(wall_clock, HOUR_SECONDS) / 60).cast("int")),
    )


def parse_utc_hour(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH`` string as a UTC timestamp, returning null if invalid."""
    return when(
        text.rlike(_DATE_HOUR_PATTERN + r"\z"),
        concat(text, lit(":00:00Z")).try_cast("timestamp"),
    )


def parse_wall_clock(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm`` string as wall-clock seconds, returning null if invalid."""
    is_well_formed = text.rlike(_DATE_HOUR_PATTERN + r":[0-5]\d\z")
    return when(
        is_well_formed, unix_seconds(concat(text, lit(":00Z")).try_cast("timestamp"))
    )


def classify_dst_transition(wall_clock: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return ``repeated`` for an ambiguous local time, ``skipped`` for a nonexistent one, and null otherwise."""
    before, after = _candidate_instants(wall_clock, zone)
    valid_before = to_wall_clock(before, zone) == wall_clock
    valid_after = to_wall_clock(after, zone) == wall_clock
    transition_type = when(valid_before, "repeated").otherwise("skipped")
    return when((before != after) & (valid_before == valid_after), transition_type)


def to_instant(
    wall_clock: Column, zone: str = LOCAL_ZONE, on_change: DstPolicy = "null"
) -> Column:
    """Convert wall-clock seconds in the given time zone to a timestamp.

    An ambiguous or nonexistent local time has two candidate timestamps, one for the UTC offset on each side of the DST
    transition. Spark's built-in conversion silently picks one, which can map two local times to the same key. Here,
    ``on_change`` controls how such times are resolved.
    """
    before, after = _candidate_instants(wall_clock, zone)
    valid_before = to_wall_clock(before, zone) == wall_clock
    valid_after = to_wall_clock(after, zone) == wall_clock
    fallback = {
        "null": lit(None),
        "earlier": least(before, after),
        "later": greatest(before, after),
        "raise": raise_error(f"a clock change in {zone} skips or repeats a local time"),
    }[on_change]
    return (
        when((before == after) | (valid_before & ~valid_after), before)
        .when(valid_after & ~valid_before, after)
        .when(wall_clock.isNotNull(), fallback)
    )


def local_midnight(date: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the timestamp at the start of the date in the given time zone."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(date).cast("long") * DAY_SECONDS), zone
    )


def _candidate_instants(wall_clock: Column, zone: str) -> tuple[Column, Column]:
    """Return two candidate timestamps, using the UTC offsets in effect one day earlier and one day later."""

    def apply_offset_at(epoch_seconds: Column) -> Column:
        offset = to_wall_clock(timestamp_seconds(epoch_seconds), zone) - epoch_seconds
        return timestamp_seconds(wall_clock - offset)

    return apply_offset_at(wall_clock - DAY_SECONDS), apply_offset_at(
        wall_clock + DAY_SECONDS
    )


def _zero_pad(value: Column) -> Column:
    return lpad(value.cast("string"), 2, "0")
