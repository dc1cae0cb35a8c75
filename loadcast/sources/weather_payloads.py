"""Parsing and validation for the weather feed: JSON payloads of parallel arrays in local time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    col,
    concat,
    date_add,
    date_sub,
    exists,
    isnull,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from loadcast.columns import WEATHER_VARIABLES
from loadcast.functions.clock import (
    LOCAL_ZONE,
    DstPolicy,
    local_date,
    local_midnight,
    parse_wall_clock,
    to_instant,
)
from loadcast.functions.evaluation import evaluate_once
from loadcast.functions.json_bodies import get_json_array, is_complete_json, parse_body

_ARRAY_FIELDS = ("time", *WEATHER_VARIABLES)

PAYLOAD_BODY_SCHEMA = (
    "struct<hourly: struct<time: array<string>, "
    + ", ".join(f"{name}: array<double>" for name in WEATHER_VARIABLES)
    + ">>"
)

# A pull covers this many past local days plus the whole current day, whose remaining hours are forecasts.
PAST_DAYS = 2


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into one row with its arrays zipped into ``hours`` and a rejection ``reason``, if any.

    Arrays of unequal length are rejected rather than padded, since their values cannot be aligned with the hours.
    Only rejected payloads keep their ``body``.
    """
    body = col("body")
    parsed_df = payloads.withColumn(
        "hourly", evaluate_once(parse_body(body, PAYLOAD_BODY_SCHEMA)["hourly"])
    )
    parsed_df = parsed_df.withColumn(
        "clock", evaluate_once(transform("hourly.time", parse_wall_clock))
    )

    arrays = [col(f"hourly.{name}") for name in _ARRAY_FIELDS]
    has_overflow = exists(
        concat(*arrays[1:]), lambda value: F.abs(value) == float("inf")
    )
    # Reparse a body that doesn't match the schema as untyped arrays to find which validation check fails first.
    raw_arrays = [get_json_array(body, f"$.hourly.{name}") for name in _ARRAY_FIELDS]
    reason = (
        when(
            col("hourly").isNotNull(),
            _array_validation_error(arrays, col("clock")).when(
                has_overflow, "bad_value"
            ),
        )
        .when(body.isNull(), "no_body")
        .when(~is_complete_json(body), "not_json")
        .otherwise(
            _array_validation_error(
                raw_arrays, transform(raw_arrays[0], parse_wall_clock)
            ).otherwise("bad_value")
        )
    )
    hours = arrays_zip(arrays[0].alias("local_time"), "clock", *arrays[1:])
    return (
        parsed_df.withColumns({"reason": reason, "hours": hours})
        .withColumn("body", when(col("reason").isNotNull(), body))
        .drop("hourly", "clock")
    )


def explode_payload_hours(
    parsed: DataFrame,
    zone: str = LOCAL_ZONE,
    dst_policy: DstPolicy = "null",
    keep_empty: bool = False,
) -> DataFrame:
    """Explode valid payloads into one row per array position, with the resolved timestamp as ``period``.

    With ``keep_empty``, a payload without hours produces one row with a null ``position``.
    """
    valid_df = parsed.filter(col("reason").isNull())
    explode = posexplode_outer if keep_empty else posexplode
    exploded_df = valid_df.select("*", explode("hours").alias("position", "element"))
    hours_df = exploded_df.select("*", "element.*").drop(
        "hours", "element", "reason", "body"
    )
    timestamped_df = hours_df.withColumn(
        "period", evaluate_once(to_instant(col("clock"), zone, dst_policy))
    )
    return timestamped_df.withColumn("is_forecast", col("period") > col("pulled_at"))


def pull_window(
    zone: str = LOCAL_ZONE, past_days: int = PAST_DAYS
) -> tuple[Column, Column]:
    """Return the local midnights that start and end the date range requested by a pull."""
    pull_date = local_date("pulled_at", zone)
    return local_midnight(date_sub(pull_date, past_days), zone), local_midnight(
        date_add(pull_date, 1), zone
    )


def judge_hours(
    parsed: DataFrame,
    zone: str = LOCAL_ZONE,
    past_days: int = PAST_DAYS,
    keep_empty: bool = False,
) -> DataFrame:
    """Return ``explode_payload_hours`` with a ``verdict``: ``unresolved``, ``outside_window``, ``forecast`` or ``kept``."""
    start, end = pull_window(zone, past_days)
    period = col("period")
    verdict = (
        when(period.isNull(), "unresolved")
        .when((period < start) | (period >= end), "outside_window")
        .when(col("is_forecast"), "forecast")
        .otherwise("kept")
    )
    hours_df = explode_payload_hours(parsed, zone, keep_empty=keep_empty)
    return hours_df.withColumn("verdict", when(col("position").isNotNull(), verdict))


def _array_validation_error(arrays: list[Column], local_times: Column) -> Column:
    sizes = F.array(*(array_size(array) for array in arrays))
    return (
        when(exists(sizes, isnull), "missing_array")
        .when(array_size(array_distinct(sizes)) > 1, "unequal_arrays")
        .when(exists(local_times, isnull), "bad_time")
    )
