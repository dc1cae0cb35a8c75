"""Daily aggregation, gap detection and outlier detection for load series.

Input readings have one row per series and ``period``, with the measurement in ``value``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    unix_date,
    when,
)

from loadcast.functions.clock import (
    epoch_hour,
    epoch_hour_to_timestamp,
    is_whole_hour,
    utc_date,
)
from loadcast.operators.groups import Groups
from loadcast.operators.quantiles import exact_quantiles

# Absolute tolerance, in MWh, for comparisons against means and outlier thresholds.
TOLERANCE = 1e-6


def summarize_daily(
    readings: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_values``, ``mean_value`` and any extra aggregates for each series and UTC ``day`` that has rows."""
    return readings.groupBy(*keys, utc_date("period").alias("day")).agg(
        count("value").alias("n_values"), avg("value").alias("mean_value"), *extra_aggs
    )


def fill_missing_days(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row with a null mean for each day missing from a series' date range.

    The window holds one row per calendar day, regardless of how many readings the series has.
    """
    day = unix_date("day")
    fill_until = coalesce(
        lead(day).over(Window.partitionBy(*keys).orderBy("day")) - 1, day
    )
    days = daily.withColumn("until", fill_until).withColumn(
        "number", explode(sequence(day, "until"))
    )
    is_original = col("number") == day
    return days.select(
        *keys,
        date_from_unix_date("number").alias("day"),
        when(is_original, col("n_values")).otherwise(0).alias("n_values"),
        when(is_original, col("mean_value")).alias("mean_value"),
    )


def find_peak_days(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' highest daily mean and the earliest day it occurs. The window holds one row per day."""
    peaks = daily.withColumn(
        "peak_mean", F.max("mean_value").over(Window.partitionBy(*keys))
    )
    peak_day = when(col("peak_mean") - col("mean_value") <= TOLERANCE, col("day"))
    return peaks.groupBy(*keys).agg(
        F.min(peak_day).alias("peak_day"),
        F.max("peak_mean").alias("peak_mean"),
        coalesce(min_by("n_values", peak_day), lit(0)).alias("n_values"),
    )


def find_gaps(readings: DataFrame, series: Groups) -> DataFrame:
    """Find the maximal runs of whole hours without a value within each series' span.

    Gaps are measured between consecutive boundaries, without generating the missing hours. A boundary is an hour with
    a value, or the hour just before or after the span. Any rows between two boundaries are the gap's null readings.
    """
    hourly = readings.filter(is_whole_hour("period")).withColumn(
        "hour", epoch_hour("period")
    )
    numbered = series.numbered(hourly, ["hour"], "place", "size")
    row_index = col("place")
    is_first = row_index == 0
    is_last = row_index == col("size") - 1
    offsets = array(
        when(is_first, -1), when(col("value").isNotNull(), 0), when(is_last, 1)
    )
    offset = col("step")
    boundaries = (
        numbered.withColumn("step", explode(offsets))
        .filter(offset.isNotNull())
        .select(
            *series.keys,
            (col("hour") + offset).alias("hour"),
            (row_index + offset).alias("place"),
        )
    )

    def add_gap_sizes(rows: DataFrame, window: WindowSpec) -> DataFrame:
        sources = {"n_hours": "hour", "n_null": "place"}
        return rows.withColumns(
            {
                name: col(src) - lag(src).over(window) - 1
                for name, src in sources.items()
            }
        )

    n_hours = col("n_hours")
    return (
        series.sliding(boundaries, ["hour"], add_gap_sizes, behind=1)
        .filter(n_hours > 0)
        .select(
            *series.keys,
            epoch_hour_to_timestamp(col("hour") - n_hours).alias("gap_start"),
            epoch_hour_to_timestamp(col("hour") - 1).alias("gap_end"),
            "n_hours",
            (n_hours - col("n_null")).alias("n_absent"),
            "n_null",
        )
    )


def compute_quartiles(readings: DataFrame, series: Groups) -> DataFrame:
    """Compute the exact ``q1`` and ``q3`` of each series with at least one non-null value."""
    histogram = (
        readings.filter(col("value").isNotNull()).groupBy(*series.keys, "value").count()
    )
    return exact_quantiles(histogram, series, "value", {"q1": 0.25, "q3": 0.75})


def outlier_side(iqr_multiplier: float) -> Column:
    """Label ``value`` as ``low`` or ``high`` if it is more than ``iqr_multiplier`` IQRs outside ``q1`` and ``q3``."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    return when(value < q1 - margin - TOLERANCE, "low").when(
        value > q3 + margin + TOLERANCE, "high"
    )
