"""Exploratory data analysis of the raw history and of load distributions, gaps and seasonality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    lit,
    pmod,
    try_divide,
)

from loadcast.columns import FEATURES, LABEL, SERIES_HOUR, WEATHER_VARIABLES
from loadcast.functions.clock import epoch_hour, utc_month
from loadcast.operators import profile
from loadcast.operators.features import add_local_time
from loadcast.operators.joins import join_dimension
from loadcast.operators.series import (
    summarize_daily,
    find_gaps,
    outlier_side,
    find_peak_days,
    compute_quartiles,
    fill_missing_days,
)
from loadcast.plans.features import derive_features
from loadcast.sinks import layout
from loadcast.sinks.scratch import cached, materialize
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.demand_csv import (
    CSV_FIELDS,
    ECHOED_FIELDS,
    accepted_lines,
    export_lines,
)
from loadcast.sources.tables import (
    read_deliveries,
    read_demand,
    read_finite,
    read_series,
    read_weather,
)

DEMAND_TYPE_NAME = "Demand"


def explore_demand_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize each series in the raw CSV history: row count, coverage, record types, mean load and peak daily mean.

    Also writes the daily means and a staged copy without the columns that only repeat request parameters.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    is_demand = col("type_name") == DEMAND_TYPE_NAME
    rows = _read_export_history(spark, data_dir).select(
        "file_id", *SERIES_HOUR, "value", is_demand.alias("is_demand")
    )
    with cached(rows):
        warehouse.table(layout.STAGED_HISTORY).replace(rows.drop("is_demand"))
        # Count distinct hours with a bitmask (one bit per hour of the day) to avoid a second shuffle.
        hour_bit = call_function(
            "shiftleft", lit(1), pmod(epoch_hour("period"), 24).cast("int")
        )
        daily = materialize(
            summarize_daily(
                rows,
                ["series_id"],
                count("*").alias("n_rows"),
                bit_count(bit_or(hour_bit)).alias("n_hours"),
                F.min("period").alias("first_period"),
                F.max("period").alias("last_period"),
                count_if("is_demand").alias("demand_rows"),
                count_if(~col("is_demand")).alias("other_rows"),
                F.sum("value").alias("total"),
            )
        )
    warehouse.table(layout.HISTORY_DAILY_MEANS).replace(
        fill_missing_days(daily, ["series_id"])
    )

    first = F.min("first_period")
    last = F.max("last_period")
    return daily.groupBy("series_id").agg(
        F.sum("n_rows").alias("n_rows"),
        first.alias("first_period"),
        last.alias("last_period"),
        (epoch_hour(last) - epoch_hour(first) + 1 - F.sum("n_hours")).alias(
            "missing_hours"
        ),
        F.sum(col("n_rows") - col("n_values")).alias("null_values"),
        F.sum("demand_rows").alias("demand_rows"),
        F.sum("other_rows").alias("other_rows"),
        try_divide(F.sum("total"), F.sum("n_values")).alias("mean_value"),
        F.max("mean_value").alias("peak_daily_mean"),
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value in the raw history's text columns to detect unexpected record types and labels."""
    counts = profile.value_counts(_read_export_history(spark, data_dir), ECHOED_FIELDS)
    return counts.filter(col("value").isNotNull()).toDF("column_name", "category", "n")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw file's constant columns, which only repeat request parameters and can be dropped in staging."""
    return profile.find_constant_columns(
        _read_export_history(spark, data_dir), ["file_id"], CSV_FIELDS
    )


def daily_mean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean load per UTC day. Days without readings are included with a null mean."""
    return fill_missing_days(
        summarize_daily(read_demand(spark, data_dir), ["series_id"]), ["series_id"]
    )


def peak_demand_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the UTC day with the highest mean load for each series."""
    return find_peak_days(
        summarize_daily(read_demand(spark, data_dir), ["series_id"]), ["series_id"]
    )


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts, range, mean, stddev and quartiles for the stored load and each weather variable."""
    demand_counts = profile.value_counts(read_demand(spark, data_dir), ["value"])
    weather_counts = profile.value_counts(
        read_weather(spark, data_dir), WEATHER_VARIABLES
    )
    return profile.exact_profile(
        demand_counts.unionByName(weather_counts), ["value", *WEATHER_VARIABLES]
    )


def profile_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the label and all features in one pass, with approximate distinct counts and quartiles."""
    features, _ = derive_features(spark, data_dir)
    return profile.approximate_profile(features, [LABEL, *FEATURES])


def demand_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of hourly load per grid operator and UTC month."""
    return (
        _read_non_null_demand(spark, data_dir)
        .groupBy("respondent", utc_month("period").alias("month_start"))
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *profile.approximate_quantiles(
                col("value"), {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
            ),
        )
    )


def demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which a series has missing rows or null values."""
    return find_gaps(*read_series(spark, data_dir))


def demand_outliers(
    spark: SparkSession, data_dir: str, ranges: float = 3.0
) -> DataFrame:
    """Find readings more than ``ranges`` IQRs outside their series' quartiles, e.g. spikes, zeros and sign errors."""
    readings = read_finite(spark, data_dir, "demand_hourly").select(
        *SERIES_HOUR, "value"
    )
    quartiles = compute_quartiles(*read_series(spark, data_dir))
    flagged = join_dimension(readings, quartiles, ["series_id"]).withColumn(
        "side", outlier_side(ranges)
    )
    return flagged.filter(col("side").isNotNull()).distinct()


def seasonal_load_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid operator's load profile by local month, weekend flag and hour of day."""
    return (
        add_local_time(_read_non_null_demand(spark, data_dir))
        .groupBy("respondent", "month", "is_weekend", "hour")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with load, per series."""
    features, _ = derive_features(spark, data_dir)
    return profile.compute_correlations(features, ["series_id"], FEATURES, LABEL)


def pooled_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with load across all series, matching the input of a pooled model."""
    features, _ = derive_features(spark, data_dir)
    return profile.compute_correlations(features, [], FEATURES, LABEL)


def _read_export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_lines(
        export_lines(read_deliveries(spark, data_dir, "demand_exports"))
    )


def _read_non_null_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_demand(spark, data_dir, "respondent").filter(col("value").isNotNull())
