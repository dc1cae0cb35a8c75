"""Jobs that build the feature table, individual feature groups and training splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from loadcast.columns import (
    FEATURES,
    LABEL,
    LOCATION_HOUR,
    SERIES_HOUR,
    WEATHER_VARIABLES,
)
from loadcast.functions.clock import LOCAL_ZONE, local_date
from loadcast.operators.features import (
    add_calendar_features,
    add_weather_features,
    build_features,
    flag_holidays,
    all_not_null,
    build_holiday_calendar,
    join_weather,
)
from loadcast.operators.groups import Groups, top_n_per_group
from loadcast.operators.joins import with_join_hint
from loadcast.operators.lags import (
    CLOCK_HISTORY,
    DAY_AHEAD_HISTORY,
    TABLE_HISTORY,
    History,
)
from loadcast.operators.scaling import fit_scalers, standardize
from loadcast.operators.splits import (
    is_training,
    is_usable,
    has_full_history,
    split_at_global_cutoffs,
    split_each_series,
)
from loadcast.plans.feature_table import FeatureTable
from loadcast.plans.ingestion import ingest_feeds
from loadcast.sinks import layout
from loadcast.sinks.scratch import materialize
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.demand_pages import LOOKBACK_HOURS
from loadcast.sources.tables import (
    read_demand,
    read_finite,
    read_series,
    read_table,
    read_weather,
)
from loadcast.sources.weather_payloads import PAST_DAYS


def derive_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Groups]:
    """Lazily compute features from the input tables; also return the series groups for later window operations."""
    demand = read_finite(spark, data_dir, "demand_hourly")
    series_groups = Groups.measure(demand, ["series_id"])
    locations = read_table(spark, data_dir, "load_series")
    weather = read_finite(spark, data_dir, "weather_hourly")
    return build_features(demand, locations, weather, series_groups), series_groups


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    zone: str | None = None,
    base_fahrenheit: float | None = None,
) -> DataFrame:
    """Join demand to weather, derive the 22 features, write the feature table and return it.

    Builds from the live tables when they exist, preserving ingested and backfilled hours. The time ``zone`` and
    degree-hour base temperature are persisted for later builds and refreshes; they are initially New York and 65 F.
    """
    feature_table = FeatureTable(Warehouse(spark, warehouse_dir), data_dir)
    overrides = {"zone": zone, "base_fahrenheit": base_fahrenheit}
    feature_table.change_locale(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    features = feature_table.rebuild()
    feature_table.spans()
    return features


def refresh_features_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
    past_days: int = PAST_DAYS,
    feed_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Ingest both feeds, then refresh and return only the feature rows affected by changed readings.

    This includes readings changed by a backfill or any other job since the last refresh.
    """
    feature_table = FeatureTable(Warehouse(spark, warehouse_dir), data_dir)
    feature_table.build_if_absent()
    ingest_feeds(
        feature_table.warehouse, data_dir, lookback_hours, past_days, feed_zone
    )
    return feature_table.catch_up()


def join_demand_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each series' demand to its location's weather on the UTC hour, write the result and return it."""
    locations = read_table(spark, data_dir, "load_series")
    joined_df = join_weather(
        read_demand(spark, data_dir, "respondent"),
        locations,
        read_weather(spark, data_dir),
    )
    table = Warehouse(spark, warehouse_dir).table(layout.JOINED)
    return table.replace(
        joined_df.select(
            *SERIES_HOUR, "respondent", "location_id", LABEL, *WEATHER_VARIABLES
        )
    )


def weather_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per series, the demand hours dropped by the weather join and the range that needs a weather backfill."""
    weather = read_weather(spark, data_dir).select(
        *LOCATION_HOUR, all_not_null(WEATHER_VARIABLES).alias("complete")
    )
    joined_df = join_weather(
        _read_demand_keys(spark, data_dir),
        read_table(spark, data_dir, "load_series"),
        weather,
        "left",
    )
    unmatched_period = when(col("complete").isNull(), col("period"))
    return joined_df.groupBy("series_id", "location_id").agg(
        count("*").alias("demand_hours"),
        count("complete").alias("matched_hours"),
        count(unmatched_period).alias("unmatched_hours"),
        count_if(~col("complete")).alias("incomplete_hours"),
        F.min(unmatched_period).alias("first_unmatched"),
        F.max(unmatched_period).alias("last_unmatched"),
    )


def us_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and observed US federal holidays for the years covered by the demand data."""
    return build_holiday_calendar(read_table(spark, data_dir, "demand_hourly"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local-time calendar, holiday and cyclical features for each demand hour."""
    calendar_df = add_calendar_features(_read_demand_keys(spark, data_dir))
    return calendar_df.select(
        *SERIES_HOUR, *(name for name in FEATURES if name in calendar_df.columns)
    )


def own_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each demand hour using a custom holiday calendar instead of the federal one."""
    demand_hours = _read_demand_keys(spark, data_dir).withColumn(
        "local_date", local_date("period")
    )
    flagged_df = flag_holidays(
        demand_hours, read_table(spark, data_dir, "own_holidays")
    )
    return flagged_df.select(*SERIES_HOUR, "local_date", "is_holiday")


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rain and snow flags and heating and cooling degree hours for each weather hour."""
    return add_weather_features(read_weather(spark, data_dir)).drop(*WEATHER_VARIABLES)


def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-based daily and weekly lags and trailing means per series, as in the feature table."""
    return _build_history_features(spark, data_dir, TABLE_HISTORY)


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and trailing means by elapsed hours, so they stay aligned when a series has gaps."""
    return _build_history_features(spark, data_dir, CLOCK_HISTORY)


def day_ahead_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and trailing means using only readings available a day before the target hour."""
    return _build_history_features(spark, data_dir, DAY_AHEAD_HISTORY)


def respondent_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the load zones into one hourly series per grid operator, and derive its lags and trailing means."""
    totals = materialize(
        read_demand(spark, data_dir, "respondent")
        .groupBy("respondent", "period")
        .agg(count("value").alias("n_series"), F.sum("value").alias(LABEL))
    )
    return TABLE_HISTORY.add_to(totals, Groups.measure(totals, ["respondent"]))


def first_rows_preview(
    spark: SparkSession, data_dir: str, n_rows: int = 5
) -> DataFrame:
    """Return each series' first feature rows with a full week of history, as a preview or model input example."""
    features, _ = derive_features(spark, data_dir)
    preview_df = top_n_per_group(
        features.filter(has_full_history()),
        ["series_id"],
        ["period"],
        n_rows,
        "position",
    )
    return preview_df.select("series_id", "position", "period", LABEL, *FEATURES)


def warmup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature rows dropped per series for lacking a full week of history (exactly 168 for a clean series)."""
    features, _ = derive_features(spark, data_dir)
    dropped_count = count_if(~has_full_history())
    return features.groupBy("series_id").agg(
        count("*").alias("rows_before"),
        dropped_count.alias("rows_dropped"),
        count_if(has_full_history()).alias("rows_kept"),
        count_if(has_full_history() & ~is_usable()).alias("kept_incomplete"),
        (dropped_count == TABLE_HISTORY.reach).alias("as_expected"),
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series chronologically into training and validation sets for tuning, and a test set."""
    return split_each_series(*derive_features(spark, data_dir)).select(
        *SERIES_HOUR, "split", "usable"
    )


def shared_cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all series at two global cutoff timestamps to prevent temporal leakage across series."""
    features, _ = derive_features(spark, data_dir)
    return split_at_global_cutoffs(materialize(features)).select(
        *SERIES_HOUR, "split", "usable"
    )


def standardize_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and save per-series scalers on the training rows, then return all usable rows with z-scored features."""
    usable_df = materialize_usable_rows(spark, data_dir)
    table = Warehouse(spark, warehouse_dir).table(layout.FEATURE_SCALERS)
    scalers = table.replace(fit_scalers(usable_df.filter(is_training()), ["series_id"]))
    return standardize(usable_df, with_join_hint(scalers), ["series_id"]).select(
        *SERIES_HOUR, "split", LABEL, *FEATURES
    )


def materialize_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the usable feature rows with their per-series ``split``, for reuse across fit and transform."""
    return materialize(
        split_each_series(*derive_features(spark, data_dir))
        .filter("usable")
        .drop("usable")
    )


def _read_demand_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_hourly").select(*SERIES_HOUR).distinct()


def _build_history_features(
    spark: SparkSession, data_dir: str, history: History
) -> DataFrame:
    demand, series_groups = read_series(spark, data_dir)
    return history.add_to(demand.withColumnRenamed("value", LABEL), series_groups)
