"""Input table schemas and readers. Each table is a file or a directory of files at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.columns import LOCATION_HOUR, SERIES_HOUR, WEATHER_VARIABLES
from loadcast.functions.numbers import finite_or_null
from loadcast.operators.groups import Groups

SCHEMAS = {
    "load_series": "series_id bigint, series_name string, location_id bigint",
    "demand_hourly": "series_id bigint, respondent string, period timestamp, value double",
    "weather_hourly": (
        "location_id bigint, period timestamp, "
        + ", ".join(f"{name} double" for name in WEATHER_VARIABLES)
    ),
    "demand_pages": (
        "page_id bigint, pull_id bigint, series_id bigint, respondent string, pulled_at timestamp, "
        "landed_at timestamp, page_offset int, page_length int, body string"
    ),
    "weather_payloads": "payload_id bigint, location_id bigint, pulled_at timestamp, landed_at timestamp, body string",
    "weather_grids": (
        "grid_id bigint, location_id bigint, pulled_at timestamp, start_s bigint, end_s bigint, step_s bigint, "
        "timezone string, "
        + ", ".join(f"{name} array<double>" for name in WEATHER_VARIABLES)
    ),
    "demand_exports": "file_id bigint, series_id bigint, exported_at timestamp, body string",
    "scoring_requests": "request_id bigint, series_id bigint, received_at timestamp, body string",
    "model_versions": (
        "model_id bigint, series_id bigint, run_id bigint, family string, version string, registered_at timestamp, "
        "model_alias string, fit_time_sec double, predict_time_sec double, rmse double, mae double, mape double, "
        "r2 double, intercept double, terms array<struct<feature string, center double, scale double, weight double>>"
    ),
    "tuning_trials": (
        "trial_id bigint, run_id bigint, series_id bigint, family string, trial_number int, params string, "
        "val_mape double"
    ),
    "forecast_log": "model_id bigint, series_id bigint, period timestamp, issued_at timestamp, prediction double",
    "own_holidays": "holiday_date date, holiday_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as stored, using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_finite(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, replacing non-finite numbers with null. Duplicate rows are kept."""
    return nullify_non_finite(read_table(spark, data_dir, name))


def read_deliveries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw payloads, repartitioning for parsing if needed."""
    return repartition_for_parsing(read_table(spark, data_dir, name))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests, including duplicates, repartitioning for parsing if needed."""
    return repartition_for_parsing(
        read_table(spark, data_dir, "scoring_requests"), "request_id"
    )


def read_demand(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the hourly demand ``value`` and any ``extra_cols``, with one row per series and period."""
    return read_series(spark, data_dir, *extra_cols)[0]


def read_series(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> tuple[DataFrame, Groups]:
    """Return the ``read_demand`` rows along with the measured ``Groups`` for their series.

    Downstream per-series operations reuse the deduplication shuffle.
    """
    demand_df = read_finite(spark, data_dir, "demand_hourly").select(
        *SERIES_HOUR, "value", *extra_cols
    )
    series_groups = Groups.measure(demand_df, ["series_id"])
    return series_groups.distinct(demand_df), series_groups


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read hourly weather, deduplicated by location and period."""
    return read_finite(spark, data_dir, "weather_hourly").dropDuplicates(
        list(LOCATION_HOUR)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream."""
    # By default a file stream silently skips files that were written over a week before the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # A file stream requires a directory or a glob. The braces make the path a glob, which also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def repartition_for_parsing(raw_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition raw payloads to use all cores. Skip the shuffle if the scan already has enough partitions.

    Payloads compress so well that a few input splits can hold a lot of parsing work. Partitioning by ``keys`` avoids
    a downstream shuffle on those keys.
    """
    parallelism = raw_df.sparkSession.sparkContext.defaultParallelism
    return (
        raw_df.repartition(parallelism, *keys)
        if raw_df.rdd.getNumPartitions() < parallelism
        else raw_df
    )
