"""Accuracy reports for model forecasts, the naive baseline and weather forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    unix_micros,
)

from loadcast.columns import (
    LABEL,
    LOCATION_HOUR,
    PREDICTION,
    SERIES_HOUR,
    WEATHER_VARIABLES,
)
from loadcast.functions.clock import HOUR_SECONDS
from loadcast.functions.metrics import METRICS, error_metrics, mape
from loadcast.models.series_registry import SeriesRegistry
from loadcast.operators.champions import linear_predictor
from loadcast.operators.features import (
    add_local_time,
    add_weather_features,
    all_not_null,
)
from loadcast.operators.joins import join_dimension, split_by_match
from loadcast.operators.latest import get_latest_records
from loadcast.operators.splits import is_training, is_usable, split_each_series
from loadcast.plans.features import derive_features
from loadcast.plans.feeds import parse_weather_arrays
from loadcast.sinks.scratch import materialize
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.tables import read_demand, read_finite, read_table, read_weather


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive 24-hour lag forecast on each series' test set. Every model must beat this baseline."""
    rows = split_each_series(*derive_features(spark, data_dir))
    test_df = rows.filter(~is_training() & col(LABEL).isNotNull())
    return test_df.groupBy("series_id").agg(
        count("*").alias("n"), *error_metrics(*METRICS, predicted="lag_24h")
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE, MAE, MAPE and R-squared, using its latest forecast for each hour with actuals."""
    pairs = _read_forecasts_with_actuals(spark, data_dir)
    return pairs.groupBy("model_id").agg(
        count("*").alias("n"), *error_metrics(*METRICS)
    )


def forecast_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by model family, weekend flag and local hour. Positive bias means underforecasting."""
    families = read_table(spark, data_dir, "model_versions").select(
        "model_id", "family"
    )
    pairs = add_local_time(
        join_dimension(
            _read_forecasts_with_actuals(spark, data_dir), families, ["model_id"]
        )
    )
    return pairs.groupBy("family", "is_weekend", "hour").agg(
        count("*").alias("n"), *error_metrics("bias", "mae", "rmse")
    )


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather forecast error against stored observations, by variable and lead time.

    Models train on observed weather but predict with forecast weather, so this error affects day-ahead accuracy.
    """
    forecasts = (
        parse_weather_arrays(spark, data_dir).filter("is_forecast").drop("local_time")
    )
    deduplicated = get_latest_records(
        forecasts, [*LOCATION_HOUR, "pulled_at"], ["payload_id", "position"]
    )
    observed = read_weather(spark, data_dir).select(
        *LOCATION_HOUR, struct(*WEATHER_VARIABLES).alias("observed")
    )

    lead_hours = ceil(
        (unix_micros("period") - unix_micros("pulled_at")) / (HOUR_SECONDS * 1_000_000)
    )
    variables = (
        struct(
            lit(name).alias("variable"),
            col("observed")[name].alias("stored"),
            col(name).alias("forecast"),
        )
        for name in WEATHER_VARIABLES
    )
    pairs = deduplicated.join(observed.hint("merge"), list(LOCATION_HOUR)).select(
        lead_hours.cast("int").alias("lead_hours"), inline(array(*variables))
    )
    return (
        pairs.filter(all_not_null(["stored", "forecast"]))
        .groupBy("variable", "lead_hours")
        .agg(
            count("*").alias("n"),
            *error_metrics(
                "bias", "mae", "rmse", actual="stored", predicted="forecast"
            ),
        )
    )


def forecast_weather_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the accuracy each series' production model loses when given forecast instead of observed weather.

    Every usable hour with a complete weather forecast is scored twice: with the stored weather, as in training, and
    with its earliest forecast. ``mean_shift`` is the mean absolute difference between the two predictions, in MWh.
    """
    issued = parse_weather_arrays(spark, data_dir).filter(
        col("is_forecast") & all_not_null(WEATHER_VARIABLES)
    )
    sort_key = struct(-unix_micros("pulled_at"), "payload_id", "position")
    earliest = issued.groupBy(*LOCATION_HOUR).agg(
        max_by(struct(*WEATHER_VARIABLES), sort_key).alias("outlook")
    )

    locations = read_table(spark, data_dir, "load_series").select(
        "series_id", "location_id"
    )
    series_forecasts = materialize(
        earliest.join(locations, "location_id").drop("location_id")
    )

    # Few hours have a weather forecast. Filter out the rest before the join to avoid shuffling their features.
    features, _ = derive_features(spark, data_dir)
    candidates, _ = split_by_match(
        features.filter(is_usable()), series_forecasts, SERIES_HOUR
    )
    models = SeriesRegistry(Warehouse(spark, warehouse_dir), data_dir).in_service()
    forecast_hours = join_dimension(candidates, series_forecasts, SERIES_HOUR)
    observed = join_dimension(forecast_hours, models, ["series_id"]).withColumn(
        "observed", linear_predictor()
    )
    swapped = add_weather_features(
        observed.withColumns({name: col("outlook")[name] for name in WEATHER_VARIABLES})
    )
    return (
        swapped.withColumn("forecast", linear_predictor())
        .groupBy("series_id", "model_id")
        .agg(
            count("*").alias("n"),
            *(
                mape(col(LABEL), col(kind)).alias(f"{kind}_weather_mape")
                for kind in ("observed", "forecast")
            ),
            avg(F.abs(col("forecast") - col("observed"))).alias("mean_shift"),
        )
    )


def join_forecasts_to_actuals(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Join forecasts to actuals, keeping rows where both values are non-null.

    ``demand`` must have one row per series and period.
    """
    actuals = demand.select(*SERIES_HOUR, col("value").alias(LABEL))
    return forecasts.join(actuals.hint("merge"), list(SERIES_HOUR)).filter(
        all_not_null([LABEL, PREDICTION])
    )


def _read_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = get_latest_records(
        read_finite(spark, data_dir, "forecast_log"),
        ["model_id", "period"],
        ["issued_at"],
    )
    return join_forecasts_to_actuals(latest, read_demand(spark, data_dir))
