"""Recursive multi-step forecasting with autoregressive models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from loadcast.columns import FEATURES, LABEL, LOCATION_HOUR
from loadcast.functions.clock import add_hours
from loadcast.operators.champions import linear_predictor
from loadcast.operators.features import NEW_YORK, Locale, add_hour_features
from loadcast.operators.groups import top_n_per_group
from loadcast.operators.joins import join_dimension
from loadcast.operators.lags import TABLE_HISTORY
from loadcast.sinks.scratch import materialize

_LAGS = TABLE_HISTORY.lag_columns
_MEANS = TABLE_HISTORY.mean_columns
_EXOGENOUS_FEATURES = tuple(
    name for name in FEATURES if name not in _LAGS and name not in _MEANS
)


def recursive_forecast(
    load_history: DataFrame,
    weather_forecast: DataFrame,
    models: DataFrame,
    n_steps: int,
    locale: Locale = NEW_YORK,
) -> DataFrame:
    """Return ``last_period`` and the subsequent hourly ``predictions`` for each series that has a model.

    ``load_history`` contains past hourly load with its ``location_id``, and ``weather_forecast`` the assumed weather
    per location and period. Each prediction is fed back into the lags and rolling means of later hours. The forecast
    stops before the first hour with missing weather or a null feature.

    Calendar and weather features are exogenous, so their contribution is computed for all hours at once. The recursion
    is then an array fold over a week of readings in one row per series, instead of one Spark job per hour.
    """
    latest_df = top_n_per_group(
        load_history, ["series_id"], [desc("period")], TABLE_HISTORY.reach, "age"
    )
    lookback_df = latest_df.groupBy("series_id", "location_id").agg(
        F.max("period").alias("last_period"),
        sort_array(collect_list(struct("period", LABEL)))[LABEL].alias("readings"),
    )
    origins_df = materialize(lookback_df.join(models, "series_id"))

    future_df = origins_df.drop("readings").withColumn(
        "horizon", explode(sequence(lit(1), lit(n_steps)))
    )
    future_df = future_df.withColumn("period", add_hours("last_period", col("horizon")))
    future_df = join_dimension(future_df, weather_forecast, LOCATION_HOUR, "left")
    exogenous_term = struct(
        "horizon", linear_predictor(_EXOGENOUS_FEATURES).alias("value")
    )
    exogenous_df = (
        add_hour_features(future_df, locale)
        .groupBy("series_id")
        .agg(sort_array(collect_list(exogenous_term))["value"].alias("known_parts"))
    )

    # A null prediction makes every later rolling mean null, so dropping nulls leaves no gaps.
    predictions = array_compact(
        F.slice(
            aggregate("known_parts", "readings", _append_next_prediction),
            -n_steps,
            n_steps,
        )
    )
    return origins_df.join(exogenous_df, "series_id").select(
        "series_id", "model_id", "last_period", predictions.alias("predictions")
    )


def _append_next_prediction(readings: Column, known_part: Column) -> Column:
    features = {
        name: try_element_at(readings, lit(-lag)) for name, lag in _LAGS.items()
    }
    for name, window_size in _MEANS.items():
        total = aggregate(
            F.slice(readings, -window_size, window_size),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        features[name] = when(array_size(readings) >= window_size, total / window_size)
    terms = (
        col("slopes")[FEATURES.index(name)] * value for name, value in features.items()
    )
    return concat(readings, array(sum(terms, known_part)))
