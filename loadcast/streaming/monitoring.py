"""Streaming aggregates of demand and model accuracy.

Each micro-batch recomputes the affected days from all rows seen for them. Incrementing running totals instead would
double-count redelivered readings and could not retract a forecast that is reissued.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    lit,
    sqrt,
    var_pop,
)

from loadcast.columns import LABEL, PREDICTION, SERIES_HOUR
from loadcast.functions.clock import local_midnight, utc_date
from loadcast.functions.metrics import r_squared, relative_error_denominator
from loadcast.operators.joins import join_dimension
from loadcast.operators.latest import get_latest_records
from loadcast.operators.series import summarize_daily
from loadcast.plans.accuracy import join_forecasts_to_actuals
from loadcast.sinks import layout
from loadcast.sinks.scratch import materialize
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.tables import nullify_non_finite, read_finite, stream_table
from loadcast.streaming.runner import CATCH_UP, Pace, run_stream

_MODEL_DAY_KEYS = ["model_id", "day_start"]


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update mean and peak demand per series and UTC day as readings arrive, and return the daily table."""
    warehouse = Warehouse(spark, warehouse_dir)
    readings_table = warehouse.table(layout.SEEN_READINGS)
    daily_table = warehouse.table(layout.DAILY_DEMAND)
    series_day_keys = ["series_id", "day_start"]

    def process_batch(batch_df: DataFrame) -> None:
        readings_table.insert_new(batch_df.distinct())
        partitions = readings_table.partitions_of(batch_df)
        affected_days_df = batch_df.select("series_id", _day_start()).distinct()
        readings_df = join_dimension(
            readings_table.read(partitions).select("*", _day_start()),
            affected_days_df,
            series_day_keys,
            "left_semi",
        )
        daily_df = summarize_daily(
            readings_df,
            series_day_keys,
            count("*").alias("n_hours"),
            F.max("value").alias("max_value"),
        )
        daily_table.upsert(materialize(daily_df))

    stream_df = stream_table(
        spark, data_dir, "demand_hourly", pace.files_per_batch
    ).select(*SERIES_HOUR, "value")
    run_stream(
        "stream_daily_demand",
        nullify_non_finite(stream_df),
        process_batch,
        warehouse,
        pace,
    )
    return daily_table.read().select(
        "series_id", "day", "n_hours", "n_values", "mean_value", "max_value"
    )


def stream_forecast_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update each model's error metrics as forecasts arrive or are reissued, and return the metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    forecasts_table, daily_table, metrics_table = map(
        warehouse.table,
        (layout.LATEST_FORECASTS, layout.DAILY_ERRORS, layout.FORECAST_METRICS),
    )

    def process_batch(batch_df: DataFrame) -> None:
        affected_days_df = materialize(
            batch_df.select("model_id", _day_start()).distinct()
        )
        latest_df = materialize(
            get_latest_records(
                batch_df, forecasts_table.spec.key, forecasts_table.spec.version
            )
        )
        partitions = forecasts_table.partitions_of(latest_df)
        forecasts_table.upsert(latest_df)

        forecasts_df = join_dimension(
            forecasts_table.read(partitions).select("*", _day_start()),
            affected_days_df,
            _MODEL_DAY_KEYS,
            "left_semi",
        )
        demand_df = read_finite(spark, data_dir, "demand_hourly").filter(
            _within_days(affected_days_df)
        )
        forecast_actuals_df = join_forecasts_to_actuals(
            forecasts_df, demand_df.dropDuplicates(list(SERIES_HOUR))
        )
        # A day with no forecast/actual pairs left still gets a row, so null sums overwrite its stale ones.
        daily_table.upsert(
            materialize(
                affected_days_df.join(
                    _aggregate_daily_errors(forecast_actuals_df),
                    _MODEL_DAY_KEYS,
                    "left",
                )
            )
        )

        model_ids_df = affected_days_df.select("model_id").distinct()
        daily_errors_df = join_dimension(
            daily_table.read(daily_table.partitions_of(model_ids_df)),
            model_ids_df,
            ["model_id"],
            "left_semi",
        )
        metrics_table.upsert(materialize(_merge_daily_metrics(daily_errors_df)))

    stream_df = nullify_non_finite(
        stream_table(spark, data_dir, "forecast_log", pace.files_per_batch)
    )
    run_stream("stream_forecast_metrics", stream_df, process_batch, warehouse, pace)
    return metrics_table.read().filter(col("n") > 0)


def _day_start() -> Column:
    return local_midnight(utc_date("period"), "UTC").alias("day_start")


def _within_days(days_df: DataFrame) -> Column:
    """Build a range filter on ``period`` covering the given days. Literal bounds allow Parquet predicate pushdown."""
    day = utc_date("day_start")
    start_date, end_date_exclusive = days_df.agg(
        F.min(day), date_add(F.max(day), 1)
    ).first()
    start, end = (
        local_midnight(lit(bound).cast("date"), "UTC")
        for bound in (start_date, end_date_exclusive)
    )
    return (col("period") >= start) & (col("period") < end)


def _aggregate_daily_errors(forecast_actuals_df: DataFrame) -> DataFrame:
    """Compute partial aggregates per model and day, which can be merged into metrics for any set of days."""
    error = col(LABEL) - col(PREDICTION)
    return forecast_actuals_df.groupBy(*_MODEL_DAY_KEYS).agg(
        count("*").alias("n"),
        F.sum(error * error).alias("squared_errors"),
        F.sum(F.abs(error)).alias("absolute_errors"),
        F.sum(F.abs(error) / relative_error_denominator(col(LABEL))).alias(
            "relative_errors"
        ),
        avg(LABEL).alias("mean_reading"),
        var_pop(LABEL).alias("reading_variance"),
        F.min(LABEL).alias("min_reading"),
        F.max(LABEL).alias("max_reading"),
    )


def _merge_daily_metrics(daily_errors_df: DataFrame) -> DataFrame:
    """Merge daily aggregates into per-model metrics. The readings' variance is within-day plus between-day variance."""
    n = col("n")
    model_window = Window.partitionBy("model_id")
    overall_mean = F.sum(n * col("mean_reading")).over(model_window) / F.sum(n).over(
        model_window
    )
    sum_of_squares = n * (
        col("reading_variance") + F.pow(col("mean_reading") - overall_mean, 2)
    )

    def compute_mean(sum_col: str) -> Column:
        return F.sum(sum_col) / F.sum(n)

    is_constant = F.min("min_reading") == F.max("max_reading")
    return (
        daily_errors_df.withColumn("scatter", sum_of_squares)
        .groupBy("model_id")
        .agg(
            coalesce(F.sum(n), lit(0)).alias("n"),
            sqrt(compute_mean("squared_errors")).alias("rmse"),
            compute_mean("absolute_errors").alias("mae"),
            compute_mean("relative_errors").alias("mape"),
            r_squared(
                compute_mean("squared_errors"), compute_mean("scatter"), is_constant
            ).alias("r2"),
        )
    )
