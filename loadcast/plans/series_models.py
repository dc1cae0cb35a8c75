"""Training and evaluation of per-series linear models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from loadcast.columns import FEATURES, LABEL, SIGNIFICANT_FEATURES
from loadcast.functions.json_bodies import parse_body
from loadcast.functions.metrics import METRICS, error_metrics
from loadcast.functions.numbers import parse_decimal
from loadcast.models.family import SEED, latin_hypercube
from loadcast.models.linear import LinearFit, elastic_net, fit_least_squares
from loadcast.models.linear_families import ElasticNet, LeastSquares
from loadcast.models.moments import Moments
from loadcast.models.per_series import MIN_TRAINING_ROWS, fit_each_series
from loadcast.models.series_registry import SeriesRegistry
from loadcast.operators.champions import to_coefficient_form, should_promote, predict
from loadcast.operators.joins import with_join_hint
from loadcast.operators.latest import get_latest_records
from loadcast.operators.splits import TEST, TUNE_TRAIN, TUNE_VAL, is_training
from loadcast.plans.features import materialize_usable_rows
from loadcast.plans.selection import best_trials
from loadcast.plans.training import N_TRIALS
from loadcast.sinks import layout
from loadcast.sinks.scratch import materialize
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.tables import read_table

_ERROR_METRICS = ("rmse", "mae", "mape")


def ols_per_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit an OLS model on each series' training rows, write the models, and return their test metrics."""
    features_df = materialize_usable_rows(spark, data_dir)
    fitted = fit_each_series(
        features_df.filter(is_training()), _fit_linear_model, clustered=True
    )
    models = Warehouse(spark, warehouse_dir).table(layout.SERIES_OLS).replace(fitted)

    label_varies = (F.min(LABEL) < F.max(LABEL)).alias("varies")
    return _with_test_errors(
        models, features_df, *error_metrics("r2"), label_varies
    ).select(
        "series_id",
        "n_train",
        "n_test",
        array_size("terms").alias("n_features"),
        *_ERROR_METRICS,
        when(col("varies"), col("r2")).alias("r2"),
    )


def refit_best_elastic_net(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refit each series' elastic net with its best logged penalty, write the models, and return their test metrics."""
    features_df = materialize_usable_rows(spark, data_dir)
    fitted = fit_each_series(
        features_df.filter(is_training()),
        _fit_linear_model,
        _get_best_penalties(spark, data_dir),
        clustered=True,
    )
    models = (
        Warehouse(spark, warehouse_dir)
        .table(layout.SERIES_ELASTIC_NETS)
        .replace(fitted)
    )
    evaluated = _with_test_errors(models, features_df)
    return evaluated.select(
        "series_id",
        "trial_id",
        "alpha",
        "l1_ratio",
        "n_train",
        "n_test",
        *_ERROR_METRICS,
    )


def retrain_series_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_trials: int = N_TRIALS,
) -> DataFrame:
    """Fit and register OLS and a tuned elastic net per series, and promote the better one if it beats the incumbent.

    The incumbent is re-evaluated on the same test rows, since its logged error was measured on different data. Returns
    both models for each series with at least a week of training rows and a row in each split. Other series keep their
    alias and are listed in ``series_models/too_few_rows``. All trials across all series share one training pass and
    one validation pass.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    features_df = materialize_usable_rows(spark, data_dir)
    registry = SeriesRegistry(warehouse, data_dir)
    run_id = registry.next_id("run_id")

    split_counts = {
        split: count_if(col("split") == split) for split in (TUNE_TRAIN, TUNE_VAL, TEST)
    }
    n_train = split_counts[TUNE_TRAIN] + split_counts[TUNE_VAL]
    has_enough_rows = (n_train >= MIN_TRAINING_ROWS) & (
        least(*split_counts.values()) > 0
    )
    eligible_series = materialize(
        features_df.groupBy("series_id")
        .agg(has_enough_rows.alias("enough"))
        .filter("enough")
        .select("series_id")
    )
    skipped_series = (
        read_table(spark, data_dir, "load_series")
        .select("series_id")
        .join(eligible_series, "series_id", "left_anti")
    )
    n_skipped = warehouse.table(layout.UNTRAINED_SERIES).replace(skipped_series).count()

    trials = materialize(
        _tune_each_series(features_df, eligible_series, n_trials).withColumn(
            "run_id", lit(run_id).cast("long")
        )
    )
    warehouse.table(layout.SERIES_TRIALS).upsert(trials)
    best_trial = F.min(struct("val_mape", "trial_number", "alpha", "l1_ratio")).alias(
        "best"
    )
    tuned_params = (
        trials.groupBy("series_id")
        .agg(best_trial)
        .select("series_id", lit(ElasticNet.name).alias("family"), "best.*")
    )
    model_params = tuned_params.unionByName(
        eligible_series.withColumn("family", lit(LeastSquares.name)),
        allowMissingColumns=True,
    )
    models = materialize(
        fit_each_series(
            features_df.filter(is_training()),
            _fit_linear_model,
            model_params,
            clustered=True,
        )
    )

    evaluated = materialize(
        _compare_with_champions(models, features_df.filter(~is_training()), registry)
    )
    registry.add_run(run_id, evaluated)
    run_summary = {
        "run_id": run_id,
        "too_few_rows": n_skipped,
        "promoted": evaluated.filter("promoted").count(),
    }
    warehouse.report("retrain_series_models", run_summary)
    model_columns = (
        "series_id",
        "family",
        "n_train",
        "n_test",
        "alpha",
        "l1_ratio",
        "val_mape",
    )
    return evaluated.select(
        *model_columns,
        *_ERROR_METRICS,
        "is_best",
        "incumbent_id",
        "incumbent_mape",
        "promoted",
    )


def _fit_linear_model(moments: Moments, series: dict) -> LinearFit:
    """Fit an elastic net if ``alpha`` is set for the series, otherwise fit OLS."""
    if series.get("alpha") is None:
        return fit_least_squares(moments, SIGNIFICANT_FEATURES)
    return elastic_net(moments, FEATURES, series["alpha"], series["l1_ratio"])


def _tune_each_series(
    features_df: DataFrame, series: DataFrame, n_trials: int
) -> DataFrame:
    """Run one hyperparameter search and return ``val_mape`` for each series and candidate penalty."""
    candidates = latin_hypercube(ElasticNet.space, n_trials, SEED)
    penalties = array(
        *(
            struct(*(lit(value).alias(name) for name, value in params.items()))
            for params in candidates
        )
    )
    trial_params = series.select(
        "series_id", posexplode(penalties).alias("trial_number", "penalty")
    )
    trial_params = trial_params.select("series_id", "trial_number", "penalty.*")
    train_df = features_df.filter(col("split") == TUNE_TRAIN)
    models = materialize(
        to_coefficient_form(
            fit_each_series(
                train_df, _fit_linear_model, trial_params, min_rows=1, clustered=True
            )
        )
    )
    predictions = predict(
        features_df.filter(col("split") == TUNE_VAL), with_join_hint(models)
    )
    return (
        predictions.groupBy(*trial_params.columns)
        .agg(*error_metrics("mape"))
        .withColumnRenamed("mape", "val_mape")
    )


def _compare_with_champions(
    models: DataFrame, test_df: DataFrame, registry: SeriesRegistry
) -> DataFrame:
    """Add test metrics, the incumbent's ID and test MAPE, and the ``is_best`` and ``promoted`` flags to each model."""
    candidates = to_coefficient_form(
        models.select("series_id", "family", "intercept", "terms")
    ).unionByName(
        registry.in_service().select(
            "series_id", lit("incumbent").alias("family"), "offset", "slopes"
        )
    )
    grouped_predictions = predict(test_df, with_join_hint(candidates)).groupBy(
        "series_id", "family"
    )
    mape = col("mape")
    is_incumbent = col("family") == "incumbent"
    series_window = Window.partitionBy("series_id")
    rank = row_number().over(
        series_window.orderBy(is_incumbent, mape, col("family") != LeastSquares.name)
    )
    metrics = grouped_predictions.agg(
        count("*").alias("n_test"), *error_metrics(*METRICS)
    ).withColumns(
        {
            "is_best": rank == 1,
            "incumbent_mape": F.max(when(is_incumbent, mape)).over(series_window),
        }
    )
    incumbents = registry.holders().select(
        "series_id", col("model_id").alias("incumbent_id")
    )
    evaluated = models.join(metrics, ["series_id", "family"]).join(
        incumbents, "series_id", "left"
    )
    return evaluated.withColumn(
        "promoted", col("is_best") & should_promote(mape, col("incumbent_mape"))
    )


def _get_best_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best penalty from each series' latest successful search.

    Penalties without an L2 term are excluded, since that term guarantees a unique solution.
    """
    searches = best_trials(spark, data_dir).filter(
        (col("family") == "elastic_net") & col("trial_id").isNotNull()
    )
    params = parse_body(col("params"), "struct<alpha: string, l1_ratio: string>")
    penalties = get_latest_records(searches, ["series_id"], ["run_id"]).select(
        "series_id",
        "trial_id",
        *(parse_decimal(params[name]).alias(name) for name in ("alpha", "l1_ratio")),
    )
    return penalties.filter("alpha > 0 AND l1_ratio >= 0 AND l1_ratio < 1")


def _with_test_errors(
    models: DataFrame, features_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    coefficients = to_coefficient_form(models.select("series_id", "intercept", "terms"))
    predictions = predict(
        features_df.filter(~is_training()), with_join_hint(coefficients)
    )
    metrics = predictions.groupBy("series_id").agg(
        count("*").alias("n_test"), *error_metrics(*_ERROR_METRICS), *extra_aggs
    )
    return models.join(metrics, "series_id")
