"""Tests for the tree and kernel model families, hyperparameter tuning, the registry and prediction attribution."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)

from loadcast.columns import FEATURES, LABEL, PREDICTION, SERIES_HOUR
from loadcast.functions.metrics import error_metrics
from loadcast.models.dataset import Dataset
from loadcast.models.family import SEED, FittedModel
from loadcast.models.kernel_family import KernelSVR
from loadcast.models.linear_families import ElasticNet, LeastSquares
from loadcast.models.registry import ModelRegistry
from loadcast.models.tree_families import BoostedTrees, RandomForest
from loadcast.operators.splits import TEST, TRAINING_SPLITS, TUNE_TRAIN, TUNE_VAL
from loadcast.sinks.scratch import materialize
from loadcast.sinks.warehouse import Warehouse
from tests.support import hour, collect_sorted_rows

SMALL_MODELS = [
    (
        RandomForest(),
        {"n_estimators": 50, "max_depth": 6, "min_samples_leaf": 2, "max_features": 1},
    ),
    (
        BoostedTrees(),
        {
            "n_estimators": 12,
            "max_depth": 4,
            "learning_rate": 0.3,
            "subsample": 0.8,
            "colsample": 1,
        },
    ),
    (KernelSVR(), {"c": 100.0, "epsilon": 1.0, "gamma": 0.2}),
]
parametrize_small_models = pytest.mark.parametrize(
    ("family", "params"), SMALL_MODELS, ids=[f.name for f, _ in SMALL_MODELS]
)


def make_synthetic_features(spark, n_rows: int):
    """Build a feature table whose load is quadratic in temperature and linear in the 24-hour lag, plus noise."""

    def uniform(salt: int):
        return pmod(xxhash64("id", lit(salt)), 2001) / 1000 - 1

    df = spark.range(n_rows).withColumns(
        dict.fromkeys(FEATURES, lit(1.0))
        | {
            "series_id": col("id") % 3,
            "period": timestamp_seconds(expr("id DIV 3") * 3600),
        }
        | {"temperature_2m": 20 * uniform(1), "lag_24h": 1000 + 100 * uniform(2)}
    )
    return df.withColumn(
        LABEL, F.pow("temperature_2m", 2) + col("lag_24h") + 10 * uniform(3)
    ).drop("id")


@pytest.fixture(scope="module")
def data(spark) -> Dataset:
    return Dataset(materialize(make_synthetic_features(spark, 4200)))


def score(model: FittedModel, df, metric: str) -> float:
    return model.predict(df).agg(*error_metrics(metric)).first()[0]


@parametrize_small_models
def test_model_beats_ols_on_nonlinear_data_and_scores_stream_after_reload(
    spark, data, warehouse_dir, tmp_path, family, params
):
    model = family.fit(data, TRAINING_SPLITS, params)
    test_df = data.rows(TEST)
    assert (
        score(LeastSquares().fit(data, TRAINING_SPLITS, {}), test_df, "r2")
        < 0.3
        < 0.95
        < score(model, test_df, "r2")
    )

    registry = ModelRegistry(Warehouse(spark, warehouse_dir))
    (version,) = registry.register([model], data.input_example())
    loaded_model = registry.load(version)
    assert (
        tuple(loaded_model.input_schema) == FEATURES
        and len(registry.describe(version)["input_example"]) == 5
    )

    test_df.repartition(3).write.parquet(str(tmp_path / "arriving"))
    stream_df = loaded_model.predict(
        spark.readStream.schema(test_df.schema).parquet(str(tmp_path / "arriving"))
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "scored")).awaitTermination()
    scored_df = spark.read.parquet(str(tmp_path / "scored"))
    assert collect_sorted_rows(
        scored_df, *SERIES_HOUR, PREDICTION
    ) == collect_sorted_rows(model.predict(test_df), *SERIES_HOUR, PREDICTION)


@parametrize_small_models
def test_fit_is_independent_of_test_labels_and_partitioning(
    spark, data, family, params
):
    is_test = col("period") >= timestamp_seconds(
        lit(data.size(*TRAINING_SPLITS) // 3 * 3600)
    )
    corrupted_df = make_synthetic_features(spark, 4200).withColumn(
        LABEL, when(is_test, -1e6).otherwise(col(LABEL))
    )
    baseline_predictions, corrupted_predictions = (
        [
            p
            for *_, p in collect_sorted_rows(
                family.fit(dataset, TRAINING_SPLITS, params).predict(data.rows(TEST)),
                *SERIES_HOUR,
                PREDICTION,
            )
        ]
        for dataset in (data, Dataset(materialize(corrupted_df.repartition(5))))
    )
    assert baseline_predictions == pytest.approx(corrupted_predictions, rel=1e-7)


@parametrize_small_models
def test_batched_validation_errors_match_separate_fits(data, family, params):
    overrides = {
        "random_forest": {"n_estimators": 30},
        "boosted_trees": {"n_estimators": 3},
        "kernel_svr": {"c": 0.5},
    }
    candidates = [params | overrides[family.name], params]
    expected_errors = [
        score(family.fit(data, [TUNE_TRAIN], candidate), data.rows(TUNE_VAL), "mape")
        for candidate in candidates
    ]
    assert family.validation_errors(data, candidates) == pytest.approx(
        expected_errors, rel=1e-7
    )
    assert expected_errors[0] != expected_errors[1]


def test_kernel_svr_converges_to_exact_dual_optimum(spark, monkeypatch):
    monkeypatch.setattr("loadcast.models.kernel_family._MOST_TASK_ROWS", 20)
    monkeypatch.setattr("loadcast.models.kernel_family._FAN_IN", 3)
    cost, epsilon, gamma = 300.0, 5.0, 0.5
    small_data = Dataset(materialize(make_synthetic_features(spark, 90)))
    model = KernelSVR().fit(
        small_data, TRAINING_SPLITS, {"c": cost, "epsilon": epsilon, "gamma": gamma}
    )

    *inputs, label, predicted = np.array(
        collect_sorted_rows(
            model.predict(small_data.rows(*TRAINING_SPLITS)),
            *FEATURES,
            LABEL,
            PREDICTION,
        )
    ).T
    points = np.column_stack(
        [column / column.std() for column in inputs if column.std()]
    )
    kernel = np.exp(-gamma * ((points[:, None] - points) ** 2).sum(axis=2))

    # Projected gradient ascent on the dual. The intercept is the Lagrange multiplier of the sum(duals) = 0 constraint.
    duals = np.zeros(len(label))
    step_size = 1 / np.linalg.eigvalsh(kernel)[-1]
    for _ in range(4000):
        unprojected = duals + step_size * (label - kernel @ duals)
        low = 0.0
        high = 4000.0
        for _ in range(45):
            shifted = unprojected - step_size * (intercept := (low + high) / 2)
            duals = np.sign(shifted) * np.clip(
                np.abs(shifted) - step_size * epsilon, 0, cost
            )
            low, high = (intercept, high) if duals.sum() > 0 else (low, intercept)

    optimum = duals @ label - epsilon * np.abs(duals).sum() - duals @ kernel @ duals / 2
    assert optimum <= model.details["objectives"][-1] <= optimum * 1.01
    assert np.abs(predicted - kernel @ duals - intercept).max() < 0.02 * label.std()


@pytest.mark.parametrize(
    "family",
    [ElasticNet(), RandomForest(), BoostedTrees(), KernelSVR()],
    ids=lambda f: f.name,
)
@pytest.mark.parametrize("n_trials", [1, 7, 20])
def test_candidates_are_distinct_deterministic_and_within_search_space(
    family, n_trials
):
    candidates = family.candidates(family.space, n_trials, SEED)
    assert candidates == family.candidates(family.space, n_trials, SEED)
    assert len({tuple(params.items()) for params in candidates}) == n_trials
    for name, bounds in family.space.items():
        assert all(bounds.low <= params[name] <= bounds.high for params in candidates)
        assert {type(params[name]) for params in candidates} == {
            type(family.defaults[name])
        }


@pytest.mark.parametrize("kind", [RandomForest, BoostedTrees])
def test_default_trials_span_search_space_and_are_distinct_ignoring_n_estimators(kind):
    candidates = kind().candidates(kind.space, 20, kind.search_seed)
    for name, bounds in kind.space.items():
        sampled = [params[name] for params in candidates]
        tolerance = (bounds.high - bounds.low) / 10
        assert (
            min(sampled) <= bounds.low + tolerance
            and max(sampled) >= bounds.high - tolerance
        )
    assert (
        len({tuple((params | {"n_estimators": 0}).values()) for params in candidates})
        == 20
    )


@pytest.mark.parametrize("kind", [ElasticNet, RandomForest, BoostedTrees, KernelSVR])
def test_every_family_uses_shared_search_seed(kind):
    assert kind.search_seed == SEED


def test_default_trials_include_large_forest_with_max_depth_and_min_leaf_size():
    candidates = RandomForest().candidates(
        RandomForest.space, 20, RandomForest.search_seed
    )
    deepest = max(candidates, key=lambda params: params["max_depth"])
    assert (deepest["max_depth"], deepest["min_samples_leaf"]) == (20, 1)
    assert deepest["n_estimators"] > np.median(
        [params["n_estimators"] for params in candidates]
    )


def test_forest_trees_sample_from_all_rows_regardless_of_parallelism(
    spark, data, monkeypatch
):
    fit_calls, predictions = [], []

    def spy(self, df, original=RandomForestRegressor.fit):
        fit_calls.append((self.getNumTrees(), df.count()))
        return original(self, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy)
    monkeypatch.setattr("loadcast.models.tree_families._SMALL_TASK_ROWS", 1000)
    out_of_range_df = data.rows(TEST).withColumn(
        "lag_24h", (col("lag_24h") - 1000) * 50
    )
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = RandomForest().fit(
            data, TRAINING_SPLITS, RandomForest.defaults | {"n_estimators": 15}
        )
        predictions.append(
            [
                value
                for *_, value in collect_sorted_rows(
                    model.predict(out_of_range_df), *SERIES_HOUR, PREDICTION
                )
            ]
        )
    assert sorted(fit_calls) == [
        (n_trees, data.size(*TRAINING_SPLITS)) for n_trees in (7, 7, 8, 8)
    ]
    assert predictions[0] == pytest.approx(predictions[1], rel=1e-9)
    min_label, max_label = (
        data.rows(*TRAINING_SPLITS).agg(F.min(LABEL), F.max(LABEL)).first()
    )
    assert min_label <= min(predictions[0]) < max(predictions[0]) <= max_label


def test_input_example_uses_earliest_rows(data):
    earliest_rows = collect_sorted_rows(
        data.rows(*TRAINING_SPLITS), "period", "series_id", "lag_24h"
    )[:5]
    assert [row["lag_24h"] for row in data.input_example()] == [
        lag for *_, lag in earliest_rows
    ]


def test_kernel_svr_records_convergence_status(data):
    models = (
        KernelSVR(max_iterations=limit).fit(data, TRAINING_SPLITS, KernelSVR.defaults)
        for limit in (2, 200)
    )
    assert [model.details["converged"] for model in models] == [False, True]
