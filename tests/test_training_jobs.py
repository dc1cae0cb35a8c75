"""End-to-end tests for the training jobs, from input tables to the model registry and job results."""

import json

import pytest
from loadcast.functions.metrics import METRICS, error_metrics
from loadcast.jobs import JOBS
from loadcast.models.family import ParamRange
from loadcast.models.kernel_family import KernelSVR
from loadcast.models.linear_families import ElasticNet, LeastSquares
from loadcast.models.registry import ModelRegistry
from loadcast.models.tree_families import BoostedTrees, RandomForest
from loadcast.plans import training
from loadcast.sinks import layout
from loadcast.sinks.warehouse import Warehouse
from tests.support import hour, write_input_file, collect_sorted_rows, to_pandas

SMALL_SEARCH_SPACE = {"n_estimators": ParamRange(3, 23), "max_depth": ParamRange(3, 4)}


class SmallForest(RandomForest):
    space = RandomForest.space | SMALL_SEARCH_SPACE


class SmallBoosting(BoostedTrees):
    space = BoostedTrees.space | SMALL_SEARCH_SPACE | {"n_estimators": ParamRange(3, 8)}


@pytest.mark.parametrize(
    ("name", "ranges"),
    [
        ("tune_random_forest", SmallForest.space),
        ("tune_boosted_trees", SmallBoosting.space),
        ("tune_kernel_svr", {"c": ParamRange(10.0, 1000.0, log=True)}),
    ],
)
def test_tuning_logs_trials_and_registers_best_model(
    spark, small_tables, warehouse_dir, name, ranges
):
    trials = JOBS[name](
        spark, small_tables, warehouse_dir, n_trials=3, ranges=ranges
    ).collect()
    best = min(trials, key=lambda trial: trial.val_mape)
    assert (
        [trial for trial in trials if trial.is_best]
        == [trial for trial in trials if trial.test_r2]
        == [best]
    )
    assert best.test_r2 > 0.5

    warehouse = Warehouse(spark, warehouse_dir)
    logged_trials = warehouse.table(layout.POOLED_TRIALS).read()
    assert collect_sorted_rows(logged_trials, "trial_number", "val_mape") == [
        (trial.trial_number, trial.val_mape) for trial in trials
    ]
    assert (
        ModelRegistry(warehouse).describe(1)["params"].items() <= best.asDict().items()
    )


def test_compares_five_model_families_and_promotes_best(
    spark, small_tables, warehouse_dir
):
    families = [
        LeastSquares(),
        ElasticNet(),
        SmallForest(),
        SmallBoosting(),
        KernelSVR(),
    ]
    results = training.train_compare_promote(
        spark, small_tables, warehouse_dir, 2, families=families
    ).collect()
    assert [(row.version, row.family) for row in results] == list(
        enumerate((family.name for family in families), 1)
    )
    best = min(results, key=lambda row: row.mape)
    assert (
        [row for row in results if row.is_best]
        == [row for row in results if row.promoted]
        == [best]
    )

    warehouse = Warehouse(spark, warehouse_dir)
    assert ModelRegistry(warehouse).holder("prod").version == best.version
    assert warehouse.last_report("train_compare_promote")["incumbent"] == {
        "version": None,
        "mape": 0.08,
    }
    assert warehouse.table(layout.POOLED_TRIALS).read().count() == 8
    assert (
        warehouse.table(layout.POOLED_RESULTS)
        .read()
        .where("fit_time_sec * predict_time_sec > 0")
        .count()
        == 5
    )

    ols_metrics = (
        training.ols_forecast(spark, small_tables, warehouse_dir)
        .agg(*error_metrics(*METRICS))
        .first()
    )
    assert [results[0][name] for name in METRICS] == pytest.approx(list(ols_metrics))
    assert json.loads(results[0].params) == {"n_features": 18}


def test_training_returns_empty_with_less_than_one_week_of_history(
    spark, data_dir, warehouse_dir
):
    write_input_file(data_dir, "load_series", [(1, None, 1)])
    write_input_file(
        data_dir, "demand_hourly", [(1, "Q", hour(n), 10.0 + n) for n in range(100)]
    )
    write_input_file(
        data_dir,
        "weather_hourly",
        [(1, hour(n), 5.0, 0.0, 0.0, 0.0) for n in range(100)],
    )
    for name in (
        "ols_forecast",
        "elastic_net_fit",
        "ols_significance",
        "tune_boosted_trees",
        "train_compare_promote",
    ):
        assert JOBS[name](spark, data_dir, warehouse_dir).isEmpty()
    assert (
        Warehouse(spark, warehouse_dir).last_report("training_rows")["lost_to_warmup"]
        == 100
    )


def test_promotion_requires_strictly_lower_mape(spark, small_tables, warehouse_dir):
    def train(incumbent_mape: float) -> list[tuple]:
        identical_families = [LeastSquares(), LeastSquares()]
        results = training.train_compare_promote(
            spark, small_tables, warehouse_dir, 1, incumbent_mape, identical_families
        )
        return collect_sorted_rows(results, "version", "is_best", "promoted")

    registry = ModelRegistry(Warehouse(spark, warehouse_dir))
    assert (
        train(0.001) == [(1, True, False), (2, False, False)]
        and registry.holder("prod") is None
    )
    assert train(0.5) == [(3, True, True), (4, False, False)]
    assert (
        train(0.5) == [(5, True, False), (6, False, False)]
        and registry.holder("prod").version == 3
    )
