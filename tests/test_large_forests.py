"""Tests for random forests on a table that is too large to cache."""

from contextlib import closing

import numpy as np
import pytest
from pyspark.sql.functions import lit

from loadcast.columns import LABEL, PREDICTION, SERIES_HOUR
from loadcast.models.binned_rows import BinnedRows, TreeGrowthConfig, bootstrap_weights
from loadcast.models.dataset import Dataset
from loadcast.models.tree_families import RandomForest
from loadcast.models.tree_sums import TreeSumModel
from loadcast.operators.splits import TEST, TRAINING_SPLITS, TUNE_TRAIN, TUNE_VAL
from loadcast.sinks.scratch import materialize
from tests.support import collect_sorted_rows
from tests.task_figures import get_cached_rdd_ids
from tests.test_large_boosting import INPUTS, reference_tree_predictions
from tests.test_pooled_models import make_synthetic_features, score


@pytest.fixture
def table(spark, monkeypatch):
    monkeypatch.setattr("loadcast.models.tree_families._MOST_CACHED_ROWS", 100)
    return (
        make_synthetic_features(spark, 600)
        .select(*SERIES_HOUR, LABEL, *INPUTS)
        .repartition(2)
    )


def test_fit_takes_one_uncached_pass_per_level_and_is_independent_of_partitioning(
    spark, table, monkeypatch
):
    data = Dataset(materialize(table))
    initial_rdd_ids = get_cached_rdd_ids(spark)
    cached_per_pass = []

    def spy(*args, original=BinnedRows._histograms):
        histograms = original(*args)
        cached_per_pass.append(get_cached_rdd_ids(spark) - initial_rdd_ids)
        return histograms

    monkeypatch.setattr(BinnedRows, "_histograms", spy)
    params = {
        "n_estimators": 20,
        "max_depth": 7,
        "min_samples_leaf": 2,
        "max_features": 0.5,
    }
    model = RandomForest().fit(data, [TUNE_TRAIN], params)
    assert cached_per_pass == [set()] * 7 and score(model, data.rows(TEST), "r2") > 0.8

    (stage,) = model.pipeline.stages
    assert (
        len({tree["value"][0] for tree in stage.getOrDefault(stage.ensemble)["trees"]})
        == 20
    )
    errors = RandomForest().validation_errors(
        Dataset(materialize(table.repartition(3))), [params]
    )
    assert errors == pytest.approx(
        [score(model, data.rows(TUNE_VAL), "mape")], rel=1e-7
    )


def test_deep_tree_matches_reference_with_multiple_passes_per_level(table, monkeypatch):
    monkeypatch.setattr("loadcast.models.binned_rows._HISTOGRAM_BYTES", 120_000)
    data = Dataset(materialize(table))
    with closing(BinnedRows.of(data, TRAINING_SPLITS, 512)) as binned:
        stage = TreeSumModel.of(
            binned.binning, binned.grow([0], TreeGrowthConfig(7, 1.0, min_leaf_rows=3))
        )
    rows = np.array(
        collect_sorted_rows(
            stage.transform(data.rows(*TRAINING_SPLITS)), *INPUTS, LABEL, PREDICTION
        )
    )
    assert rows[:, 3] == pytest.approx(
        reference_tree_predictions(rows[:, :2], rows[:, 2], 7, 3), rel=1e-9
    )


def test_constant_load_is_predicted_exactly(table):
    data = Dataset(materialize(table.withColumn(LABEL, lit(0.1))))
    model = RandomForest().fit(data, TRAINING_SPLITS, RandomForest.defaults)
    assert set(collect_sorted_rows(model.predict(data.rows(TEST)), PREDICTION)) == {
        (0.1,)
    }


def test_bootstrap_weights_have_unit_mean_and_variance():
    weights = bootstrap_weights()
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=1e-3)
