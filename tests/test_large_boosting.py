"""Tests for gradient boosting on a table that is too large to cache."""

import numpy as np
import pytest

from loadcast.columns import LABEL, PREDICTION, SERIES_HOUR
from loadcast.models.binned_rows import BinnedRows
from loadcast.models.dataset import Dataset
from loadcast.models.registry import ModelRegistry
from loadcast.models.tree_families import BoostedTrees
from loadcast.operators.splits import TRAINING_SPLITS, TUNE_TRAIN, TUNE_VAL
from loadcast.sinks.scratch import materialize
from loadcast.sinks.warehouse import Warehouse
from tests.support import collect_sorted_rows
from tests.task_figures import get_cached_rdd_ids
from tests.test_pooled_models import make_synthetic_features, score

INPUTS = ("temperature_2m", "lag_24h")


def reference_tree_predictions(
    inputs: np.ndarray, targets: np.ndarray, depth: int, min_leaf_rows: int = 1
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its prediction for each row."""
    split_masks = [
        column <= value for column in inputs.T for value in np.unique(column)
    ]
    split_masks = [
        mask
        for mask in split_masks
        if min_leaf_rows <= mask.sum() <= len(mask) - min_leaf_rows
    ]
    predictions = np.full(len(targets), targets.mean())
    if depth and split_masks:
        best_mask = min(
            split_masks,
            key=lambda mask: sum(
                child.sum() * targets[child].var() for child in (mask, ~mask)
            ),
        )
        for child in (best_mask, ~best_mask):
            predictions[child] = reference_tree_predictions(
                inputs[child], targets[child], depth - 1, min_leaf_rows
            )
    return predictions


@pytest.fixture
def data(spark, monkeypatch) -> Dataset:
    monkeypatch.setattr("loadcast.models.tree_families._MOST_CACHED_ROWS", 100)
    monkeypatch.setattr("loadcast.models.tree_families._LEVELS_PER_REWRITE", 4)
    return Dataset(
        materialize(
            make_synthetic_features(spark, 300)
            .select(*SERIES_HOUR, LABEL, *INPUTS)
            .repartition(2)
        )
    )


def test_fit_matches_exact_boosting_without_caching(
    spark, data, warehouse_dir, monkeypatch
):
    initial_rdd_ids = get_cached_rdd_ids(spark)
    binned_copies = set()
    cached_per_pass = []

    def spy(binned, *args, original=BinnedRows._histograms):
        histograms = original(binned, *args)
        binned_copies.add(binned)
        cached_per_pass.append(get_cached_rdd_ids(spark) - initial_rdd_ids)
        return histograms

    monkeypatch.setattr(BinnedRows, "_histograms", spy)
    model = BoostedTrees(max_bins=256).fit(
        data,
        TRAINING_SPLITS,
        BoostedTrees.defaults | {"n_estimators": 5, "max_depth": 2},
    )
    assert cached_per_pass == [set()] * 10
    assert [binned._folder.exists() for binned in binned_copies] == [False] * 3

    registry = ModelRegistry(Warehouse(spark, warehouse_dir))
    loaded_model = registry.load(*registry.register([model], []))
    rows = np.array(
        collect_sorted_rows(
            loaded_model.predict(data.rows(*TRAINING_SPLITS)),
            *INPUTS,
            LABEL,
            PREDICTION
        )
    )
    expected = reference_tree_predictions(rows[:, :2], rows[:, 2], 2)
    for _ in range(4):
        expected += 0.2 * reference_tree_predictions(
            rows[:, :2], rows[:, 2] - expected, 2
        )
    assert rows[:, 3] == pytest.approx(expected, rel=1e-9)


def test_validation_errors_match_separate_fits(data):
    family = BoostedTrees()
    base_params = BoostedTrees.defaults | {"n_estimators": 3, "max_depth": 2}
    candidates = [base_params, base_params | {"subsample": 0.6}]
    expected_errors = [
        score(family.fit(data, [TUNE_TRAIN], candidate), data.rows(TUNE_VAL), "mape")
        for candidate in candidates
    ]
    assert family.validation_errors(data, candidates) == pytest.approx(
        expected_errors, rel=1e-7
    )
    assert expected_errors[0] != expected_errors[1]
