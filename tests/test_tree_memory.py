"""Tests that tree training keeps executor memory free for MLlib's internal copy of the training data."""

import threading

from loadcast.models.dataset import Dataset
from loadcast.models.tree_families import BoostedTrees, RandomForest
from loadcast.operators.splits import TRAINING_SPLITS
from loadcast.sinks.scratch import materialize
from tests.task_figures import get_cached_rdd_ids
from tests.test_pooled_models import make_synthetic_features


def test_training_vectors_are_not_cached(spark):
    data = Dataset(materialize(make_synthetic_features(spark, 600)))
    cached_ids_before = get_cached_rdd_ids(spark)
    with BoostedTrees()._vectors(data, TRAINING_SPLITS) as vectors:
        assert vectors.count() == data.size(*TRAINING_SPLITS)
        assert get_cached_rdd_ids(spark) <= cached_ids_before


def test_subforests_are_trained_sequentially_on_large_tables(spark, monkeypatch):
    data = Dataset(materialize(make_synthetic_features(spark, 600)))
    thread_ids = []

    def spy_grow(*args, original_grow=RandomForest._grow):
        thread_ids.append(threading.get_ident())
        return original_grow(*args)

    monkeypatch.setattr(RandomForest, "_grow", spy_grow)
    monkeypatch.setattr("loadcast.models.tree_families._CACHED_ROWS_PER_CORE", 1)
    RandomForest().fit(
        data, TRAINING_SPLITS, RandomForest.defaults | {"n_estimators": 14}
    )
    assert len(thread_ids) == 2 and len(set(thread_ids)) == 1
