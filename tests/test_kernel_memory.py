"""Tests that kernel SVR training streams rows instead of caching them."""

from loadcast.models import kernel_family
from loadcast.models.dataset import Dataset
from loadcast.models.kernel_family import KernelSVR
from loadcast.operators.splits import TRAINING_SPLITS
from loadcast.sinks.scratch import materialize
from tests.task_figures import get_cached_rdd_ids
from tests.test_pooled_models import make_synthetic_features


def test_fit_and_tuning_do_not_cache_rows(spark, monkeypatch):
    data = Dataset(materialize(make_synthetic_features(spark, 600)))
    initial_rdd_ids = get_cached_rdd_ids(spark)
    cached_per_pass = []

    def spy(*args, original=kernel_family._sum_over_blocks):
        totals = original(*args)
        cached_per_pass.append(get_cached_rdd_ids(spark) - initial_rdd_ids)
        return totals

    monkeypatch.setattr(kernel_family, "_sum_over_blocks", spy)
    KernelSVR(max_iterations=2).fit(data, TRAINING_SPLITS, KernelSVR.defaults)
    KernelSVR(max_iterations=2).validation_errors(data, [KernelSVR.defaults])
    assert cached_per_pass == [set()] * 4


def test_tuning_partition_count_scales_with_rows_not_files(
    spark, configure, monkeypatch
):
    data = Dataset(materialize(make_synthetic_features(spark, 600).repartition(12)))
    partition_counts = []

    def spy(df, *args, original=kernel_family._sum_over_blocks):
        partition_counts.append(df.rdd.getNumPartitions())
        return original(df, *args)

    monkeypatch.setattr(kernel_family, "_sum_over_blocks", spy)
    monkeypatch.setattr(kernel_family, "_MOST_TASK_ROWS", 200)
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    KernelSVR(max_iterations=2).validation_errors(data, [KernelSVR.defaults])
    assert partition_counts == [2, 2]
