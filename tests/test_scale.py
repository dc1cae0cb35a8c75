"""Tests for the query plans and partitioning that keep jobs fast on large and skewed tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from loadcast.jobs import JOBS
from loadcast.operators.groups import MAX_GROUP_ROWS, Groups, top_n_per_group
from loadcast.operators.joins import join_dimension
from loadcast.operators.splits import TEST, TUNE_TRAIN
from loadcast.plans.features import derive_features
from loadcast.plans.training import TrainingRun
from tests.support import assert_frames_equal


def get_physical_plan(df) -> str:
    """Return the physical plan as a string. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a 9,000-row DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 200 + 1)
    value = when(col("id") % 7 > 0, pmod(xxhash64("id"), 1000))
    return spark.range(9000, numPartitions=16).select(
        key.alias("key"), "id", value.alias("value")
    )


def test_oversized_group_is_split_into_bounded_chunks_with_same_results(
    skewed, configure
):
    def add_window_columns(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rolling_sum = F.sum("value").over(window.rowsBetween(-40, 3))
        return df.withColumns(
            {"nearby": rolling_sum, "held": count("*").over(unbounded_window)}
        )

    unchunked = Groups.measure(skewed, ["key"])
    configure(
        {
            MAX_GROUP_ROWS: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    chunked = Groups.measure(skewed, ["key"])
    assert (len(unchunked.oversized), len(chunked.oversized)) == (0, 1)

    chunked_df = chunked.sliding(skewed, ["id"], add_window_columns, behind=40, ahead=3)
    assert chunked_df.agg(F.max("held")).first()[0] == 100 + 40 + 3
    assert_frames_equal(
        chunked_df.drop("held"),
        unchunked.sliding(skewed, ["id"], add_window_columns, behind=40, ahead=3).drop(
            "held"
        ),
    )
    for agg_name in ("sum", "min"):
        assert_frames_equal(
            *(
                groups.running(
                    skewed, ["id"], agg_name, col("value"), "before", "total"
                )
                for groups in (chunked, unchunked)
            )
        )
    assert_frames_equal(
        *(
            groups.numbered(skewed, ["value", "id"], "place", "size")
            for groups in (chunked, unchunked)
        )
    )


def test_partition_count_scales_with_rows_regardless_of_session_config(
    spark, monkeypatch
):
    monkeypatch.setattr("loadcast.operators.groups._TASK_ROWS", 1000)
    n_rows = 4000 * max(spark.sparkContext.defaultParallelism, 8)
    df = spark.range(n_rows).withColumn("key", expr("id DIV 10"))
    distinct_df = Groups.measure(df, ["key"]).distinct(df)
    partition_sizes = [
        row["count"]
        for row in distinct_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < 1500


def test_skew_join_applies_between_aggregations_on_join_key(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )
    means_df = skewed.groupBy("key").agg(avg("value").alias("mean"))
    deviations_df = (
        join_dimension(skewed, means_df, ["key"])
        .groupBy("key")
        .agg(expr("sum(abs(value - mean) * id)"))
    )
    deviations_df.collect()
    assert "skew=true" in get_physical_plan(deviations_df)


def test_top_n_per_group_limits_rows_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, ["key"], ["id"], 168, "place"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    ["demand_lag_features", "clock_lag_features", "demand_gaps", "calendar_features"],
)
def test_series_features_use_one_shuffle(spark, small_tables, name):
    assert get_physical_plan(JOBS[name](spark, small_tables)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["naive_baseline_metrics", "chronological_split", "feature_correlations"]
)
def test_feature_plans_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, small_tables, name
):
    plan = get_physical_plan(JOBS[name](spark, small_tables))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )
    assert "respondent" not in plan


@pytest.mark.parametrize(
    "name", ["parse_demand_records", "parse_weather_arrays", "category_counts"]
)
def test_valid_payload_is_parsed_once(spark, small_tables, name):
    plan = get_physical_plan(JOBS[name](spark, small_tables))
    assert (
        len(
            re.findall(
                r"from_csv|from_json\(StructField\(body,ArrayType\(StructType", plan
            )
        )
        == 1
    )


def test_fact_table_is_deduplicated_and_joined_in_one_shuffle(spark, small_tables):
    features_plan = get_physical_plan(derive_features(spark, small_tables)[0])
    metrics_plan = get_physical_plan(JOBS["forecast_metrics"](spark, small_tables))
    # Expect one shuffle for each side of the join.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(location_id#\d+L, period", features_plan
            )
        )
        == 2
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(series_id#\d+L, period", metrics_plan
            )
        )
        == 2
    )


def test_dataset_splits_use_partition_pruning(spark, small_tables):
    data = TrainingRun(spark, small_tables, None).data
    for split, comparison in ((TUNE_TRAIN, "<="), (TEST, ">=")):
        assert re.search(
            rf"PartitionFilters: \[[^\]]*partition_date#\d+ {comparison} 2025",
            get_physical_plan(data.rows(split)),
        )
        assert data.rows(split).count() == data.size(split)
