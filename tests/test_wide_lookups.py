"""Tests that joining features to per-series statistics needs no sort, and no shuffle within the broadcast size limit."""

from loadcast.operators.joins import MAX_LOOKUP_BYTES
from loadcast.plans.features import standardize_features
from tests.support import assert_frames_equal
from tests.test_scale import get_physical_plan


def test_scalers_use_broadcast_join_within_size_limit_and_shuffled_hash_join_above_it(
    spark, odd_tables, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    broadcast_df = standardize_features(spark, odd_tables)
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "hashpartitioning" not in get_physical_plan(broadcast_df)
    configure({MAX_LOOKUP_BYTES: "0"})
    shuffled_df = standardize_features(spark, odd_tables)
    assert "ShuffledHashJoin" in get_physical_plan(
        shuffled_df
    ) and "Sort" not in get_physical_plan(shuffled_df)
    assert_frames_equal(broadcast_df, shuffled_df)
