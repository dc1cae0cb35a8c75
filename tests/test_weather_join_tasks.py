"""Tests that the feature table's weather join keeps shuffle partitions small enough to sort in memory."""

import re

import pytest

from loadcast.operators.groups import MAX_GROUP_ROWS
from loadcast.plans.features import derive_features
from tests.support import hour, write_input_file


@pytest.mark.parametrize("max_group_rows", ["1000", "250"])
def test_join_partition_count_scales_with_row_count(
    spark, data_dir, configure, monkeypatch, max_group_rows
):
    write_input_file(data_dir, "load_series", [(n, "made up", 1) for n in range(2)])
    write_input_file(
        data_dir,
        "demand_hourly",
        [(n, "QAAA", hour(h), float(h)) for n in range(2) for h in range(200)],
    )
    write_input_file(
        data_dir,
        "weather_hourly",
        [(1, hour(h), float(h), 0.0, 0.0, 0.0) for h in range(200)] * 2,
    )
    configure({"spark.sql.shuffle.partitions": "2", MAX_GROUP_ROWS: max_group_rows})
    monkeypatch.setattr("loadcast.operators.features._JOIN_TASK_ROWS", 50)

    features, _ = derive_features(spark, data_dir)
    rows = sorted(
        (row.series_id, row.demand_mwh, row.temperature_2m)
        for row in features.collect()
    )
    assert rows == [(n, h, h) for n in range(2) for h in range(200)]
    plan = (
        features._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(location_id#\w+, period#\w+, (\d+)\)", plan
    )
    assert sum(int(count) >= 16 for count in partition_counts) == 2
