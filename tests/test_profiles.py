"""Tests for approximate summary statistics against exact values."""

import numpy as np
import pandas as pd
import pytest

from loadcast.operators.profile import (
    drop_constant_columns,
    exact_profile,
    value_counts,
)
from loadcast.plans.exploration import (
    demand_distribution_approx,
    profile_features_approx,
    profile_readings,
)
from tests.support import (
    run_reference_sql,
    make_dataframe,
    hour,
    write_input_file,
    collect_sorted_rows,
)

TABLE_FIXTURES = ["medium_tables", "odd_tables"]


def assert_quantile_ranks(values: pd.Series, quantiles: dict[float, float]) -> None:
    for probability, quantile in quantiles.items():
        min_rank = (values < quantile - 1e-9).sum() + 1
        max_rank = (values <= quantile + 1e-9).sum()
        tolerance = 0.001 * len(values) + 1
        assert min_rank <= max_rank, "a quantile is one of the values"
        assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance
    assert list(quantiles.values()) == sorted(quantiles.values())


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_approx_demand_distribution_is_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    demand_df = run_reference_sql(data_dir, "stored_demand").dropna()
    groups = dict(
        iter(
            demand_df.groupby(
                ["respondent", demand_df.period.dt.to_period("M").dt.start_time.dt.date]
            ).value
        )
    )
    distribution = demand_distribution_approx(spark, data_dir).collect()
    assert len(distribution) == len(groups)
    for row in distribution:
        values = groups[row.respondent, row.month_start]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_quantile_ranks(
            values, {0.05: row.p05, 0.5: row.p50, 0.95: row.p95, 0.99: row.p99}
        )


def test_exact_profile_handles_all_null_and_single_valued_columns(spark):
    df = make_dataframe(
        spark,
        [(None, None, 0.0), (None, 4.0, -0.0)],
        "empty double, single double, zeros double",
    )
    assert collect_sorted_rows(
        exact_profile(value_counts(df, df.columns), df.columns)
    ) == [
        ("empty", 0, 2, 0, *[None] * 7),
        ("single", 1, 1, 1, 4, 4, 4, None, 4, 4, 4),
        ("zeros", 2, 0, 1, *[0] * 7),
    ]


def test_empty_table_profile_has_one_row_per_column(spark, data_dir):
    write_input_file(data_dir, "load_series", [(1, None, 1)])
    write_input_file(data_dir, "demand_hourly", [(1, "Q", hour(0), 4.0)])
    write_input_file(data_dir, "weather_hourly", [])
    empty_stats = (0, 0, 0, *[None] * 7)
    profile_rows = collect_sorted_rows(profile_readings(spark, data_dir))
    assert [row[1:] for row in profile_rows] == [
        *[empty_stats] * 4,
        (1, 0, 1, 4, 4, 4, None, 4, 4, 4),
    ]
    assert [
        row[1:] for row in collect_sorted_rows(profile_features_approx(spark, data_dir))
    ] == [empty_stats] * 23


def test_drops_only_constant_columns(spark):
    ddl = "same string, empty string, mixed string, value int"
    df = make_dataframe(spark, [("D", None, "a", 1), ("D", None, None, 2)], ddl)
    assert drop_constant_columns(df).columns == ["mixed", "value"]
