"""Tests for lag features, train/test splits and the recursive forecast."""

import math
from datetime import UTC, timedelta
from zoneinfo import ZoneInfo

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from loadcast.columns import FEATURES, LABEL, WEATHER_VARIABLES
from loadcast.operators.features import MEASUREMENT_COLUMNS, add_features
from loadcast.operators.groups import MAX_GROUP_ROWS, Groups
from loadcast.operators.lags import (
    CLOCK_HISTORY,
    DAY_AHEAD_HISTORY,
    TABLE_HISTORY,
    History,
)
from loadcast.operators.splits import split_at_global_cutoffs, split_each_series
from tests.support import run_reference_sql, make_dataframe, hour, collect_sorted_rows


def collect_history_features(spark, values, history: History) -> list[tuple]:
    readings = [(1, hour(n), value) for n, value in enumerate(values)]
    df = make_dataframe(
        spark, readings, f"series_id int, period timestamp, {LABEL} double"
    )
    return [
        row[3:]
        for row in collect_sorted_rows(
            history.add_to(df, Groups.measure(df, ["series_id"]))
        )
    ]


def test_lags_and_rolling_means_of_sequential_values(spark):
    row_based_features = collect_history_features(spark, range(200), TABLE_HISTORY)
    assert row_based_features[167] == (143, 119, None, 154.5, None)
    assert row_based_features[168] == (144, 120, 0, 155.5, 83.5)
    assert (
        collect_history_features(spark, range(200), CLOCK_HISTORY) == row_based_features
    )
    assert collect_history_features(
        spark, range(9), History(lags=(1,), means=(2, 5), shift=3)
    )[-2:] == [(6, 3.5, 2), (7, 4.5, 3)]


@pytest.mark.parametrize(
    ("history", "first", "last"),
    [(TABLE_HISTORY, 1, 168), (DAY_AHEAD_HISTORY, 24, 191)],
)
def test_extreme_outlier_only_affects_rows_within_lookback_window(
    spark, history, first, last
):
    values = [n * 0.1 for n in range(450)]
    before, after = (
        collect_history_features(spark, [*values[:200], value, *values[201:]], history)
        for value in (1.0, 1e300)
    )
    assert [n - 200 for n in range(450) if before[n] != after[n]] == list(
        range(first, last + 1)
    )
    assert history.reach == last


def test_long_unkeyed_series_supports_custom_time_zone_calendar_and_base_temperature(
    spark, configure
):
    configure({MAX_GROUP_ROWS: "200"})
    ddl = "period timestamp, " + ", ".join(
        f"{name} double" for name in MEASUREMENT_COLUMNS
    )
    joined_df = make_dataframe(
        spark, [(hour(n), n, 10, 0, 0, 0) for n in range(700)], ddl
    )
    calendar = make_dataframe(spark, [(hour(600).date(),)], "holiday_date date")
    features = add_features(
        joined_df, zone="Asia/Tokyo", calendar=calendar, base_fahrenheit=60
    )
    assert collect_sorted_rows(
        features,
        LABEL,
        "rolling_168h_mean",
        "hour",
        "is_holiday",
        "heating_degree_hours",
    ) == [
        (n, n - 84.5 if n >= 168 else None, (n + 9) % 24, 591 <= n < 615, 10)
        for n in range(700)
    ]


def make_complete_features(spark, series_lengths: dict[int, int]):
    rows = [
        (series, hour(n))
        for series, length in series_lengths.items()
        for n in range(length)
    ]
    df = make_dataframe(spark, rows, "series_id int, period timestamp")
    return df.withColumns(dict.fromkeys([LABEL, *FEATURES], lit(1.0)))


def test_split_sizes_round_down_to_whole_rows(spark):
    features = make_complete_features(spark, {1: 552, 2: 8592, 3: 1})
    split_df = split_each_series(features, Groups.measure(features, ["series_id"]))
    sizes = (
        split_df.groupBy("series_id")
        .pivot("split", ["tune_train", "tune_val", "test"])
        .count()
    )
    assert collect_sorted_rows(sizes) == [
        (1, 352, 89, 111),
        (2, 5498, 1375, 1719),
        (3, None, None, 1),
    ]


def test_rows_with_same_period_get_same_split(spark):
    split_df = split_at_global_cutoffs(
        make_complete_features(spark, {1: 4, 2: 3, 3: 3})
    )
    assert collect_sorted_rows(split_df.groupBy("split").count()) == [
        ("test", 4),
        ("tune_train", 6),
    ]


def reference_forecast(data_dir: str) -> tuple[list[tuple], set[int]]:
    """Forecast each series recursively, hour by hour. Return the forecasts and the ids of series that stopped early."""
    holidays = set(run_reference_sql(data_dir, "federal_holidays").holiday_date)
    weather_df = run_reference_sql(data_dir, "parse_weather_arrays").sort_values(
        ["pulled_at", "payload_id", "position"]
    )
    latest_weather = {
        (row.location_id, row.period): row for row in weather_df.itertuples()
    }
    models = dict(
        iter(run_reference_sql(data_dir, "champion_terms").groupby("series_id"))
    )

    forecasts, stopped_series = [], set()
    for series, history_df in run_reference_sql(
        data_dir, "join_demand_weather"
    ).groupby("series_id"):
        readings = [math.nan] * 168 + history_df[LABEL].tolist()
        for horizon in range(1, 25) if series in models else ():
            period = history_df.period.max() + timedelta(hours=horizon)
            weather = latest_weather.get((history_df.location_id.iloc[0], period))
            features = weather and reference_features(
                period.replace(tzinfo=UTC), weather, readings, holidays
            )
            if not features or any(map(pd.isna, features.values())):
                stopped_series.add(series)
                break
            model = models[series]
            terms = (
                t.weight * (features[t.feature] - t.center) / t.scale
                for t in model.dropna().itertuples()
            )
            readings.append(model.intercept.iloc[0] + sum(terms))
            forecasts.append(
                (
                    series,
                    horizon,
                    period.replace(tzinfo=UTC),
                    model.model_id.iloc[0],
                    readings[-1],
                )
            )
    return forecasts, stopped_series


def reference_features(
    period, weather, readings: list[float], holidays: set
) -> dict[str, float]:
    local_time = period.astimezone(ZoneInfo("America/New_York"))
    fahrenheit = weather.temperature_2m * 9 / 5 + 32
    values = [getattr(weather, name) for name in WEATHER_VARIABLES]
    values += [
        local_time.hour,
        local_time.weekday(),
        local_time.month,
        local_time.weekday() >= 5,
        local_time.date() in holidays,
    ]
    cycle_fractions = (local_time.hour / 24, local_time.weekday() / 7)
    values += [
        trig_fn(math.tau * fraction)
        for fraction in cycle_fractions
        for trig_fn in (math.sin, math.cos)
    ]
    values += [
        weather.rain > 0,
        weather.snowfall > 0,
        max(65 - fahrenheit, 0),
        max(fahrenheit - 65, 0),
    ]
    values += [
        readings[-24],
        readings[-48],
        readings[-168],
        sum(readings[-24:]) / 24,
        sum(readings[-168:]) / 168,
    ]
    return dict(zip(FEATURES, values))
