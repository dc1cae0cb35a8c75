"""Tests for column expressions against hand-computed values."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from loadcast.functions import clock
from loadcast.functions.holidays import is_federal_holiday
from loadcast.functions.metrics import METRICS, error_metrics
from loadcast.functions.numbers import parse_decimal
from loadcast.operators.features import (
    add_calendar_features,
    add_weather_features,
    build_holiday_calendar,
)
from tests.support import run_reference_sql, make_dataframe, collect_sorted_rows, utc


def evaluate(spark, expression, values, data_type="string") -> list:
    indexed_df = make_dataframe(spark, enumerate(values), f"place int, x {data_type}")
    return [
        value
        for _, value in collect_sorted_rows(
            indexed_df.select("place", expression(col("x")))
        )
    ]


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    valid = {"12.5": 12.5, " -1E2 ": -100.0, "+.5": 0.5, "3.": 3.0}
    invalid = [
        "n/a",
        "",
        "NaN",
        "12d",
        "1f",
        "0x10",
        "1,234",
        "Infinity",
        "1e999",
        "1 2",
        "1\n",
        "٣",
        None,
    ]
    assert evaluate(spark, parse_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_hours_are_parsed_strictly(spark):
    invalid = [
        "2025-02-29T00",
        "2025-01-05T24",
        "2025-1-05T07",
        "2025-01-05T07:00",
        "2025-01-05T07\n",
        "2025-01-05t07",
    ]
    assert evaluate(spark, clock.parse_utc_hour, ["2024-02-29T23", *invalid]) == [
        utc("2024-02-29T23"),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    ("policy", "repeated", "skipped"),
    [
        ("null", None, None),
        ("earlier", utc("2025-11-02T05:00"), utc("2026-03-08T06:00")),
        ("later", utc("2025-11-02T06:00"), utc("2026-03-08T07:00")),
    ],
)
def test_dst_transitions_are_resolved_by_policy(spark, policy, repeated, skipped):
    local_times = [
        "2025-11-02T00:59",
        "2025-11-02T01:00",
        "2025-11-02T02:00",
        "2026-03-08T02:00",
        "2026-03-08T03:00",
        None,
    ]
    instants = evaluate(
        spark,
        lambda x: clock.to_instant(clock.parse_wall_clock(x), on_change=policy),
        local_times,
    )
    assert instants == [
        utc("2025-11-02T04:59"),
        repeated,
        utc("2025-11-02T07:00"),
        skipped,
        utc("2026-03-08T07"),
        None,
    ]


def test_raise_policy_fails_only_on_dst_transition(spark):
    def parse_strict(text):
        return clock.to_instant(clock.parse_wall_clock(text), "Europe/Berlin", "raise")

    assert evaluate(spark, parse_strict, ["2025-03-30T03:00", None]) == [
        utc("2025-03-30T01:00"),
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="clock change"):
        make_dataframe(spark, [("2025-03-30T02:30",)], "x string").select(
            parse_strict(col("x"))
        ).collect()


def test_calendar_features_use_local_time(spark):
    expected = [
        (utc("1969-12-31T04:30"), 23, 1, 12, False, False),
        (utc("2024-01-01T04:00"), 23, 6, 12, True, False),
        (utc("2024-01-01T05:00"), 0, 0, 1, False, True),
        (utc("2025-11-02T05:00"), 1, 6, 11, True, False),
        (utc("2025-11-02T06:00"), 1, 6, 11, True, False),
        (utc("2026-03-08T06:00"), 1, 6, 3, True, False),
        (utc("2026-03-08T07:00"), 3, 6, 3, True, False),
    ]
    features_df = add_calendar_features(
        make_dataframe(spark, expected, "period timestamp")
    )
    assert (
        collect_sorted_rows(
            features_df,
            "period",
            "hour",
            "day_of_week",
            "month",
            "is_weekend",
            "is_holiday",
        )
        == expected
    )


def test_holidays_include_actual_and_observed_dates(spark):
    holidays = [
        date(2026, 7, 3),
        date(2026, 7, 4),
        date(2021, 12, 31),
        date(2022, 6, 20),
        date(1986, 1, 20),
    ]
    workdays = [
        date(2026, 7, 6),
        date(2020, 6, 19),
        date(1985, 1, 21),
        date(2021, 5, 24),
        date(2023, 11, 30),
    ]
    assert (
        evaluate(spark, is_federal_holiday, holidays + workdays, "date")
        == [True] * 5 + [False] * 5
    )


def test_holiday_calendar_matches_reference_from_1978_to_2100(spark, data_dir):
    bounds_df = make_dataframe(
        spark, [(utc("1978-06-01"),), (utc("2101-01-01T04:00"),)], "period timestamp"
    )
    reference_rows = run_reference_sql(data_dir, "federal_holidays").itertuples(
        index=False, name=None
    )
    assert collect_sorted_rows(build_holiday_calendar(bounds_df)) == [
        row for row in reference_rows if 1978 <= row[0].year <= 2100
    ]


def test_degree_hours_propagate_null_temperature(spark):
    readings = [(None, None, None), (0.0, 0.0, 0.1), (30.0, 0.1, 0.0)]
    features_df = add_weather_features(
        make_dataframe(
            spark, readings, "temperature_2m double, rain double, snowfall double"
        )
    )
    assert [row[3:] for row in collect_sorted_rows(features_df)] == [
        (False, False, None, None),
        (False, True, 33.0, 0.0),
        (True, False, 0.0, 21.0),
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(100, 110), (200, 180), (400, 400)], (12.909944, 10, 0.0666667, 0.989286)),
        ([(0.1, 0.1)] * 3, (0, 0, 0, 1)),
        ([(4, 3), (4, 5)], (1, 1, 0.25, 0)),
        ([(0, 1)], (1, 1, 2**52, 0)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    metrics = (
        make_dataframe(spark, pairs, "demand_mwh double, prediction double")
        .agg(*error_metrics(*METRICS))
        .first()
    )
    assert tuple(metrics) == pytest.approx(expected, rel=1e-6)
