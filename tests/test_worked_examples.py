"""Tests for report jobs on small inputs with hand-computed results, mainly covering boundary conditions."""

from datetime import date

import pytest

from loadcast.jobs import JOBS
from tests.odd_tables import CSV_HEADER
from tests.support import (
    hour,
    write_input_file,
    make_model_version,
    make_page,
    make_payload,
    make_record,
    collect_sorted_rows,
    make_term,
    utc,
)

NAN = float("nan")


@pytest.fixture
def report(spark, data_dir):
    return lambda name, *columns: collect_sorted_rows(
        JOBS[name](spark, data_dir), *columns
    )


def write_series_input(data_dir: str, *series: dict[int, float | None]) -> None:
    """Write one demand series per hour-to-value mapping, numbered from 1 and all at location 1."""
    write_input_file(
        data_dir, "load_series", [(n + 1, None, 1) for n in range(len(series))]
    )
    rows = [
        (n, "QAAA", hour(h), value)
        for n, values in enumerate(series, 1)
        for h, value in values.items()
    ]
    write_input_file(data_dir, "demand_hourly", rows)


def write_weather_input(data_dir: str, temperatures: dict[int, float | None]) -> None:
    write_input_file(
        data_dir,
        "weather_hourly",
        [(1, hour(h), degrees, 0.0, 0.0, 0.0) for h, degrees in temperatures.items()],
    )


def test_best_trial_is_earliest_on_tie_and_null_when_all_trials_fail(data_dir, report):
    errors = [(1, 3, 0.1), (1, 2, 0.1), (1, 1, NAN), (1, 0, 0.2), (2, 0, None)]
    trials = [
        (n, run_id, 1, "ols", trial_number, "{}", error)
        for n, (run_id, trial_number, error) in enumerate(errors)
    ]
    write_input_file(data_dir, "tuning_trials", trials * 2)
    assert report("best_trials", "run_id", "n_trials", "n_failed", "trial_number") == [
        (1, 4, 1, 2),
        (2, 1, 1, None),
    ]


def test_tie_ranks_earlier_model_first_and_does_not_replace_champion(data_dir, report):
    scores = [
        (1, 0.5, 9.0),
        (1, 0.5, 8.0),
        (1, 0.75, None),
        (2, 0.5, 1.0),
        (3, None, 1.0),
        (4, 0.25, 1.0),
    ]
    models = [
        make_model_version(n, 1, run_id, mape=mape, rmse=rmse)
        for n, (run_id, mape, rmse) in enumerate(scores, 1)
    ]
    write_input_file(data_dir, "model_versions", models)
    ranks = report(
        "model_leaderboard", "model_id", "mape_place", "rmse_place", "mape_gap"
    )
    assert ranks == [
        (1, 1, 2, 0),
        (2, 2, 1, 0),
        (3, 3, None, 0.25),
        (4, 1, 1, 0),
        (6, 1, 1, 0),
    ]
    assert report("champion_history", "model_id", "replaced_id", "valid_to") == [
        (1, None, hour(6)),
        (6, 1, None),
    ]


def test_gaps_peaks_and_outliers_with_an_all_null_series(data_dir, report):
    # The third series has quartiles 10 and 12, so its IQR outlier bounds are 4 and 18.
    series_with_outliers = dict(enumerate([3.9, 4, 10, 10, 11, 12, 12, 18, 18.1]))
    write_series_input(
        data_dir,
        {0: 5, 1: None, 4: 7, 30: 6, 31: NAN},
        {0: None, 2: None},
        series_with_outliers,
    )
    assert report("demand_gaps") == [
        (1, hour(1), hour(3), 3, 2, 1),
        (1, hour(5), hour(29), 25, 25, 0),
        (1, hour(31), hour(31), 1, 0, 1),
        (2, hour(0), hour(2), 3, 1, 2),
    ]
    assert report("peak_demand_day")[:2] == [
        (1, date(2025, 1, 6), 6, 2),
        (2, None, None, 0),
    ]
    assert report("demand_outliers", "series_id", "value", "side") == [
        (3, 3.9, "low"),
        (3, 18.1, "high"),
    ]


def test_load_shape_uses_local_time_and_coverage_counts_unmatched_hours(
    data_dir, report
):
    # Hour 4 is still 23:00 on Sunday in New York.
    write_series_input(data_dir, {4: 10, 5: 20, 29: 40, 30: None})
    write_weather_input(data_dir, {5: 1.0, 29: None})
    assert report("seasonal_load_shape") == [
        ("QAAA", 1, False, 0, 2, 30, 20, 40),
        ("QAAA", 1, True, 23, 1, 10, 10, 10),
    ]
    assert report("weather_join_coverage") == [(1, 1, 4, 2, 2, 1, hour(4), hour(30))]


def test_reports_demand_revisions_and_upsert_changes(data_dir, report):
    write_series_input(data_dir, {1: 5, 2: 6})
    pulls = {3: {1: 4, 2: 6, 3: 1}, 4: {1: 5, 2: "junk"}, 5: {1: 5}}
    pages = [
        make_page(
            n, hour(n), [make_record(hour(h), value) for h, value in values.items()]
        )
        for n, values in pulls.items()
    ]
    write_input_file(data_dir, "demand_pages", pages)
    revisions = report(
        "demand_revisions",
        "period",
        "n_readings",
        "n_changes",
        "last_value",
        "settled_at",
    )
    assert revisions == [
        (hour(1), 3, 1, 5, hour(4)),
        (hour(2), 2, 1, None, hour(4)),
        (hour(3), 1, 0, 1, hour(3)),
    ]
    changes = report(
        "demand_upsert_changes", "period", "change", "old_value", "new_value"
    )
    assert changes == [(hour(2), "update", 6, None), (hour(3), "insert", None, 1)]


def test_49_hour_pull_gap_is_recovered_and_50_hour_gap_loses_one_hour(data_dir, report):
    records = [
        *(make_record(hour(h), "") for h in (51, 52, 100, 101)),
        make_record(hour(99), 1, type="NG"),
    ]
    write_input_file(
        data_dir,
        "demand_pages",
        [make_page(n, hour(h), records) for n, h in enumerate([0, 1, 50, 100.9])],
    )
    assert report("missed_pulls") == [
        (1, hour(1), hour(50), 48, 0, True),
        (1, hour(50), hour(100), 49, 1, False),
    ]
    assert report("demand_pull_audit")[-1] == (
        3,
        1,
        "2025-01-08T04",
        "2025-01-10T04",
        5,
        1,
        1,
        1,
        2,
        2,
    )


def test_three_local_days_have_71_or_73_hours_across_dst_transition(data_dir, report):
    spring = [
        "2025-03-06T23:00",
        "2025-03-07T00:00",
        "2025-03-09T02:00",
        "2025-03-09T23:00",
        "2025-03-10T00:00",
    ]
    autumn = ["2025-11-02T01:00", "2025-11-02T07:00", "2025-11-02T08:00"]
    pulls = [
        make_payload(1, utc("2025-03-09T12:00"), spring),
        make_payload(2, utc("2025-11-02T12:00"), autumn),
    ]
    write_input_file(data_dir, "weather_payloads", pulls)
    assert report("weather_pull_audit") == [
        (1, 1, utc("2025-03-07T05:00"), utc("2025-03-10T04:00"), 5, 1, 2, 1, 1),
        (2, 1, utc("2025-10-31T04:00"), utc("2025-11-03T05:00"), 3, 1, 0, 1, 1),
    ]


def test_category_counts_exclude_empty_fields_and_malformed_lines(data_dir, report):
    lines = [
        CSV_HEADER,
        "2025-01-06T01,Q,,D,,1,",
        "2025-01-06T01,Q,,NG,,1,",
        "never,Q,,D,,1,",
    ]
    write_input_file(data_dir, "demand_exports", [(1, 1, hour(9), "\n".join(lines))])
    assert report("category_counts") == [
        ("respondent", "Q", 2),
        ("type", "D", 1),
        ("type", "NG", 1),
    ]


def test_opposite_correlations_cancel_when_pooled(data_dir, report):
    write_series_input(
        data_dir, {10: 1, 11: 2, 12: 3}, {10: 3, 11: 2, 12: 1}, {10: None}
    )
    write_weather_input(data_dir, {10: 1.0, 11: 3.0, 12: 2.0})
    correlations = {row[:2]: row[2:] for row in report("feature_correlations")}
    assert [correlations[series_id, "temperature_2m"] for series_id in (1, 2, 3)] == [
        (3, pytest.approx(0.5)),
        (3, pytest.approx(-0.5)),
        (0, None),
    ]
    assert (correlations[1, "hour"], correlations[1, "rain"]) == (
        (3, pytest.approx(1)),
        (3, None),
    )
    assert ("temperature_2m", 6, pytest.approx(0)) in report(
        "pooled_feature_correlations"
    )


def test_forecast_error_uses_latest_forecast_per_hour(data_dir, report):
    write_series_input(data_dir, {12: 10, 36: 10, 60: None})
    write_input_file(data_dir, "model_versions", [make_model_version(1)])
    forecasts = [(12, 0, 99), (12, 1, 9), (36, 0, 17), (60, 0, 5)]
    write_input_file(
        data_dir,
        "forecast_log",
        [
            (1, 1, hour(target_hour), hour(issue_hour), value)
            for target_hour, issue_hour, value in forecasts
        ],
    )
    assert report("forecast_error_by_hour") == [("ols", False, 7, 2, -3, 4, 5)]


def test_three_degree_weather_error_adds_six_percent_mape_to_perfect_model(
    data_dir, report
):
    write_series_input(data_dir, dict.fromkeys(range(170), 100.0))
    write_weather_input(data_dir, dict.fromkeys(range(170), 10.0))
    model = make_model_version(
        1, model_alias="prod", intercept=80.0, terms=[make_term("temperature_2m", 2.0)]
    )
    write_input_file(data_dir, "model_versions", [model])
    # Hour 169 is 20:00 in New York.
    write_input_file(
        data_dir,
        "weather_payloads",
        [make_payload(1, hour(167.5), ["2025-01-12T20:00"], temperature_2m=[13])],
    )
    assert ("temperature_2m", 2, 1, -3, 3, 3) in report("weather_forecast_error")
    assert report("forecast_weather_impact") == [(1, 1, 1, 0, 0.06, 6)]
