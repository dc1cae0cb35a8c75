"""Tests that per-series fits stream feature rows without a sort, which would spill to disk."""

import pytest

from loadcast.jobs import JOBS
from loadcast.models import moments
from tests.support import hour, write_input_file, collect_sorted_rows


@pytest.mark.parametrize(
    "name",
    [
        "refit_best_elastic_net",
        "ols_per_series",
    ],
)
def test_training_rows_are_aggregated_without_sorting(
    spark, data_dir, monkeypatch, name
):
    series_ids = range(2)
    hours = range(668)
    plans = []
    write_input_file(data_dir, "load_series", [(n, "made up", 1) for n in series_ids])
    write_input_file(
        data_dir,
        "demand_hourly",
        [(n, "QAAA", hour(h), 100.0 + h % 23 + n) for n in series_ids for h in hours],
    )
    write_input_file(
        data_dir, "weather_hourly", [(1, hour(h), h % 17, 0.0, 0.0, 0.0) for h in hours]
    )
    write_input_file(
        data_dir,
        "tuning_trials",
        [
            (n, n, n, "elastic_net", 0, '{"alpha":1,"l1_ratio":0.5}', 0.1)
            for n in series_ids
        ],
    )

    def spy(df, *args, original=moments._partly_merged):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original(df, *args)

    monkeypatch.setattr(moments, "_partly_merged", spy)
    assert collect_sorted_rows(
        JOBS[name](spark, data_dir), "series_id", "n_train", "n_test"
    ) == [(n, 400, 100) for n in series_ids]
    assert len(plans) == 1 and "Sort" not in plans[0]
