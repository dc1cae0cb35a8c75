"""Tests for the number of times a job shuffles the full demand table."""

import pytest

from loadcast.jobs import JOBS
from tests.support import (
    hour,
    write_input_file,
    make_model_version,
    make_page,
    make_payload,
    make_record,
    make_term,
)
from tests.task_figures import measure_shuffle_rows

N_SERIES, N_HOURS = 10, 1000


@pytest.fixture
def even_tables(data_dir) -> str:
    series_ids = range(N_SERIES)
    hours = range(N_HOURS)
    write_input_file(data_dir, "load_series", [(n, "made up", 1) for n in series_ids])
    write_input_file(
        data_dir,
        "demand_hourly",
        [(n, "QAAA", hour(h), 100.0 + h % 24 + n) for n in series_ids for h in hours],
    )
    write_input_file(
        data_dir, "weather_hourly", [(1, hour(h), h % 17, 0.0, 0.0, 0.0) for h in hours]
    )
    write_input_file(
        data_dir, "demand_pages", [make_page(1, hour(500), [make_record(hour(499), 5)])]
    )
    write_input_file(
        data_dir,
        "weather_payloads",
        [make_payload(1, hour(500), ["2025-01-26T12:00", "2025-01-26T18:00"])],
    )
    prod_model_fields = {
        "model_alias": "prod",
        "intercept": 1.0,
        "terms": [make_term("lag_24h", 1.0)],
    }
    write_input_file(
        data_dir,
        "model_versions",
        [make_model_version(n, n, **prod_model_fields) for n in series_ids],
    )
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "ols_forecast",
        "elastic_net_fit",
        "tune_elastic_net",
        "ols_significance",
    ],
)
def test_training_uses_two_full_shuffles_with_auto_broadcast_disabled(
    spark, even_tables, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_row_counts = measure_shuffle_rows(
        spark, lambda: JOBS[name](spark, even_tables).collect()
    )
    assert sum(n_rows > N_SERIES * N_HOURS / 2 for n_rows in shuffle_row_counts) == 2
