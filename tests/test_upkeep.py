"""Tests for keeping a warehouse's feature table up to date across builds, backfills, pulls and option changes."""

from pathlib import Path

import pytest

from loadcast.plans.features import build_feature_table, refresh_features_incremental
from loadcast.plans.ingestion import backfill_demand, backfill_weather
from tests.support import (
    hour,
    write_input_file,
    make_page,
    make_record,
    collect_sorted_rows,
)

# Two ranges of hour offsets, months apart. The first spans the January/February boundary.
EARLY, LATE = range(500, 800), range(4000, 4030)


@pytest.fixture
def history(data_dir) -> str:
    write_input_file(data_dir, "load_series", [(1, None, 1), (2, None, 1)])
    write_input_file(
        data_dir,
        "demand_hourly",
        [(1, "QAAA", hour(n), float(n)) for n in (*EARLY, *LATE) if n != 510],
    )
    write_input_file(
        data_dir,
        "weather_hourly",
        [(1, hour(n), 5.0, 0.0, 0.0, 0.0) for n in (*EARLY, *LATE) if n != 790],
    )
    write_input_file(data_dir, "demand_pages", [])
    write_input_file(data_dir, "weather_payloads", [])
    return data_dir


def test_refresh_for_new_series_does_not_read_old_partitions(
    spark, history, warehouse_dir
):
    build_feature_table(spark, history, warehouse_dir)
    old_files = list(
        Path(warehouse_dir).glob("features/partition_date=2025-0[12]-01/*.parquet")
    )
    for path in old_files:
        path.write_text("not Parquet: made up so that reading this file would fail")
    write_input_file(
        history,
        "demand_pages",
        [make_page(1, hour(4020), [make_record(hour(4019), 8)], series_id=2)],
    )
    refreshed = refresh_features_incremental(spark, history, warehouse_dir)
    assert old_files and collect_sorted_rows(refreshed, "series_id", "period") == [
        (2, hour(4019))
    ]
