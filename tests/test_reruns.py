"""Tests for job side outputs and rerun behavior against a persistent warehouse."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr
from loadcast.plans import features, ingestion
from loadcast.plans.exploration import explore_demand_history
from loadcast.plans.feeds import feed_quarantine
from loadcast.plans.selection import promote_champion, decide_promotions
from loadcast.sinks import layout
from loadcast.sinks.warehouse import Warehouse
from tests.odd_tables import CSV_HEADER, LONG
from tests.support import (
    assert_frames_equal,
    run_reference_sql,
    hour,
    write_input_file,
    make_page,
    read_input,
    make_record,
    collect_sorted_rows,
)


def test_hourly_ingest_replay_is_idempotent(spark, odd_tables, warehouse_dir):
    first_run_df = ingestion.hourly_ingest_run(spark, odd_tables, warehouse_dir)
    replay_df = ingestion.hourly_ingest_run(
        spark, odd_tables, warehouse_dir, replay=True
    )
    assert_frames_equal(
        replay_df,
        first_run_df.withColumns(
            {"matched": expr("matched + inserted"), "inserted": expr("0L")}
        ),
    )

    warehouse = Warehouse(spark, warehouse_dir)
    assert_frames_equal(
        ingestion.DEMAND_FEED.readings(warehouse),
        run_reference_sql(odd_tables, "ingest_demand"),
    )
    assert_frames_equal(
        ingestion.WEATHER_FEED.readings(warehouse),
        run_reference_sql(odd_tables, "ingest_weather"),
    )
    assert_frames_equal(
        feed_quarantine(spark, odd_tables, warehouse_dir),
        run_reference_sql(odd_tables, "feed_quarantine"),
    )
    assert collect_sorted_rows(
        warehouse.table(layout.UNRESOLVED_HOURS).read(), "local_time"
    ) == [
        ("2025-03-09T02:00",),
        ("2025-11-02T01:00",),
        ("2025-11-02T01:30",),
    ]
    assert warehouse.last_report("ingest_demand")["pulled"] == len(
        run_reference_sql(odd_tables, "parse_demand_records")
    )


def test_ingest_writes_no_data_without_new_files_and_loads_late_arrivals(
    spark, data_dir, warehouse_dir
):
    def run_ingest() -> tuple:
        demand_df = ingestion.ingest_demand(spark, data_dir, warehouse_dir)
        return Warehouse(spark, warehouse_dir).last_report("ingest_demand")[
            "landed"
        ], collect_sorted_rows(demand_df, "value")

    write_input_file(
        data_dir,
        "demand_pages",
        [
            make_page(9, hour(900), [make_record(hour(899), 7)]),
            make_page(8, hour(900), "cut off"),
        ],
    )
    assert run_ingest() == (2, [(7,)])
    initial_files = set(Path(warehouse_dir).rglob("*.parquet"))
    assert (
        run_ingest() == (0, [(7,)])
        and set(Path(warehouse_dir).rglob("*.parquet")) == initial_files
    )
    os.utime(
        write_input_file(
            data_dir, "demand_pages", [make_page(1, hour(5), [make_record(hour(4), 8)])]
        ),
        (1e9, 1e9),
    )
    assert (
        run_ingest() == (1, [(7,), (8,)])
        and set(Path(warehouse_dir).rglob("*.parquet")) > initial_files
    )


def test_feed_failure_is_reported_without_blocking_other_feed(
    spark, data_dir, warehouse_dir
):
    write_input_file(
        data_dir, "demand_pages", [make_page(1, hour(5), [make_record(hour(4), 7)])]
    )
    with pytest.raises(ExceptionGroup):
        ingestion.hourly_ingest_run(spark, data_dir, warehouse_dir)

    warehouse = Warehouse(spark, warehouse_dir)
    report = warehouse.last_report("hourly_ingest_run")
    assert (
        "PATH_NOT_FOUND" in report["weather"]["failed"]
        and report["demand"]["inserted"] == 1
    )

    write_input_file(data_dir, "weather_payloads", [])
    write_input_file(
        data_dir,
        "demand_pages",
        [make_page(2, hour(6), [make_record(hour(4), 7), make_record(hour(5), 8)])],
    )
    retry_df = ingestion.hourly_ingest_run(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(
        retry_df, "feed", "landed", "inserted", "table_rows"
    ) == [("demand", 1, 1, 2), ("weather", 0, 0, 0)]


def test_backfill_respects_time_range_and_preserves_ingested_readings(
    spark, data_dir, warehouse_dir
):
    lines = [f"{hour(n):%Y-%m-%dT%H},QAAA,,D,,{n}," for n in range(5)]
    write_input_file(
        data_dir, "demand_exports", [(1, 1, hour(10), "\n".join([CSV_HEADER, *lines]))]
    )
    write_input_file(
        data_dir,
        "demand_pages",
        [
            make_page(1, hour(9), [make_record(hour(1), 91)]),
            make_page(2, hour(11), [make_record(hour(2), 92)]),
        ],
    )
    ingestion.ingest_demand(spark, data_dir, warehouse_dir)
    demand_df = ingestion.backfill_demand(
        spark, data_dir, warehouse_dir, hour(1).replace(tzinfo=None), hour(4)
    )
    assert collect_sorted_rows(demand_df, "period", "value") == [
        (hour(1), 91),
        (hour(2), 92),
        (hour(3), 3),
    ]


def test_incremental_feature_refresh_matches_full_rebuild(
    spark, odd_tables, warehouse_dir
):
    features.refresh_features_incremental(spark, odd_tables, warehouse_dir)
    assert features.refresh_features_incremental(
        spark, odd_tables, warehouse_dir
    ).isEmpty()
    warehouse = Warehouse(spark, warehouse_dir)
    refreshed_rows = collect_sorted_rows(warehouse.table(layout.FEATURE_TABLE).read())
    assert refreshed_rows == collect_sorted_rows(
        features.build_feature_table(spark, odd_tables, warehouse_dir)
    )


def test_champion_promotion_is_idempotent(spark, odd_tables, warehouse_dir):
    decisions_df = promote_champion(spark, odd_tables, warehouse_dir)
    assert (
        promote_champion(spark, odd_tables, warehouse_dir).filter("promoted").isEmpty()
    )
    registry_df = Warehouse(spark, warehouse_dir).table(layout.SERIES_REGISTRY).read()

    assert registry_df.count() == read_input(odd_tables, "model_versions").num_rows
    champions = collect_sorted_rows(
        decisions_df.dropna(subset="champion_id"), "champion_id"
    )
    assert (
        collect_sorted_rows(registry_df.filter("model_alias = 'prod'"), "model_id")
        == champions
    )
    assert collect_sorted_rows(
        registry_df.filter("model_alias = 'Prod'"), "model_id"
    ) == [(19,)]
    assert (
        decisions_df.filter("promoted").count()
        > 0
        == decide_promotions(registry_df).filter("promoted").count()
    )


def test_exploration_stages_history_without_modifying_raw_files(
    spark, odd_tables, warehouse_dir
):
    def read_raw_files():
        return {
            path: path.read_bytes()
            for path in Path(odd_tables, "demand_exports.parquet").iterdir()
        }

    before = read_raw_files()
    explore_demand_history(spark, odd_tables, warehouse_dir)
    assert read_raw_files() == before

    warehouse = Warehouse(spark, warehouse_dir)
    staged_df = warehouse.table(layout.STAGED_HISTORY).read()
    assert staged_df.columns == ["file_id", "series_id", "period", "value"]
    assert staged_df.count() == len(run_reference_sql(odd_tables, "read_demand_csv"))
    daily_means_df = (
        warehouse.table(layout.HISTORY_DAILY_MEANS)
        .read()
        .filter(col("series_id") == LONG)
    )
    assert (daily_means_df.count(), daily_means_df.dropna().count()) == (367, 2)
