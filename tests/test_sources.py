"""Tests for the parsers and the paginated feed. All test data is synthetic, and much of it is deliberately malformed."""

import csv
import io
import json
from datetime import datetime, timedelta
from hypothesis import strategies as st
from loadcast.plans.feeds import (
    expand_weather_grids,
    read_demand_csv,
    scan_demand_pulls,
)
from loadcast.plans.ingestion import backfill_demand, pull_and_upsert_demand
from loadcast.sinks import layout
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.demand_pages import parse_pages
from loadcast.sources.paged_feed import fetch_pulls, live_source
from tests.support import (
    make_dataframe,
    hour,
    write_input_file,
    make_page,
    make_record,
    collect_sorted_rows,
)

single_line_text = st.text(st.sampled_from("ab ,\"\\'#é\t;"), max_size=8)


def test_malformed_lines_and_grids_are_quarantined_once(
    spark, odd_tables, warehouse_dir
):
    for job in (read_demand_csv, expand_weather_grids) * 2:
        job(spark, odd_tables, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    line_errors = [
        "bad_time",
        *["bad_quoting"] * 3,
        *["field_count"] * 2,
        *["bad_time"] * 2,
    ]
    grid_errors = ["wrong_length", *["bad_axis"] * 4, "missing_array", "wrong_length"]
    quarantined_lines = warehouse.table(layout.QUARANTINED_LINES).read()
    assert collect_sorted_rows(quarantined_lines, "line_number", "reason") == [
        *enumerate(line_errors, 11)
    ]
    assert collect_sorted_rows(
        warehouse.table(layout.QUARANTINED_GRIDS).read(), "grid_id", "reason"
    ) == [*enumerate(grid_errors, 15)]


def test_nonstandard_json_is_rejected(spark):
    bodies = [
        '{"response":{"data":[],"total":NaN}}',
        '{"response":{"data":[],}}',
        '{"response":{"data":[]}}]',
    ]
    pages = make_dataframe(
        spark,
        [make_page(n, hour(0), body) for n, body in enumerate(bodies)],
        "demand_pages",
    )
    assert collect_sorted_rows(parse_pages(pages), "reason") == [("not_json",)] * 3


def test_paginated_pull_ingests_all_records_and_handles_page_failures(
    spark, data_dir, warehouse_dir
):
    def fetch(request):
        if (request.series_id, request.page_offset) in {(2, 2), (3, 0)}:
            raise TimeoutError
        start, end = (
            datetime.fromisoformat(text) for text in (request.start, request.end)
        )
        hours = [
            start + timedelta(hours=n)
            for n in range((end - start) // timedelta(hours=1) + 1)
        ]
        page_hours = hours[
            request.page_offset : request.page_offset + request.page_length
        ]
        records = [
            {**request._asdict(), "period": f"{h:%Y-%m-%dT%H}", "value": h.hour}
            for h in page_hours
        ]
        return json.dumps({"response": {"total": str(len(hours)), "data": records}})

    ddl = "pull_id long, series_id long, respondent string, pulled_at timestamp"
    pulls = make_dataframe(
        spark, [(series_id, series_id, "Q", hour(9.5)) for series_id in (1, 2, 3)], ddl
    )
    source = live_source(fetch, page_length=2, lookback_hours=4, connections=2)
    pages = fetch_pulls(pulls, source).pages
    assert collect_sorted_rows(pages, "series_id", "page_offset") == [
        (1, 0),
        (1, 2),
        (1, 4),
        (2, 0),
        (2, 2),
        (2, 4),
        (3, 0),
    ]

    pages.write.parquet(f"{data_dir}/demand_pages.parquet")
    scans = scan_demand_pulls(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(scans, "n_records", "complete") == [
        (0, False),
        (3, False),
        (5, True),
    ]
    pull_records = (
        Warehouse(spark, warehouse_dir)
        .table(layout.PULL_RECORDS)
        .read()
        .filter("series_id = 1")
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(pull_records, "page_offset", "position", "value")
    ] == [5, 6, 7, 8, 9]

    stored_demand = pull_and_upsert_demand(
        spark, data_dir, warehouse_dir, pulls, source
    )
    assert collect_sorted_rows(stored_demand, "pull_id", "value") == [
        (1, value) for value in range(5, 10)
    ]
    assert collect_sorted_rows(
        Warehouse(spark, warehouse_dir).table(layout.FAILED_PULLS).read(), "pull_id"
    ) == [(2,), (3,)]


def test_long_pull_fetches_all_pages_and_pull_with_implausible_total_fails(
    spark, data_dir, warehouse_dir
):
    long_pull_pages = [
        make_page(
            n,
            hour(9),
            [make_record(hour(9), n)],
            70,
            pull_id=1,
            page_offset=n,
            page_length=1,
        )
        for n in range(70)
    ]
    write_input_file(
        data_dir,
        "demand_pages",
        [
            *long_pull_pages,
            make_page(99, hour(10), [make_record(hour(9), -1)], 10**17, page_length=1),
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            pull_and_upsert_demand(spark, data_dir, warehouse_dir), "value", "pull_id"
        ) == [(69, 1)]
    report = Warehouse(spark, warehouse_dir).last_report("pull_and_upsert_demand")
    assert report == {
        "pulls": 2,
        "failed_pulls": 1,
        "pulled": 70,
        "inserted": 0,
        "matched": 1,
    }
