"""Tests for upserts, recovery from interrupted writes, and protection of directories the warehouse does not own."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from loadcast.sinks.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    resolve_checkpoint_dir,
)
from loadcast.sinks.warehouse import (
    PARTITION_GRAIN,
    Table,
    TableSpec,
    UpsertCounts,
    Warehouse,
)
from tests.support import make_dataframe, hour, collect_sorted_rows
from tests.task_figures import measure_shuffle_rows

UNVERSIONED = TableSpec("plain", ("period",), "period")
VERSIONED = TableSpec("versioned", ("period",), "period", ("version",))
UNPARTITIONED = TableSpec("unpartitioned", ("period",))
BUCKETED = TableSpec("bucketed", ("period",), buckets=4)


def days(spark, values_by_day: dict, version: int | None = None):
    rows = [(hour(24 * day), value, version) for day, value in values_by_day.items()]
    return make_dataframe(spark, rows, "period timestamp, value double, version int")


def read_contents_by_day(table: Table) -> dict:
    rows = collect_sorted_rows(table.read(), "period", "value")
    values_by_day = {(period - hour(0)).days: value for period, value in rows}
    assert len(values_by_day) == len(rows)
    return values_by_day


@pytest.fixture
def warehouse(spark, warehouse_dir, configure) -> Warehouse:
    configure({PARTITION_GRAIN: "day"})
    return Warehouse(spark, warehouse_dir)


@pytest.mark.parametrize(
    "spec",
    [UNVERSIONED, VERSIONED, UNPARTITIONED, BUCKETED],
    ids=lambda spec: spec.name,
)
def test_upsert_merges_rows_and_is_idempotent(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.create_if_absent(days(spark, {1: 10, 2: 20, 3: 30}))
    for batch in ({2: 21, 3: None, 4: 40}, {2: 21, 3: None, 4: 40}, {}):
        table.create_if_absent(days(spark, {9: 90}))
        table.upsert(days(spark, batch, version=1))
        assert read_contents_by_day(table) == {1: 10, 2: 21, 3: None, 4: 40}


def test_older_version_does_not_overwrite_newer_row(spark, warehouse):
    table = warehouse.table(VERSIONED)
    table.upsert(days(spark, {1: 12}, version=2))
    table.upsert(days(spark, {1: 11, 2: 21}, version=1))
    assert read_contents_by_day(table) == {1: 12, 2: 21}


def test_upsert_returns_counts_and_rewrites_and_logs_only_changed_partitions(
    spark, warehouse
):
    table = warehouse.table(UNVERSIONED)
    table.create_if_absent(days(spark, {1: 10, 2: None, 3: 30}))
    files_before = set(table.read().inputFiles())
    assert table.upsert(days(spark, {1: 10, 2: None, 3: 31, 4: 40})) == UpsertCounts(
        inserted=1, matched=3
    )
    files_after = set(table.read().inputFiles())
    assert (len(files_before & files_after), len(files_after)) == (2, 4)
    assert table.upsert(days(spark, {3: 31})) == UpsertCounts(inserted=0, matched=1)
    assert set(table.read().inputFiles()) == files_after and table.changes.after(0) == [
        ["2025-01-09", "2025-01-10"]
    ]


def test_upsert_shuffles_only_existing_rows_near_batch_keys(spark, warehouse_dir):
    table = Warehouse(spark, warehouse_dir).table(
        TableSpec("readings", ("series_id", "period"), "period")
    )
    columns = (
        "id DIV 100 AS series_id",
        "timestamp_seconds(id % 100 * 3600) AS period",
        "1 AS value",
    )
    readings = spark.range(20_000).selectExpr(*columns)
    table.create_if_absent(readings)
    batch = readings.filter("series_id = 7").withColumns(
        {"value": lit(2), "series_id": lit(7)}
    )
    assert max(measure_shuffle_rows(spark, lambda: table.upsert(batch))) < 500
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (1, 19_900),
        (2, 100),
    ]


def test_upsert_rejects_batch_with_duplicate_keys(spark, warehouse):
    table = warehouse.table(UNVERSIONED)
    table.create_if_absent(days(spark, {1: 1}))
    with pytest.raises(ValueError, match="repeats a key"):
        table.upsert(days(spark, {1: 10}).union(days(spark, {1: 11})))
    assert read_contents_by_day(table) == {1: 1}


def test_untouched_partitions_are_neither_read_nor_rewritten(
    spark, warehouse, warehouse_dir
):
    table = warehouse.table(VERSIONED)
    table.create_if_absent(days(spark, {1: 10, 2: 20}))
    (untouched_file,) = Path(
        warehouse_dir, "versioned", "partition_date=2025-01-07"
    ).glob("*.parquet")
    untouched_file.write_text(
        "not Parquet: made up so that reading this file would fail"
    )

    table.upsert(days(spark, {2: 21}, version=1))
    assert untouched_file.read_text().startswith("not Parquet")
    assert collect_sorted_rows(table.read_span(hour(48).date(), date.max), "value") == [
        (21,)
    ]
    assert not list(Path(warehouse_dir, "_staging", "versioned").iterdir())


@pytest.mark.parametrize("spec", [VERSIONED, UNPARTITIONED], ids=lambda spec: spec.name)
def test_next_write_recovers_interrupted_upsert(
    spark, warehouse_dir, configure, monkeypatch, spec
):
    configure({PARTITION_GRAIN: "month"})
    table = Warehouse(spark, warehouse_dir).table(spec)
    table.create_if_absent(days(spark, {1: 10, 2: 20}))

    def fail_after_deleting_old_files(self, staged):
        days(spark, {}).write.mode("overwrite").partitionBy("version").parquet(
            self.path.uri
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_after_deleting_old_files)
        table.upsert(days(spark, {2: 21}, version=1))

    table.create_if_absent(days(spark, {9: 90}))
    assert read_contents_by_day(table) == {1: 10, 2: 21}
    table.upsert(days(spark, {2: 22}, version=2))
    table.recover()
    assert read_contents_by_day(table) == {1: 10, 2: 22}


def test_empty_table_preserves_schema_and_accepts_inserts(spark, warehouse):
    table = warehouse.table(UNVERSIONED)
    assert table.replace(days(spark, {})).columns == ["period", "value", "version"]
    table.insert_new(days(spark, {1: 10}))
    table.insert_new(days(spark, {1: 11, 2: 20}))
    assert read_contents_by_day(table) == {1: 10, 2: 20}


def test_replace_drops_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = warehouse.table(UNVERSIONED)
    table.replace(days(spark, {1: 10}))
    table.replace(days(spark, {2: 20}))
    assert read_contents_by_day(table) == {2: 20}


def test_partition_grain_config_applies_only_to_new_warehouses(
    spark, warehouse_dir, configure
):
    assert Warehouse(spark, warehouse_dir).grain == "month"
    configure({PARTITION_GRAIN: "day"})
    assert (Warehouse(spark).grain, Warehouse(spark, warehouse_dir).grain) == (
        "day",
        "month",
    )


def test_warehouse_rejects_nonempty_unmanaged_directory(spark, tmp_path):
    (tmp_path / "features").mkdir()
    with pytest.raises(ValueError, match="empty folder"):
        Warehouse(spark, str(tmp_path))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    checkpoint_uri = (
        spark.conf.get(CHECKPOINT_DIR, None) or resolve_checkpoint_dir(spark).uri
    )
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(checkpoint_uri).path
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        resolve_checkpoint_dir(fake_spark)
