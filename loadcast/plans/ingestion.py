"""Hourly ingestion and bulk backfills of the demand and weather feeds into the live tables.

Ingestion is incremental: each run reads only unprocessed landed files, so its cost scales with the new data. With
``replay`` it reprocesses all files, which changes nothing unless the options differ.
"""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from loadcast.columns import LOCATION_HOUR, SERIES_HOUR, WEATHER_VARIABLES
from loadcast.functions.clock import LOCAL_ZONE, is_whole_hour
from loadcast.operators.groups import Groups
from loadcast.operators.joins import join_dimension
from loadcast.operators.latest import get_latest_records
from loadcast.session import map_concurrently, run_concurrently
from loadcast.sinks import layout
from loadcast.sinks.files import SharedPath
from loadcast.sinks.layout import BACKFILL_TIER, FEED_TIER
from loadcast.sinks.scratch import cached, materialize, scratch_scope
from loadcast.sinks.warehouse import Table, TableSpec, Warehouse
from loadcast.sources.demand_csv import accepted_lines, export_lines, read_csv_folder
from loadcast.sources.demand_pages import (
    DEMAND_TYPE,
    LOOKBACK_HOURS,
    judge_records,
    parse_pages,
)
from loadcast.sources.landing import NewFiles
from loadcast.sources.local import create_local_dataframe
from loadcast.sources.paged_feed import PageSource, fetch_pulls, landed_source
from loadcast.sources.tables import SCHEMAS, read_deliveries, read_finite, read_table
from loadcast.sources.weather_grids import check_grids, grid_points
from loadcast.sources.weather_payloads import PAST_DAYS, judge_hours, parse_payloads

log = logging.getLogger(__name__)

BACKFILL_START = datetime(2024, 11, 1, tzinfo=UTC)
BACKFILL_END = datetime(2025, 11, 1, tzinfo=UTC)

_COUNT_NAMES = ("landed", "rejected", "pulled", "kept", "inserted", "matched")


@dataclass(frozen=True)
class Feed:
    """A feed definition: its landing location, parsing and validation functions, and target tables."""

    name: str
    landing: str
    history: str
    delivery_id: str
    columns: tuple[str, ...]
    parse: Callable[[DataFrame], DataFrame]
    judge: Callable[[DataFrame], DataFrame]
    table: TableSpec
    refused: TableSpec
    unresolved: TableSpec | None = None

    def open_table(self, warehouse: Warehouse, data_dir: str) -> Table:
        """Return the live table. If missing, create it from the stored history, or empty if there is no history."""
        spark = warehouse.spark
        table = warehouse.table(self.table)
        table.recover()
        if table.exists():
            return table
        if SharedPath(spark, f"{data_dir}/{self.history}.parquet").exists():
            stored_df = read_finite(spark, data_dir, self.history)
            history_df = Groups.measure(stored_df, self.table.key[:1]).distinct(
                stored_df
            )
        else:
            history_df = create_local_dataframe(spark, [], SCHEMAS[self.history])
        table.create_if_absent(self.stamped(history_df), clustered=True)
        return table

    def stamped(
        self, readings: DataFrame, tier: int | None = None, **provenance: str
    ) -> DataFrame:
        """Project readings to the live table schema. ``provenance`` maps columns to SQL; omitted ones are null."""
        exprs = {"tier": lit(tier)} | {
            name: expr(sql) for name, sql in provenance.items()
        }
        columns = (
            exprs.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in layout.PROVENANCE.items()
        )
        return readings.select(*self.columns, *columns)

    def readings(self, warehouse: Warehouse) -> DataFrame:
        """Read the live table without its provenance columns."""
        return warehouse.table(self.table).read().select(*self.columns)

    def quarantine(self, parsed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Insert rejected deliveries into the feed's quarantine table and return that table."""
        rejected_df = parsed_df.filter(col("reason").isNotNull()).select(
            lit(self.name).alias("feed"),
            col(self.delivery_id).alias("source_id"),
            "pulled_at",
            "reason",
            "body",
        )
        table = warehouse.table(self.refused)
        table.insert_new(rejected_df)
        return table.read()

    def kept(self, classified_df: DataFrame) -> DataFrame:
        """Return the readings that pass the feed's filters, with provenance columns."""
        valid_df = classified_df.filter(col("verdict") == "kept")
        return self.stamped(
            valid_df,
            FEED_TIER,
            pulled_at="pulled_at",
            source_id=self.delivery_id,
            position="position",
        )

    def winners(self, classified_df: DataFrame) -> DataFrame:
        """Deduplicate valid readings by key, keeping the one from the latest pull."""
        return get_latest_records(
            self.kept(classified_df), self.table.key, self.table.version
        )

    def screen(self, deliveries: DataFrame, warehouse: Warehouse) -> "Screened":
        """Parse a batch of deliveries once, quarantine invalid data and deduplicate the valid readings."""
        with cached(self.parse(deliveries)) as parsed_df:
            classified_df = self.judge(parsed_df)
            latest_df, metrics, *_ = run_concurrently(
                warehouse.spark,
                lambda: materialize(self.winners(classified_df)),
                lambda: _count_outcomes(parsed_df, classified_df),
                lambda: self.quarantine(parsed_df, warehouse),
                lambda: self._quarantine_unresolved(classified_df, warehouse),
            )
        return Screened(latest_df, metrics)

    def ingest(
        self, warehouse: Warehouse, data_dir: str, replay: bool = False
    ) -> dict[str, int]:
        """Upsert newly landed files into the live table, then report and return the ingestion metrics."""
        files = NewFiles(warehouse, data_dir, self.landing, replay)
        metrics = dict.fromkeys(_COUNT_NAMES, 0)
        with scratch_scope():
            table, batch = run_concurrently(
                warehouse.spark,
                lambda: self.open_table(warehouse, data_dir),
                lambda: self.screen(files.read(), warehouse) if files else None,
            )
            if batch:
                metrics = batch.upsert_into(table)
                files.mark_absorbed()
        warehouse.report(f"ingest_{self.name}", metrics)
        return metrics

    def _quarantine_unresolved(
        self, classified_df: DataFrame, warehouse: Warehouse
    ) -> None:
        if self.unresolved:
            renamed_df = classified_df.withColumnsRenamed(
                {self.delivery_id: "source_id", "verdict": "reason"}
            )
            unresolved_df = renamed_df.filter(col("reason") == "unresolved").drop(
                "period", "is_forecast", "clock"
            )
            warehouse.table(self.unresolved).insert_new(unresolved_df)


@dataclass(frozen=True)
class Screened:
    """A materialized batch of validated, deduplicated readings and its validation metrics."""

    winners: DataFrame
    figures: dict[str, int]

    def upsert_into(self, table: Table) -> dict[str, int]:
        return self.figures | vars(table.upsert(self.winners))


DEMAND_FEED = Feed(
    name="demand",
    landing="demand_pages",
    history="demand_hourly",
    delivery_id="page_id",
    columns=("series_id", "respondent", "period", "value"),
    parse=parse_pages,
    judge=judge_records,
    table=layout.DEMAND,
    refused=layout.QUARANTINED_PAGES,
)
WEATHER_FEED = Feed(
    name="weather",
    landing="weather_payloads",
    history="weather_hourly",
    delivery_id="payload_id",
    columns=("location_id", "period", *WEATHER_VARIABLES),
    parse=parse_payloads,
    judge=judge_hours,
    table=layout.WEATHER,
    refused=layout.QUARANTINED_PAYLOADS,
    unresolved=layout.UNRESOLVED_HOURS,
)
FEEDS = (DEMAND_FEED, WEATHER_FEED)


def build_demand_feed(lookback_hours: int) -> Feed:
    """Return a demand feed that keeps records up to ``lookback_hours`` before each pull."""
    return replace(
        DEMAND_FEED, judge=partial(judge_records, lookback_hours=lookback_hours)
    )


def build_weather_feed(past_days: int, feed_zone: str) -> Feed:
    """Return a weather feed that reads times in ``feed_zone`` and keeps ``past_days`` local days before a pull date."""
    return replace(
        WEATHER_FEED, judge=partial(judge_hours, zone=feed_zone, past_days=past_days)
    )


def ingest_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
    replay: bool = False,
) -> DataFrame:
    """Upsert the landed demand pages into the demand table and return the table.

    Pulls overlap by 48 hours, so late-arriving and revised readings correct the stored data. The latest pull takes
    precedence even if its value is null, and rows are never deleted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    build_demand_feed(lookback_hours).ingest(warehouse, data_dir, replay)
    return DEMAND_FEED.readings(warehouse)


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    past_days: int = PAST_DAYS,
    feed_zone: str = LOCAL_ZONE,
    replay: bool = False,
) -> DataFrame:
    """Upsert the landed weather payloads into the weather table and return the table.

    Hours after a payload's pull time are forecasts and are never stored as observations. Local times in a DST gap or
    overlap are quarantined because they don't map to a unique timestamp.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    build_weather_feed(past_days, feed_zone).ingest(warehouse, data_dir, replay)
    return WEATHER_FEED.readings(warehouse)


def hourly_ingest_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
    past_days: int = PAST_DAYS,
    feed_zone: str = LOCAL_ZONE,
    replay: bool = False,
) -> DataFrame:
    """Run the scheduled ingestion of both feeds concurrently and return one row of metrics per feed."""
    warehouse = Warehouse(spark, warehouse_dir)
    results = ingest_feeds(
        warehouse, data_dir, lookback_hours, past_days, feed_zone, replay
    )
    rows = [
        {"feed": feed.name, **metrics, "table_rows": feed.readings(warehouse).count()}
        for feed, metrics in zip(FEEDS, results)
    ]
    metrics_schema = ", ".join(
        f"{name} bigint" for name in (*_COUNT_NAMES, "table_rows")
    )
    return create_local_dataframe(spark, rows, f"feed string, {metrics_schema}")


def ingest_feeds(
    warehouse: Warehouse,
    data_dir: str,
    lookback_hours: int = LOOKBACK_HOURS,
    past_days: int = PAST_DAYS,
    feed_zone: str = LOCAL_ZONE,
    replay: bool = False,
) -> list[dict[str, int]]:
    """Ingest each feed in ``FEEDS`` as an independent task and return their metrics.

    A failed task neither blocks nor rolls back the other. Failures are raised after both results are reported, so a
    scheduler can detect them and retry.
    """

    def try_ingest(feed: Feed) -> dict[str, int] | Exception:
        try:
            return feed.ingest(warehouse, data_dir, replay)
        except Exception as exc:
            log.exception("the %s feed failed", feed.name)
            return exc

    results = map_concurrently(
        warehouse.spark,
        try_ingest,
        [build_demand_feed(lookback_hours), build_weather_feed(past_days, feed_zone)],
    )
    warehouse.report(
        "hourly_ingest_run",
        {
            feed.name: (
                {"failed": str(result)} if isinstance(result, Exception) else result
            )
            for feed, result in zip(FEEDS, results)
        },
    )
    if failures := [result for result in results if isinstance(result, Exception)]:
        raise ExceptionGroup("the hourly run failed", failures)
    return results


def pull_and_upsert_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pulls: DataFrame | None = None,
    source: PageSource | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Fetch paginated pulls, upsert the complete ones and return the table with each reading's ``pull_id``.

    An incomplete pull is discarded, including its valid pages, and recorded in ``quarantine/pulls``. Pass ``pulls``
    and a ``live_source`` to fetch from the feed. By default, the landed pages are replayed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = DEMAND_FEED.open_table(warehouse, data_dir)
    if pulls is None:
        requests = read_table(spark, data_dir, "demand_pages").select(
            "pull_id", "series_id", "respondent", "pulled_at"
        )
        pulls = get_latest_records(
            requests, ["pull_id"], ["pulled_at", "series_id", "respondent"]
        )

    with scratch_scope():
        fetched = fetch_pulls(
            pulls,
            source or landed_source(read_deliveries(spark, data_dir, "demand_pages")),
        )
        complete_pull_pages = join_dimension(
            fetched.pages, fetched.pulls.filter("succeeded"), ["pull_id"], "left_semi"
        )
        records = materialize(
            judge_records(parse_pages(complete_pull_pages), lookback_hours)
        )
        position_sql = "shiftleft(bigint(page_offset), 32) + position"
        provenance = {
            "pulled_at": "pulled_at",
            "source_id": "pull_id",
            "position": position_sql,
            "pull_id": "pull_id",
        }
        readings = DEMAND_FEED.stamped(
            records.filter(col("verdict") == "kept"), FEED_TIER, **provenance
        )
        upsert_result = table.upsert(
            materialize(
                get_latest_records(readings, table.spec.key, table.spec.version)
            )
        )

        failed_pulls = fetched.pulls.filter("NOT succeeded").drop("succeeded")
        warehouse.table(layout.FAILED_PULLS).insert_new(failed_pulls)
        metrics = {
            "pulls": fetched.pulls.count(),
            "failed_pulls": failed_pulls.count(),
            "pulled": records.count(),
        }
    warehouse.report("pull_and_upsert_demand", metrics | vars(upsert_result))
    return table.read().select(*DEMAND_FEED.columns, "pull_id")


def backfill_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = BACKFILL_START,
    end: datetime = BACKFILL_END,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert the CSV demand history in ``[start, end)`` into the demand table and return the table.

    Reads from ``csv_dir`` if given (see ``read_csv_folder`` for the layout), otherwise from the exports table. The
    latest export takes precedence, but a backfill never overwrites a live feed reading, regardless of run order.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def build_batch() -> DataFrame:
        lines = validate_export_lines(warehouse, data_dir, csv_dir)
        demand_lines = lines.filter(
            (col("type") == DEMAND_TYPE) & _in_period_range(start, end)
        )
        readings = DEMAND_FEED.stamped(
            demand_lines, BACKFILL_TIER, pulled_at="exported_at", source_id="file_id"
        )
        return get_latest_records(
            readings, SERIES_HOUR, [*layout.PROVENANCE, "value", "respondent"]
        )

    return _backfill(DEMAND_FEED, build_batch, warehouse, data_dir)


def backfill_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = BACKFILL_START,
    end: datetime = BACKFILL_END,
) -> DataFrame:
    """Upsert the gridded weather history in ``[start, end)`` into the weather table and return the table.

    Only on-the-hour points at or before the grid's pull time are stored.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def build_batch() -> DataFrame:
        is_eligible = (
            is_whole_hour("period")
            & (col("period") <= col("pulled_at"))
            & _in_period_range(start, end)
        )
        points = validate_weather_grids(warehouse, data_dir).filter(is_eligible)
        provenance = {
            "pulled_at": "pulled_at",
            "source_id": "grid_id",
            "position": "position",
        }
        return get_latest_records(
            WEATHER_FEED.stamped(points, BACKFILL_TIER, **provenance),
            LOCATION_HOUR,
            list(layout.PROVENANCE),
        )

    return _backfill(WEATHER_FEED, build_batch, warehouse, data_dir)


def validate_export_lines(
    warehouse: Warehouse, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Parse the CSV exports once, quarantine malformed lines and return the valid lines as typed rows."""
    spark = warehouse.spark
    exports = (
        read_csv_folder(spark, csv_dir)
        if csv_dir
        else read_deliveries(spark, data_dir, "demand_exports")
    )
    parsed_df = materialize(export_lines(exports))
    rejected_df = parsed_df.filter(col("reason").isNotNull()).select(
        "file_id", "line_number", "series_id", "reason", "line"
    )
    warehouse.table(layout.QUARANTINED_LINES).insert_new(rejected_df)
    return accepted_lines(parsed_df)


def validate_weather_grids(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Quarantine grids whose arrays don't match their time axis and return the points of the valid grids."""
    checked_df = check_grids(read_table(warehouse.spark, data_dir, "weather_grids"))
    warehouse.table(layout.QUARANTINED_GRIDS).insert_new(
        checked_df.filter(col("reason").isNotNull())
    )
    return grid_points(checked_df)


def _backfill(
    feed: Feed,
    build_batch: Callable[[], DataFrame],
    warehouse: Warehouse,
    data_dir: str,
) -> DataFrame:
    with scratch_scope():
        table, batch = run_concurrently(
            warehouse.spark,
            lambda: feed.open_table(warehouse, data_dir),
            lambda: materialize(build_batch()),
        )
        table.upsert(batch)
    return feed.readings(warehouse)


def _in_period_range(start: datetime, end: datetime) -> Column:
    return (col("period") >= _ensure_timezone(start)) & (
        col("period") < _ensure_timezone(end)
    )


def _ensure_timezone(timestamp: datetime) -> datetime:
    """Interpret a naive datetime as UTC, so results don't depend on the host's time zone."""
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _count_outcomes(parsed_df: DataFrame, classified_df: DataFrame) -> dict[str, int]:
    """Count deliveries and readings by validation outcome in a single query."""
    deliveries = parsed_df.select(
        when(col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome")
    )
    readings = classified_df.select(
        when(col("verdict") == "kept", "kept").otherwise("dropped")
    )
    counts = Counter(
        dict(deliveries.union(readings).groupBy("outcome").count().collect())
    )
    return {
        "landed": counts["accepted"] + counts["rejected"],
        "rejected": counts["rejected"],
        "pulled": counts["kept"] + counts["dropped"],
        "kept": counts["kept"],
    }
