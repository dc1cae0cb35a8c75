"""Full rebuilds and incremental refreshes of the warehouse feature table."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from loadcast.operators.features import Locale, build_features, join_weather
from loadcast.operators.joins import with_join_hint
from loadcast.operators.refresh import (
    compute_period_spans,
    recompute_affected_rows,
    find_changed_rows,
    extend_period_spans,
)
from loadcast.plans.ingestion import DEMAND_FEED, FEEDS, WEATHER_FEED, Feed
from loadcast.sinks import layout
from loadcast.sinks.files import Journal
from loadcast.sinks.scratch import materialize, scratch_scope
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.tables import read_finite, read_table, read_weather


class FeatureTable:
    """The feature table and its refresh state: locale, per-series period spans and change log checkpoint."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self.warehouse = warehouse
        self.table = warehouse.table(layout.FEATURE_TABLE)
        self._spark = warehouse.spark
        self._data_dir = data_dir
        self._live = {feed.name: warehouse.table(feed.table) for feed in FEEDS}
        self._spans = warehouse.table(layout.FEATURE_SPANS)
        self._zones = warehouse.table(layout.SERIES_ZONES)
        self._locales = Journal(warehouse.root / "settings/locale")
        self._caught_up = Journal(self.table.path / "_index/caught_up")
        self.table.recover()

    @property
    def locale(self) -> Locale:
        settings = self._locales.last() or {}
        zones = (
            with_join_hint(self._zones.read())
            if settings.pop("by_series", False)
            else None
        )
        return Locale(series_zones=zones, **settings)

    def change_locale(self, **changes: str | float | DataFrame | None) -> None:
        """Persist changes to the given locale fields. Rebuild the table afterwards to apply them."""
        if "series_zones" in changes:
            zones = changes.pop("series_zones")
            changes["by_series"] = zones is not None
            if zones is not None:
                self._zones.replace(zones)
        if changes:
            self._locales.append((self._locales.last() or {}) | changes)

    def readings(self) -> tuple[DataFrame, DataFrame]:
        """Read demand (possibly with duplicates) and weather from the live tables, falling back to the input tables."""
        has_live_weather = self._live[WEATHER_FEED.name].exists()
        weather = (
            self._stored(WEATHER_FEED)
            if has_live_weather
            else read_weather(self._spark, self._data_dir)
        )
        return self._stored(DEMAND_FEED), weather

    def rebuild(self) -> DataFrame:
        """Overwrite the table with features computed from all ``readings`` and return it."""
        change_counts, (demand, weather) = self._count_changes(), map(
            self._stored, FEEDS
        )
        with scratch_scope():
            features = build_features(
                demand, self._locations(), weather, locale=self.locale
            )
            rebuilt_df = self.table.replace(features, clustered=True)
        self._caught_up.append(change_counts)
        return rebuilt_df

    def build_if_absent(self) -> None:
        if not self.table.exists():
            self.rebuild()

    def spans(self) -> DataFrame:
        """Return each series' ``first`` and ``last`` period, recomputed in one pass after a rebuild drops them."""
        self._spans.recover()
        if not self._spans.exists():
            self._spans.replace(compute_period_spans(self.table.read()))
        return self._spans.read()

    def catch_up(self) -> DataFrame:
        """Refresh the days that any job changed in a live table since the checkpoint and return the rewritten rows."""
        change_counts = self._count_changes()
        checkpoint = self._caught_up.last() or dict.fromkeys(self._live, 0)
        entries = (
            entry
            for name, table in self._live.items()
            for entry in table.changes.after(checkpoint[name])
        )
        days = {date.fromisoformat(day) for entry in entries for day in entry}
        demand, weather = (
            self._live[feed.name].read_days(days).select(*feed.columns)
            for feed in FEEDS
        )
        refreshed_df = self.refresh(demand, weather, days)
        if change_counts != checkpoint:
            self._caught_up.append(change_counts)
        return refreshed_df

    def refresh(
        self, demand: DataFrame, weather: DataFrame, days: Iterable[date]
    ) -> DataFrame:
        """Sync the table with all readings for the given UTC days and return the rewritten rows.

        Changes are detected by comparing against the table itself, so the refresh is idempotent and an interrupted run
        is completed by the next one.
        """
        joined_df = join_weather(demand, self._locations(), weather)
        spans = self.spans()
        changed_df = materialize(
            find_changed_rows(joined_df, self.table.read_days(days))
        )
        refreshed_df = materialize(
            recompute_affected_rows(
                changed_df, self.table.read_span, spans, self.locale
            )
        )
        # Update the spans first: if the next write fails, an overly wide span only affects performance.
        self._spans.upsert(materialize(extend_period_spans(spans, changed_df)))
        self.table.upsert(refreshed_df.drop("touched"))
        return refreshed_df

    def _stored(self, feed: Feed) -> DataFrame:
        """Read the feed's live table, falling back to its input table, which may contain duplicates."""
        if self._live[feed.name].exists():
            return feed.readings(self.warehouse)
        return read_finite(self._spark, self._data_dir, feed.history)

    def _locations(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "load_series")

    def _count_changes(self) -> dict[str, int]:
        for table in self._live.values():
            table.recover()
        return {name: len(table.changes) for name, table in self._live.items()}
